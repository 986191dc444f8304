"""Tests that salted and tiled joins return the same rows as plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom.operators.skew import SaltedJoin, lookup_join, repeat_rows, tiled_join
from tests.support import frame, rows


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 40 + [None] * 20 + ["lonely"] * 12 + list("abcdefgh")
    return frame(spark, enumerate(keys), "id bigint, key string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, split_everything, facts, how):
    entries = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    lookup_df = frame(spark, entries, "key string, n int")
    salted_join = SaltedJoin.fit(facts, ["key"])
    assert salted_join.hot_keys.count() == 3
    assert rows(salted_join.join(facts, lookup_df, how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, facts):
    with pytest.raises(ValueError):
        lookup_join(facts, facts, ["key"], "full")
    with pytest.raises(TypeError):
        lookup_join(facts, frame(spark, [(1,)], "id int"), ["id"])


def test_tiled_join_equals_plain_join_and_distributes_hot_key(split_everything, facts):
    right_df = (
        facts.filter(F.col("key") != "lonely").filter("id % 3 > 0").toDF("other", "key")
    )
    joined_df = tiled_join(facts, right_df, ["key"])
    assert rows(joined_df) == rows(facts.join(right_df, "key"))
    key_partitions = rows(joined_df.select("key", F.spark_partition_id()))
    hot_partitions = {
        partition_id for key, partition_id in key_partitions if key == "hot"
    }
    assert len(hot_partitions) > 4


def test_repeat_rows_indexes_every_copy(spark, split_everything):
    counts = [("none", 0), ("one", 1), ("even", 8), ("odd", 13)]
    repeated_df = repeat_rows(
        frame(spark, counts, "name string, times int"), "times", "copy"
    )
    assert rows(repeated_df) == sorted(
        (name, n, index) for name, n in counts for index in range(n)
    )
