"""Tests that sparse similarity is exact and avoids shuffling all item pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.operators.sparse_similarity import nearest_items, similarity_changes
from keyloom.settings import CHUNK_ROWS, TILE_ROWS
from keyloom.sources.versions import SumTable
from tests.support import frame, rows

MEMBERS_SCHEMA = "item string, user_id bigint"


def generate_members(seed):
    rng = random.Random(seed)
    random_members = {(f"é{rng.randrange(40)}", rng.randrange(30)) for _ in range(200)}
    return random_members | {("hit", user) for user in range(30)} | {("alone", 99)}


def shared(members):
    return Counter(
        (a, b)
        for a, user_a in members
        for b, user_b in members
        if user_a == user_b and a != b
    )


@pytest.mark.parametrize(
    "limits", [{}, {CHUNK_ROWS: 20, TILE_ROWS: 8}], ids=["whole", "cut"]
)
def test_nearest_items_are_exact_without_materializing_all_pairs(
    spark, settings, capsys, limits
):
    settings(limits)
    members = generate_members(1)
    scores, expected = shared(members), []
    for item in sorted({item for item, _ in members}):
        ranked = sorted((-score, b) for (a, b), score in scores.items() if a == item)
        expected += [
            (item, rank, b, -neg_score)
            for rank, (neg_score, b) in enumerate(ranked[:3], 1)
        ]
    nearest_df = nearest_items(
        frame(spark, [*members, (None, 1), ("hit", None)], MEMBERS_SCHEMA), 3
    )
    assert rows(nearest_df) == expected
    nearest_df.explain()
    assert not re.search(
        r"other#\d+\], functions=\[partial_count", capsys.readouterr().out
    )


def test_similarity_deltas_are_summed_and_stay_partitioned_by_item(
    spark, tmp_path, settings
):
    settings({CHUNK_ROWS: 50, "spark.sql.adaptive.coalescePartitions.enabled": False})
    schema = "item string, other string, similarity bigint"
    table, previous = SumTable(spark, str(tmp_path), schema, ["item", "other"]), set()
    for batch_id, current in enumerate([generate_members(1), generate_members(2)]):
        changes = [
            (*member, 1 if member in current else -1) for member in previous ^ current
        ]
        changes_df = frame(spark, changes, f"{MEMBERS_SCHEMA}, sign int")
        deltas_df = similarity_changes(
            frame(spark, previous, MEMBERS_SCHEMA), changes_df
        )
        table.append(deltas_df, batch_id)
        previous = current
    assert rows(table.read()) == sorted(
        (a, b, n) for (a, b), n in shared(current).items() if a < b
    )
    for pairs_df in (deltas_df, table.read()):
        item_partitions = set(rows(pairs_df.select("item", F.spark_partition_id())))
        assert len(item_partitions) == len(dict(item_partitions))
