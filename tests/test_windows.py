"""SlicedWindow matches standard window results while distributing hot keys across tasks."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from keyloom.operators.windows import (
    Frame,
    SlicedWindow,
    highest,
    lowest,
    nearest,
    row_count,
    total,
)
from keyloom.settings import MIN_HOT_ROWS, TASK_ROWS
from tests.support import frame, rows

SCHEMA = "key string, seq bigint, amount bigint"
AGGREGATES = {total: sum, highest: max, lowest: min, nearest: lambda values: values[-1]}
CASES = [
    (agg, bounds)
    for agg in AGGREGATES
    for bounds in Frame
    if (agg, bounds) != (nearest, Frame.WHOLE)
]


@pytest.fixture(scope="module")
def records():
    rng = Random(0)
    keys = ["hot"] * 6 + ["warm"] * 3 + [None, "", *"abcdef"]
    return [
        (rng.choice(keys), seq, rng.choice([None, None, None, rng.randint(-9, 9)]))
        for seq in rng.sample(range(-500, 500), 300)
    ]


def expected_aggregate(partition, current_seq, agg, bounds):
    """Compute the expected window aggregate for the row at ``current_seq``.

    ``partition`` holds (seq, amount) pairs sorted by seq. Directional frames list the value
    nearest the current row last.
    """
    frame_values = {
        Frame.THROUGH: [amount for seq, amount in partition if seq <= current_seq],
        Frame.BEFORE: [amount for seq, amount in partition if seq < current_seq],
        Frame.AFTER: [
            amount for seq, amount in reversed(partition) if seq > current_seq
        ],
        Frame.WHOLE: [amount for _, amount in partition],
    }[bounds]
    non_null_values = [amount for amount in frame_values if amount is not None]
    return AGGREGATES[agg](non_null_values) if non_null_values else None


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sliced", [True, False])
def test_all_aggregates_over_all_window_frames(spark, request, records, keys, sliced):
    if sliced:
        request.getfixturevalue("split_everything")
    df = frame(spark, records, SCHEMA)
    window = SlicedWindow.fit(df, keys, ["seq"])
    assert (window.cuts is not None) == sliced

    aggregates = {
        f"{agg.__name__}_{bounds.name}": agg("amount", bounds) for agg, bounds in CASES
    }
    expected = []
    for key, seq, _ in records:
        partition = sorted(
            record[1:] for record in records if not keys or record[0] == key
        )
        expected.append(
            (seq, *(expected_aggregate(partition, seq, *case) for case in CASES))
        )
    assert rows(window.scan(df, aggregates).select("seq", *aggregates)) == sorted(
        expected
    )


def test_result_is_independent_of_slice_boundaries(spark, split_everything, records):
    unrelated_df = frame(spark, [("a", seq, 0) for seq in range(-40, 900, 7)], SCHEMA)
    df = frame(spark, records, SCHEMA)
    steps = ({"place": row_count()}, {"sum_of_places": total("place", Frame.AFTER)})
    results = [
        rows(SlicedWindow.fit(fit_df, ["key"], ["seq"]).scan(df, *steps))
        for fit_df in (df, unrelated_df, df.limit(0))
    ]
    assert results[0] == results[1] == results[2]


def test_hot_key_is_distributed_across_tasks(spark, settings):
    settings(
        {MIN_HOT_ROWS: 1_000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    df = spark.range(120_000).withColumn("key", skewed_key)
    numbered_df = SlicedWindow.fit(df, ["key"], ["id"]).scan(df, {"place": row_count()})
    task_stats = rows(
        numbered_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") == 0), F.max("place"))
    )
    hot_row_count = sum(count for _, count, _ in task_stats)
    assert max(row_number for _, _, row_number in task_stats) == hot_row_count
    assert max(count for _, count, _ in task_stats) < hot_row_count / 2


def test_nearest_requires_directional_frame(spark):
    with pytest.raises(ValueError):
        nearest("amount", Frame.WHOLE)


@pytest.mark.parametrize("copies", [1, 200])
def test_duplicates_count_once_and_are_preaggregated_only_if_hot(
    spark, split_everything, copies
):
    records = [("key", seq, 1) for seq in range(40)]
    df = frame(spark, records + [records[7]] * copies, SCHEMA)
    window = SlicedWindow.fit(df, ["key"], ["seq"])
    assert window.cuts.has_hot_position() == (copies > 1)
    numbered_df = window.scan(df, {"place": row_count()}, distinct=True)
    assert rows(numbered_df.select("seq", "place")) == [
        (seq, seq + 1) for seq in range(40)
    ]


@pytest.mark.parametrize("fold", [total, nearest])
def test_removes_only_exact_duplicates(spark, split_everything, fold):
    records = [("key", seq, seq) for seq in range(60)]
    edge_cases = [(None, None, None), ("other", 1, None), ("other", 1, 5)]
    df = frame(spark, [*records, *edge_cases] * 2, SCHEMA)
    window = SlicedWindow.fit(frame(spark, records, SCHEMA), ["key"], ["seq"])
    result = window.scan(df, {"later": fold("amount", Frame.AFTER)}, distinct=True)
    assert rows(result.drop("later")) == rows(df.distinct())

    partition = [record[1:] for record in records]
    assert rows(result.filter("key = 'key'").select("seq", "later")) == [
        (seq, expected_aggregate(partition, seq, fold, Frame.AFTER))
        for seq, _ in partition
    ]


def test_row_numbering_limits_rows_per_task_on_large_input(spark, settings):
    settings({MIN_HOT_ROWS: 4, TASK_ROWS: 200})
    num_rows = 1_000 * max(8, spark.sparkContext.defaultParallelism)
    df = spark.range(num_rows).toDF("seq")
    numbered_df = SlicedWindow.fit(df, [], ["seq"]).scan(
        df, {"place": row_count()}, distinct=True
    )
    rows_with_task = rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows_with_task] == [
        (seq, seq + 1) for seq in range(num_rows)
    ]
    assert max(Counter(task for *_, task in rows_with_task).values()) < 600
