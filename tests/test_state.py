"""Tests that micro-batch cost depends on the keys accessed, not on state size or key skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyloom.operators import rank_trees
from keyloom.sources.changelog import read_changelogs
from keyloom.streaming.rooms import CapacityAlertStream
from keyloom.streaming.state import GroupedState
from tests.stream_support import RoomStreamFixture
from tests.support import frame, rows


def test_bytes_read_per_batch_stay_similar_with_100x_state(spark, tmp_path, settings):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def count_state_updates(running_job):
        progress = (
            report for query in running_job.queries for report in query.recentProgress
        )
        operators = (
            operator for report in progress for operator in report.stateOperators
        )
        return sum(operator.numRowsUpdated for operator in operators)

    def measure_costs(num_students):
        campus = RoomStreamFixture(spark, tmp_path / str(num_students))
        students_df = spark.range(num_students).selectExpr(
            "id AS seq", "concat('s', id) AS key", "concat('r', id div 10) AS value"
        )
        students_df.write.mode("append").parquet(campus.paths[0])
        job = CapacityAlertStream(spark, *campus.paths[2:])
        running_job = job.start(
            *read_changelogs(spark, *campus.paths[:2]), every="0 seconds"
        )
        try:
            running_job.processAllAvailable()
            for num_keys in (200, 2_000):
                before, stride = (
                    get_bytes_read(),
                    count_state_updates(running_job),
                ), num_students // num_keys
                moves = (
                    (num_students + num_keys + n, f"s{n * stride}", "hall")
                    for n in range(num_keys)
                )
                campus.deliver("students", *moves)
                running_job.processAllAvailable()
                yield get_bytes_read() - before[0], count_state_updates(
                    running_job
                ) - before[1]
        finally:
            running_job.stop()

    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    for small, large in zip(
        list(measure_costs(20_000)), list(measure_costs(2_000_000)), strict=True
    ):
        assert large[0] < 1.5 * small[0]
        assert large[1] == small[1]


def test_hot_key_is_partially_aggregated_before_each_state_store(campus):
    campus.deliver("students", *((seq, "busy", "atrium") for seq in range(100)))
    running_job = campus.job().start(*campus.sources())
    running_job.awaitTermination()
    for query in running_job.queries:
        plan = query._jsq.explainInternal(False)
        pre_shuffle_plan = plan.partition("StateStoreRestore")[2].partition("Exchange")[
            2
        ]
        assert "partial_" in pre_shuffle_plan and "Python" not in plan


def test_hot_group_is_stored_in_pages(spark, tmp_path, split_everything):
    members = [(0, member_id) for member_id in range(400)] + [(1, 0)]
    state = GroupedState(spark, str(tmp_path), "team bigint, member bigint", ["team"])
    state.add(frame(spark, members, "team bigint, member bigint"), 0)
    stored_df = state.changes.read().filter(F.col("member").isNotNull())
    assert rows(stored_df.select("team", "member")) == members
    assert (
        max(count for *_, count in rows(stored_df.groupBy("team", "_page").count()))
        < 16
    )


def test_rank_trees_count_values_above_threshold(spark):
    numbers = [-(2**63), -257, -1, 0, 1, 255, 256, 257, 65_536, 2**40 + 3, 2**63 - 1]
    schema = "owner bigint, number bigint"

    def repeat_per_owner(values):
        return frame(
            spark, [(owner, n) for owner in range(len(numbers)) for n in values], schema
        )

    empty_df = spark.createDataFrame([], rank_trees.NODE_SCHEMA).limit(0)
    initial_df = rank_trees.get_updated_nodes(empty_df, repeat_per_owner(numbers[::2]))
    updates_df = rank_trees.get_updated_nodes(
        initial_df, repeat_per_owner(numbers[1::2])
    )
    nodes_df = initial_df.join(updates_df, rank_trees.NODE_KEYS, "left_anti").union(
        updates_df
    )
    counts_df = rank_trees.count_above(
        nodes_df, frame(spark, enumerate(numbers), schema)
    )
    assert rows(counts_df) == [
        (owner, len(numbers) - 1 - owner) for owner in range(len(numbers) - 1)
    ]
