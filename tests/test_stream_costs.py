"""Tests that streaming jobs avoid unnecessary sorts, materialization and broadcasts."""

from __future__ import annotations

from keyloom.operators import rooms
from keyloom.session import session_for_input_size
from keyloom.sources import schemas
from keyloom.sources.tables import stream_table
from keyloom.streaming.history import HistoryAuditStream
from keyloom.streaming.keyvalue import ReplayReadsStream, ReplicaFeedStream
from keyloom.streaming.state import KeyedState
from tests.stream_support import NOW, run_in_batches
from tests.support import rows


def calls(*records):
    columns = [field.split()[0] for field in schemas.KV_LOG.split(",")]
    row_dicts = (
        dict(zip(("seq", "op", "kv_key", "kv_value"), record), ts=NOW)
        for record in records
    )
    return [tuple(map(row.get, columns)) for row in row_dicts]


def test_room_states_are_computed_once_per_stage(campus, written_plans, monkeypatch):
    def spy_alert_balance(states):
        captured_plans.append(states._jdf.queryExecution().sparkPlan().toString())
        return original_alert_balance(states)

    captured_plans = []
    original_alert_balance = rooms.alert_balance
    monkeypatch.setattr(rooms, "alert_balance", spy_alert_balance)
    campus.send("capacities", "lab", "0")
    campus.send("students", "ann", "lab")
    job = campus.run(stage_records=2)
    assert rows(job.result()) == [("lab", 2, 1, "1")]
    assert rows(job.staged.progress.read()) == [(1, 2, 2, 1, 1)]
    assert captured_plans and not any("Window" in plan for plan in captured_plans)
    assert not any("keyloom-records" in path for path in written_plans)
    (states_plan,) = (
        plan for path, plan in written_plans.items() if "keyloom-states" in path
    )
    assert "SortAggregate" not in states_plan


def test_history_audit_does_not_broadcast_keys_or_values(
    spark, tmp_path, written_plans
):
    def make_row(op_id, key, op, start_us):
        row = dict(op_id=op_id, thread_id=1, kv_key=key, op=op, kv_value="x")
        row |= dict(start_us=start_us, end_us=start_us + 1)
        return tuple(row[field.split()[0]] for field in schemas.KV_HISTORY.split(","))

    batches = [make_row(1, "a", "get", 5), make_row(2, "b", "put", 5)], [
        make_row(3, "a", "put", 1)
    ]
    job = HistoryAuditStream.in_scratch(spark)
    assert run_in_batches(job, tmp_path, schemas.KV_HISTORY, *batches) == [
        [("a", 1, 0, False), ("b", 0, 0, True)],
        [("a", 0, 0, True)],
    ]
    plan_lines = (line for plan in written_plans.values() for line in plan.splitlines())
    assert all(
        "LeftOuter" in line for line in plan_lines if "BroadcastHashJoin" in line
    )


def test_writes_join_high_water_marks_only_if_any_may_be_late(
    spark, tmp_path, written_plans
):
    batches = [
        calls((1, "put", "a", "x")),
        calls((2, "put", "a", "y")),
        calls((2, "put", "a", "y"), (3, "put", "b", "z")),
    ]
    job = ReplicaFeedStream.in_scratch(spark)
    run_in_batches(job, tmp_path, schemas.KV_LOG, *batches)
    assert rows(job.result().select("seq", "write_version")) == [(1, 1), (2, 2), (3, 3)]
    assert rows(job.late.read().select("seq")) == [(2,)]
    assert sum("keyloom-writes" in path for path in written_plans) == 1


def test_state_store_partitions_exceed_core_count_only_for_large_inputs(spark):
    base_session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    base_session.conf.set("spark.sql.shuffle.partitions", 100 * cores)
    sessions = (
        session_for_input_size(base_session, cores * megabytes * 2**20)
        for megabytes in (10, 40, 10_000)
    )
    partition_counts = [
        int(session.conf.get("spark.sql.shuffle.partitions")) for session in sessions
    ]
    assert partition_counts == [cores, 3 * cores, 100 * cores]


def test_numeric_state_lookup_uses_hash_aggregate_without_sort(spark, tmp_path, capsys):
    state = KeyedState(
        spark, str(tmp_path / "_state"), schemas.RATING_LOG, ["title", "user_id"]
    )
    state.recall(stream_table(spark, str(tmp_path), schemas.RATING_LOG)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_replayed_operations_are_materialized_only_if_any_may_be_late(
    spark, tmp_path, written_plans
):
    batches = [
        calls((1, "put", "a", "x"), (2, "get", "a", None), (2, "get", "a", None)),
        calls((4, "get", "a", None), (5, "put", "a", "y")),
        calls((3, "get", "a", None), (6, "get", "a", None)),
    ]
    job = ReplayReadsStream.in_scratch(spark)
    run_in_batches(job, tmp_path, schemas.KV_LOG, *batches)
    assert rows(job.result().select("seq", "kv_value")) == [
        (2, "x"),
        (4, "x"),
        (6, "y"),
    ]
    assert rows(job.late.read().select("seq")) == [(3,)]
    assert sum("keyloom-calls" in path for path in written_plans) == 1
