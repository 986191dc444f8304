"""Tests for aligning two changelogs when one lags, and for staged backlog processing."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from keyloom.errors import UnsafeOutputError
from keyloom.jobs import streams
from keyloom.streaming.merged_logs import AlignedLogStream
from keyloom.streaming.rooms import RoomStatusStream
from tests.stream_support import crashing_after
from tests.support import rows


def test_records_buffered_for_lagging_log_survive_crash(campus, tmp_path):
    job = AlignedLogStream(campus.spark, *campus.paths[2:])

    def run_and_collect():
        job.catch_up(*campus.sources())
        return rows(job.result().select("place", "log_name", "seq", "released_round"))

    campus.deliver(
        "students", (9, "s3", "A"), (2, "s1", "A"), (5, "s2", "A"), (2, "s1", "A")
    )
    assert run_and_collect() == []

    campus.deliver("capacities", (1, "A", "1"), (5, None, "many"))
    with crashing_after(job, "publish"):
        run_and_collect()
    campus.deliver("students", (2, "s1", "A"), (4, "s4", "B"))
    streams.close_changelog(campus.spark, job.state, "capacity")
    assert run_and_collect() == [
        (1, "capacity", 1, 2),
        (2, "student", 2, 2),
        (3, "student", 5, 2),
        (4, "capacity", 5, 2),
        (5, "student", 9, 3),
    ]
    assert rows(job.late.read().drop("ts")) == [("student", 4, "s4", "B")]

    campus.paths = [job.output.path] * 2 + [
        str(tmp_path / name) for name in ("alerts", "rooms")
    ]
    assert rows(campus.run().result()) == [("A", 5, 1, "2"), ("A", 9, 1, "3")]


def test_running_stream_matches_batch_states_when_log_lags_by_one_micro_batch(campus):
    query = streams.stream_room_status(
        campus.spark, *campus.paths, every="0 seconds", align=True
    )
    try:
        for log, *records in [
            ("students", (2, "s1", "A"), (4, "s2", "A")),
            ("capacities", (1, "A", "5"), (3, "A", None), (6, "A", "7")),
        ]:
            campus.deliver(log, *records)
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(RoomStatusStream(campus.spark, *campus.paths[2:]).result()) == [
        ("A", 1, 2, None, 5),
        ("A", 2, 1, 1, 5),
        ("A", 3, 2, 1, None),
        ("A", 4, 1, 2, None),
    ]


def test_alert_stream_resumes_interrupted_rebuild_and_processes_new_records(campus):
    campus.deliver("students", (6, "s1", None), (3, "s2", "A"), (5, None, "A"))
    campus.deliver("students", (4, "s3", "A"), (2, "s1", "A"), (3, "s2", "A"))
    campus.deliver("capacities", (7, "A", "2"), (1, "A", "1"))
    job = campus.job(stage_records=4)
    with crashing_after(job, "emit", when=lambda states, batch_id: batch_id == 1):
        job.catch_up(*campus.sources())
    assert rows(job.staged.progress.read()) == [(1, 4, 4, 2, 1)]

    campus.deliver("students", (8, "s4", "A"))
    streams.stream_capacity_alerts(campus.spark, *campus.paths).awaitTermination()
    assert rows(job.staged.progress.read()) == [
        (1, 4, 4, 2, 1),
        (2, 7, 3, 2, 0),
        (3, 8, 1, 1, 1),
    ]
    assert job.output.commits() == [0, 1, 2]
    expected_alerts = [(3, "2"), (4, "3"), (6, "2"), (7, "OK"), (8, "3")]
    assert (
        rows(pq.read_table(job.output.path, columns=["seq", "value"]))
        == expected_alerts
    )

    with pytest.raises(UnsafeOutputError, match="without that alignment"):
        campus.job(align=True)
