"""Tests for streams that process the backlog of a single ordered log in stages."""

from __future__ import annotations

from datetime import timedelta

import pytest

from keyloom.errors import UnsafeOutputError
from keyloom.jobs import streams
from keyloom.session import session_for_input_size
from keyloom.sources.schemas import KV_LOG
from keyloom.sources.tables import stream_table
from keyloom.streaming.keyvalue import ReplayReadsStream
from keyloom.streaming.replica_set import ReplicaSetStream
from keyloom.streaming.rooms import RoomOccupancyStream
from tests.stream_support import NOW, crashing_after, run_in_batches
from tests.support import rows, write_parquet
from tests.test_replica_set import parse_events, reference_replicas


def calls(*records):
    """Build log rows for one key from ``(seq, value)``: a put if there is a value, else a get."""
    return [(seq, NOW, "put" if value else "get", "k", value) for seq, value in records]


def test_reads_are_replayed_in_order_across_files_stages_and_a_crash(spark, tmp_path):
    session = session_for_input_size(spark, 0)
    log_path, *paths = (str(tmp_path / name) for name in ("log", "answers", "state"))
    write_parquet(tmp_path / "log" / "0", calls((5, None), (3, "b"), (2, None)), KV_LOG)
    write_parquet(tmp_path / "log" / "1", calls((4, None), (1, "a"), (2, None)), KV_LOG)
    job = ReplayReadsStream(session, *paths, stage_records=2)
    with crashing_after(job, "apply", when=lambda *_: job.upstream.output.last() == 2):
        job.catch_up(stream_table(session, log_path, KV_LOG))
    assert rows(job.upstream.progress.read()) == [(1, 2, 2)]

    write_parquet(tmp_path / "log" / "2", calls((8, None), (7, "c"), (6, None)), KV_LOG)
    streams.stream_replay_reads(
        session, log_path, *paths, stage_records=3
    ).awaitTermination()
    assert rows(job.upstream.progress.read()) == [
        (1, 2, 2),
        (2, 4, 2),
        (3, 5, 1),
        (4, 8, 3),
    ]
    assert rows(job.result().drop("kv_key")) == [
        (2, "a"),
        (4, "b"),
        (5, "b"),
        (6, "b"),
        (8, "c"),
    ]
    assert rows(job.late.read()) == []


def test_room_occupancy_is_published_after_every_stage(campus):
    campus.deliver("students", (4, "s2", None), (1, "s1", "A"))
    campus.deliver("students", (3, "s1", "B"), (2, "s2", "A"), (1, "s1", "A"))
    students_path, _, *paths = campus.paths
    running_job = streams.stream_room_occupancy(
        campus.spark, students_path, *paths, stage_records=2
    )
    running_job.awaitTermination()
    output = RoomOccupancyStream(campus.spark, *paths).output
    published_batches = [rows(output.batch(batch_id)) for batch_id in output.commits()]
    assert published_batches == [[("A", 2)], [("A", 0), ("B", 1)]]


def test_failover_within_a_stage_matches_reference(spark, tmp_path):
    session = session_for_input_size(spark, 0)
    puts = [
        (seq, NOW + timedelta(seq), "put", f"k{seq % 5}", f"v{seq}") for seq in range(8)
    ]
    write_parquet(tmp_path / "log" / "0", puts[::-1], KV_LOG)
    events = parse_events("2 joins 1, 1 fails 5, 3 joins 6")
    paths = (str(tmp_path / name) for name in ("feeds", "replicas", "state"))
    job = ReplicaSetStream(session, *paths, events, stage_records=4)
    job.finish(stream_table(session, str(tmp_path / "log"), KV_LOG))
    assert rows(job.upstream.progress.read()) == [(1, 3, 4), (2, 7, 4)]
    assert rows(job.result().drop("epoch")) == reference_replicas(puts, events)


def test_unstaged_job_cannot_restart_with_staging(spark, tmp_path):
    job = ReplayReadsStream.in_scratch(spark)
    run_in_batches(job, tmp_path, KV_LOG, calls((1, "a")))
    with pytest.raises(UnsafeOutputError, match="begun without staging"):
        ReplayReadsStream(spark, job.output.path, job.state, stage_records=2)
