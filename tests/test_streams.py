"""Streaming results match batch results for any input split, across restarts and batch retries."""

from __future__ import annotations

import os
import signal
import threading
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyloom.errors import UnknownOutputError, UnsafeOutputError
from keyloom.jobs import streams
from keyloom.jobs.keyvalue import lookup_values, replicate_log
from keyloom.jobs.outputs import export_output, snapshot_output
from keyloom.operators.credentials import verify_passwords
from keyloom.plans import (
    graphs_sql,
    history_sql,
    keyvalue_sql,
    matrix_sql,
    ratings_sql,
    rooms_sql,
)
from keyloom.sources import schemas
from keyloom.sources.changelog import (
    read_output_stream,
    from_kafka,
    to_keyed_records,
    read_changelog,
)
from keyloom.sources.tables import load, stream_table
from keyloom.sources.versions import AppendTable
from keyloom.streaming import credentials, graphs, history, keyvalue, ratings, rooms
from keyloom.streaming.replay import TableReplayer
from keyloom.streaming.running import run_until_stopped
from keyloom.streaming.subscriber import SubscriberStream
from tests.stream_support import NOW, crashing_after, run_in_batches
from tests.support import (
    assert_matches_sql,
    frame,
    kafka_messages,
    rows,
    text_lines,
    write_parquet,
)


def shuffled(df):
    """Split rows randomly so that a key's records and their duplicates span multiple batches."""
    return TableReplayer(
        [df.withColumn("turn", F.rand(0))], "turn", as_text="line" in df.columns
    )


def replay_with_crash(replayer, job):
    """Replay all batches. In each query, fail the second batch after its writes and retry it."""
    replayer.feed(job, [0])
    jobs_to_crash = [stage.job for stage in job.chain(*replayer.sources)]
    # The first query of ComponentsStream waits for the next, so that one has finished the batch.
    if isinstance(job, graphs.ComponentsStream):
        jobs_to_crash = jobs_to_crash[:1]
    for index, stage_job in enumerate(jobs_to_crash):
        # Crash downstream queries too, or they could finish the batch on shutdown and never fail.
        with crashing_after(stage_job, "publish", also_in=jobs_to_crash[index + 1 :]):
            replayer.feed(job, [1])
    return replayer.feed(job, [2])


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (ratings.RatingsPerUserStream, "rating_lines", matrix_sql.RATINGS_PER_USER),
        (ratings.TopRatersStream, "rating_log", ratings_sql.CURRENT_TOP_RATERS),
        (
            ratings.PairSimilarityStream,
            "rating_log",
            ratings_sql.SPARSE_PAIR_SIMILARITY,
        ),
        (graphs.ComponentsStream, "edge_lines", graphs_sql.CONNECTED_COMPONENTS),
        (keyvalue.ReplicaStream, "replica_feed", keyvalue_sql.REPLICA),
        (history.ThroughputStream, "kv_history", history_sql.THROUGHPUT),
        (history.HistoryAuditStream, "kv_history", history_sql.KEY_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.usefixtures("split_everything")
def test_result_is_order_independent(
    spark, awkward_dir, all_cases_at_once, stream, table, sql
):
    def check(stream, table, sql):
        with shuffled(load(spark, awkward_dir, table)) as replayer:
            result = replay_with_crash(replayer, stream.in_scratch(spark))
        assert_matches_sql(result, sql, awkward_dir)

    all_cases_at_once(check)


@pytest.fixture
def students(spark, awkward_dir):
    return to_keyed_records(load(spark, awkward_dir, "student_log"), "student", "room")


@pytest.mark.usefixtures("split_everything")
def test_latest_rooms_are_order_independent(spark, awkward_dir, students):
    with shuffled(students) as replayer:
        result = replay_with_crash(replayer, rooms.LatestByKeyStream.in_scratch(spark))
    assert_matches_sql(
        result.toDF("student", "room", "seq"), rooms_sql.CURRENT_ROOMS, awkward_dir
    )


@pytest.mark.usefixtures("split_everything")
def test_hourly_arrivals_are_order_independent(spark, awkward_dir, students):
    with shuffled(students) as replayer:
        result = replay_with_crash(
            replayer, rooms.HourlyArrivalsStream.in_scratch(spark)
        )
    assert_matches_sql(result, rooms_sql.HOURLY_ARRIVALS, awkward_dir)


def with_late_duplicates(*logs):
    """Split the logs into batches by seq and redeliver every fifth record much later."""

    def add_late_duplicates(log_df):
        duplicates_df = log_df.filter("seq % 5 = 0").withColumn(
            "turn", F.col("seq") + 400
        )
        return log_df.withColumn("turn", F.col("seq")).union(duplicates_df)

    return TableReplayer([add_late_duplicates(log_df) for log_df in logs], "turn")


@pytest.mark.usefixtures("split_everything")
def test_occupancy_with_late_duplicates(spark, awkward_dir, students):
    with with_late_duplicates(students) as replayer:
        result = replay_with_crash(
            replayer, rooms.RoomOccupancyStream.in_scratch(spark)
        )
    assert_matches_sql(result, rooms_sql.ROOM_OCCUPANCY, awkward_dir)


def test_alerts_with_late_duplicates_and_hot_keys(
    spark, awkward_dir, students, split_everything
):
    capacities_df = to_keyed_records(
        load(spark, awkward_dir, "capacity_log"), "room", "capacity"
    )
    job = rooms.CapacityAlertStream.in_scratch(spark)
    with with_late_duplicates(students, capacities_df) as replayer:
        assert_matches_sql(
            replay_with_crash(replayer, job), rooms_sql.CAPACITY_ALERTS, awkward_dir
        )
    assert {seq % 5 for *_, seq in rows(job.late.read())} == {0}


@pytest.mark.usefixtures("split_everything")
def test_reads_with_late_duplicates(spark, awkward_dir):
    job = keyvalue.ReplayReadsStream.in_scratch(spark)
    with with_late_duplicates(load(spark, awkward_dir, "kv_log")) as replayer:
        assert_matches_sql(
            replay_with_crash(replayer, job), keyvalue_sql.READ_ANSWERS, awkward_dir
        )
    assert {seq % 5 for seq, _, _ in rows(job.late.read())} == {0}


@pytest.mark.usefixtures("split_everything")
def test_replica_joining_mid_stream_receives_each_version_once(
    spark, awkward_dir, tmp_path
):
    joins_at = datetime(2024, 3, 7, tzinfo=UTC)
    job = keyvalue.ReplicaFeedStream(
        spark, f"{tmp_path}/feed", f"{tmp_path}/state", joins_at
    )
    with with_late_duplicates(load(spark, awkward_dir, "kv_log")) as replayer:
        feed_df = replay_with_crash(replayer, job)
    assert_matches_sql(feed_df, keyvalue_sql.BOOTSTRAP_FEED, awkward_dir)


@pytest.mark.usefixtures("split_everything")
def test_typed_records_are_forwarded_or_quarantined_once(spark, awkward_dir):
    capacities_df = to_keyed_records(
        load(spark, awkward_dir, "capacity_log"), "room", "capacity"
    )
    job = rooms.TypedChangelogStream.in_scratch(spark)
    with with_late_duplicates(capacities_df) as replayer:
        forwarded_df = replay_with_crash(replayer, job)
    assert_matches_sql(
        forwarded_df.drop("ts"), rooms_sql.FORWARDED_CAPACITIES, awkward_dir
    )
    processed_df = forwarded_df.select("seq").union(job.quarantine.read().select("seq"))
    assert rows(processed_df) == rows(capacities_df.select("seq").distinct())


@pytest.mark.usefixtures("split_everything")
def test_trailing_login_failures_are_order_independent(spark, awkward_dir):
    attempts_df = load(spark, awkward_dir, "login_attempts")
    accounts_df = load(spark, awkward_dir, "credentials")
    job = credentials.LoginStream.in_scratch(spark, credentials=accounts_df)
    with shuffled(attempts_df) as replayer:
        result = replay_with_crash(replayer, job)
    expected_rows = rows(verify_passwords(attempts_df, accounts_df))
    assert rows(job.output.read()) == expected_rows
    outcomes_by_account = defaultdict(list)
    for _, account_id, ok in expected_rows:
        outcomes_by_account[account_id].append(ok)
    assert rows(result) == sorted(
        (
            account_id,
            len(outcomes),
            sum(outcomes),
            [*reversed(outcomes), True].index(True),
        )
        for account_id, outcomes in outcomes_by_account.items()
        if account_id is not None
    )


@pytest.mark.usefixtures("split_everything")
def test_duplicate_request_does_not_change_published_hash(spark, tmp_path):
    # These are dummy passwords.
    initial = [(1, "hash", 4, ["one", None, "two"], None), (2, "hash", 3, ["x"], None)]
    published = []
    for batch_id, requests in enumerate(
        [initial, [*initial, (3, "hash", 4, ["three"], None)]]
    ):
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet", requests, schemas.PASSWORD_BATCHES
        )
        job = credentials.HashRequestStream(
            spark, str(tmp_path / "out"), str(tmp_path / "state")
        )
        job.catch_up(
            stream_table(spark, str(tmp_path / "in"), schemas.PASSWORD_BATCHES)
        )
        published.append(rows(job.result()))
    assert [row[:2] for row in published[1]] == [(1, 1), (1, 3), (3, 1)]
    assert published[1][:2] == published[0]
    assert rows(job.refusals()) == [(1, 2, "bad_password"), (2, 0, "bad_cost")]


def test_delete_emits_tombstone_and_ignores_older_records(spark, tmp_path):
    job = rooms.LatestByKeyStream.in_scratch(spark)
    arrivals = [(1, NOW, "s1", "A"), (2, NOW, "s2", "B")]
    batches = arrivals, [(9, NOW, "s1", None)], [(5, NOW, "s1", "C")]
    _, second_output, third_output = run_in_batches(
        job, tmp_path, schemas.KEYED_RECORDS, *batches
    )
    assert second_output == third_output == [("s1", None, 9)]
    assert rows(job.result()) == [("s2", "B", 2)]


def test_batch_publishes_only_affected_rooms(spark, tmp_path):
    job = rooms.RoomOccupancyStream.in_scratch(spark)
    batches = [(1, NOW, "s1", "A"), (2, NOW, "s2", "B")], [(3, NOW, "s1", "C")]
    published = run_in_batches(job, tmp_path, schemas.KEYED_RECORDS, *batches)
    assert published == [[("A", 1), ("B", 1)], [("A", 0), ("C", 1)]]

    subscriber = SubscriberStream.in_scratch(spark)
    subscriber.catch_up(read_output_stream(spark, job.output.path))
    assert rows(subscriber.result()) == [
        ("A", 1, "1"),
        ("A", 2, "0"),
        ("B", 1, "1"),
        ("C", 1, "1"),
    ]
    snapshot_output(spark, job.output.path)
    exported_df = export_output(spark, job.output.path, str(tmp_path / "_exported"))
    assert rows(exported_df) == [("A", 0), ("B", 1), ("C", 1)]


def test_subscriber_starts_at_given_batch_and_resumes_from_checkpoint(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("out é", "export", "position")]
    schema = "room string, hour timestamp, arrivals bigint, students bigint"
    output = AppendTable(spark, paths[0], schema, ["room", "hour"])
    for batch_ids in ([0, 1], [12]):
        for batch_id in batch_ids:
            output.append(frame(spark, [("A", NOW, batch_id, None)], schema), batch_id)
        streams.subscribe(spark, *paths, from_batch=1).awaitTermination()
    key = "A,2024-03-04 05:30:00"
    assert rows(SubscriberStream(spark, *paths[1:]).result()) == [
        (key, 1, "1,"),
        (key, 2, "12,"),
    ]
    assert (
        (tmp_path / "position/checkpoint/offsets/1")
        .read_text()
        .endswith('{"next_batch": 13}')
    )


def test_read_output_stream_rejects_unknown_or_unkeyed_output(spark, campus):
    with pytest.raises(UnknownOutputError, match="not the output of a stream"):
        read_output_stream(spark, campus.paths[0])
    campus.job().late.create()
    with pytest.raises(UnknownOutputError, match="no key"):
        read_output_stream(spark, campus.job().late.path)


def test_superseded_move_is_recorded_as_late_without_changing_occupancy(
    spark, tmp_path
):
    job = rooms.RoomOccupancyStream.in_scratch(spark)
    batches = [(5, NOW, "s1", "A")], [(3, NOW, "s1", "B"), (4, NOW, "s2", "A")]
    run_in_batches(job, tmp_path, schemas.KEYED_RECORDS, *batches)
    assert rows(job.result()) == [("A", 2)]
    assert rows(job.late.read()) == [("student", "s1", "B", 3)]


def test_late_put_affects_subsequent_reads(spark, tmp_path):
    first_batch = [(1, NOW, "put", "k", "old"), (3, NOW, "get", "k", None)]
    second_batch = [
        (2, NOW, "put", "k", "new"),
        *first_batch,
        (4, NOW, "get", "k", None),
    ]
    job = keyvalue.ReplayReadsStream.in_scratch(spark)
    published = run_in_batches(job, tmp_path, schemas.KV_LOG, first_batch, second_batch)
    assert published == [[(3, "k", "old")], [(4, "k", "new")]]


def test_backlog_is_processed_in_batches_regardless_of_file_age(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "out", "state")]
    for seqs in ([0], [1, 2]):
        for seq in seqs:
            record = (seq, NOW, f"s{seq}", "A")
            file = write_parquet(
                tmp_path / "in" / str(seq), [record], schemas.KEYED_RECORDS
            )
            os.utime(file, (0, os.path.getmtime(file) - seq * 366 * 86_400))
        streams.stream_latest_by_key(spark, *paths, batch_bytes=1).awaitTermination()
    job = rooms.LatestByKeyStream(spark, *paths[1:])
    assert job.result().count() == len(job.output.commits()) == 3


def test_replica_bootstraps_at_failover_if_join_time_is_not_reached(spark, tmp_path):
    log_path, *paths = (
        str(tmp_path / name) for name in ("log", "feed", "replica", "state")
    )
    far_future = datetime(2030, 1, 1, tzinfo=UTC)
    results = []
    for seq, key in enumerate("ab"):
        write_parquet(
            tmp_path / "log" / key, [(seq, NOW, "put", key, "v")], schemas.KV_LOG
        )
        replicate_log(spark, log_path, *paths, joins_at=far_future, fail_over=True)
        results = rows(
            lookup_values(spark, log_path, paths[1], str(tmp_path / "answers"))
        )
    assert results == [("a", "v", -1, True), ("b", "v", 1, True)]


def test_strict_typed_stream_rejects_entire_batch_with_invalid_record(spark, tmp_path):
    job = rooms.TypedChangelogStream.in_scratch(spark, strict=True)
    records = [(1, NOW, "A", "+07"), (2, NOW, "A", "many")]
    with pytest.raises(StreamingQueryException, match="not a whole number"):
        run_in_batches(job, tmp_path, schemas.KEYED_RECORDS, records)
    assert rows(job.result()) == []
    assert rows(job.quarantine.read()) == [(2, "A", "many", "invalid")]


def test_kafka_record_is_applied_despite_clock_skew(spark, campus):
    job = campus.job()
    batches = [
        (
            [("s1", "A", 100, "students", 0, 2**21 - 1)],
            [("A", "0", 50, "capacities", 0, 2**30)],
        ),
        ([("s1", "B", 10, "students", 0, 2**21)], []),
    ]
    schema = kafka_messages(spark, []).schema
    sources = [
        from_kafka(stream_table(campus.spark, path, schema))
        for path in campus.paths[:2]
    ]
    for batch in batches:
        for messages, topic_dir in zip(batch, campus.paths):
            kafka_messages(spark, messages).write.mode("append").parquet(topic_dir)
        job.catch_up(*sources)
    assert [row[2:] for row in rows(job.result())] == [(1, "1"), (0, "OK")]


def test_superseded_write_is_recorded_as_late_without_incrementing_version(
    spark, tmp_path
):
    job = keyvalue.ReplicaFeedStream.in_scratch(spark)
    puts = {seq: (seq, NOW, "put", "k", f"v{seq}") for seq in (1, 3, 5, 6)}
    batches = [puts[1], puts[5]], [puts[3], puts[6]]
    published = run_in_batches(job, tmp_path, schemas.KV_LOG, *batches)
    assert published == [[(1, "k", "v1", 1), (5, "k", "v5", 2)], [(6, "k", "v6", 3)]]
    assert rows(job.late.read()) == [(3, "k", "v3")]


def test_second_put_resolves_read_before_write_but_not_conflict(spark, tmp_path):
    job = history.HistoryAuditStream.in_scratch(spark)
    read_before_write = [(1, 0, "put", "k", "v", 8, 9), (2, 1, "get", "k", "v", 3, 4)]
    additional_puts = [(3, 2, "put", "k", "v", 1, 2), (4, 0, "put", "k", "w", 50, 51)]
    stale_read = [(5, 1, "get", "k", "v", 60, 61)]
    history_row_counts = []
    original_apply = job.upstream.apply

    def spy_apply(batch_id, changed, nearby):
        history_row_counts.append(nearby.count())
        original_apply(batch_id, changed, nearby)

    job.upstream.apply = spy_apply
    batches = (
        read_before_write,
        additional_puts,
        stale_read,
        [(6, 0, "put", "k", "x", 70, 71)],
    )
    published = run_in_batches(job, tmp_path, schemas.KV_HISTORY, *batches)
    assert published == [[("k", 0, count, count == 0)] for count in (1, 0, 2, 2)]
    # An operation that overlaps no earlier value does not need to load its key's history.
    assert history_row_counts[-1] == 0 < history_row_counts[-2]


def test_late_put_resolves_read_of_unwritten_value(spark, tmp_path):
    job = history.HistoryAuditStream.in_scratch(spark)
    batches = [(2, 1, "get", "k", "v", 5, 6)], [(1, 0, "put", "k", "v", 0, 1)]
    published = run_in_batches(job, tmp_path, schemas.KV_HISTORY, *batches)
    assert published == [[("k", 1, 0, False)], [("k", 0, 0, True)]]


def test_running_job_deduplicates_across_batches(spark, tmp_path):
    job = rooms.HourlyArrivalsStream.in_scratch(spark)
    query = job.start(read_changelog(spark, str(tmp_path)), every="100 milliseconds")
    counts = []
    try:
        for batch_id, (seq, student) in enumerate(
            [(1, "s1"), (1, "s1"), (2, "s1"), (3, "s2")]
        ):
            staging_path = tmp_path / f"_{batch_id}"
            write_parquet(
                staging_path, [(seq, NOW, student, "A")] * 2, schemas.KEYED_RECORDS
            )
            staging_path.rename(tmp_path / f"{batch_id}.parquet")
            query.processAllAvailable()
            counts += rows(job.result().select("arrivals", "students"))
    finally:
        query.stop()
    assert counts == [(1, 1), (1, 1), (2, 1), (3, 2)]


def test_alerts_are_evaluated_per_record_across_restart(campus):
    campus.send("capacities", "A", "1")
    for student in ("s1", "s2", "s3"):
        campus.send("students", student, "A")
    assert rows(campus.run().output.read()) == [(3, 1, "A", "2"), (4, 1, "A", "3")]

    campus.send("students", "s3", "B")
    campus.send("students", "s2", "A")
    for room, capacity in [("A", "1"), ("A", "2"), ("B", "0")]:
        campus.send("capacities", room, capacity)
    campus.send("students", "s1", None)
    campus.send("capacities", "B", None)
    assert rows(campus.run().output.read())[2:] == [
        (5, 0, "A", "2"),
        (6, 0, "A", "OK"),
        (6, 1, "A", "2"),
        (7, 2, "A", "2"),
        (8, 2, "A", "OK"),
        (9, 2, "B", "1"),
        (11, 2, "B", "OK"),
    ]

    campus.paths[3] += "-reset"
    with pytest.raises(UnsafeOutputError):
        campus.run()


def test_subscriber_exports_alerts_exactly_once_in_order(spark, campus, tmp_path):
    def run_subscriber():
        job = SubscriberStream(
            spark, str(tmp_path / "export"), str(tmp_path / "position")
        )
        job.catch_up(read_output_stream(spark, campus.paths[2]))

    campus.send("capacities", "A", "0")
    campus.send("students", "s1", "A")
    campus.run()
    run_subscriber()
    uncommitted_file = tmp_path / "out" / "_attempts" / "killed" / "part-0.parquet"
    write_parquet(
        uncommitted_file, [(9, 1, "A", "lost")], rooms.CapacityAlertStream.output_schema
    )
    campus.send("students", "s2", "A")
    campus.send("capacities", "A", "2")
    campus.run()
    run_subscriber()
    exported_df = spark.read.parquet(str(tmp_path / "export" / "table")).select(
        "key", "place", "value"
    )
    assert rows(exported_df) == [("A", 1, "1"), ("A", 2, "2"), ("A", 3, "OK")]
    batch_dirs = sorted(tmp_path.glob("export/lines/commit=*"))
    assert [text_lines(batch_dir) for batch_dir in batch_dirs] == [
        ["A,1"],
        ["A,2", "A,OK"],
    ]


def test_batch_recovers_from_failure_between_state_and_alert_writes(
    campus, monkeypatch
):
    def failing_emit(*_):
        raise RuntimeError("the output is unreachable")

    campus.send("capacities", "A", "0")
    campus.send("students", "s1", "A")
    monkeypatch.setattr(rooms.CapacityAlertStream, "emit", failing_emit)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        campus.run()
    monkeypatch.undo()
    campus.send("students", "s2", "A")
    assert rows(campus.run().result()) == [("A", 2, 1, "1"), ("A", 3, 1, "2")]


def test_invalid_capacity_fails_strict_job_until_rerun_in_lenient_mode(campus):
    campus.send("capacities", "A", "0")
    campus.send("capacities", "A", "many")
    campus.send("students", "s1", "A")
    with pytest.raises(StreamingQueryException, match="not a whole number"):
        campus.run(strict=True)
    job = campus.run()
    assert rows(job.quarantine.read()) == [(2, "A", "many", "invalid")]
    assert rows(job.result()) == [("A", 3, 1, "1")]


def test_running_job_stops_cleanly_on_sigterm(spark, campus):
    query = streams.stream_capacity_alerts(spark, *campus.paths, every="1 second")
    threading.Timer(1, signal.raise_signal, [signal.SIGTERM]).start()
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None
