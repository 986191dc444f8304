"""Entry points for the streaming jobs.

Each job processes the available data and stops or, if ``every`` sets a trigger interval, runs until
it is stopped. Rerunning with the same ``state`` directory resumes the job; using a new state
directory and a new output reprocesses its sources from the beginning.

Jobs whose result does not depend on arrival order take ``batch_bytes``, which splits a file backlog
into micro-batches of about that size. Jobs that apply a log in order take ``stage_records``
instead, and record each completed stage in ``staged/progress`` under the state directory. Those
that read both changelogs also take ``align``, which keeps one log from running ahead of the other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom.sources import schemas
from keyloom.sources.changelog import (
    read_output_stream,
    to_keyed_records,
    read_changelog,
    read_changelogs,
    write_changelog,
)
from keyloom.sources.tables import read_table, stream_table
from keyloom.sources.text import stream_file_lines, stream_lines
from keyloom.streaming import credentials as passwords
from keyloom.streaming import graphs, history, keyvalue, ratings, rooms
from keyloom.streaming.job import start_query
from keyloom.streaming.lines import ChangelogLinesStream
from keyloom.streaming.merged_logs import AlignedLogStream, request_alignment_round
from keyloom.streaming.running import RunningJob
from keyloom.streaming.subscriber import SubscriberStream


def stream_capacity_alerts(
    spark: SparkSession,
    students: str,
    capacities: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    align: bool = False,
    stage_records: int = 0,
    topic: str | None = None,
) -> RunningJob:
    """Publish over-capacity alerts from two changelogs, or from one merged log passed as both."""
    options = quarantine, strict, align, stage_records
    job = rooms.CapacityAlertStream(spark, output, state, *options, topic=topic)
    return job.start(*read_changelogs(spark, students, capacities), every=every)


def reprocess_backlog(
    spark: SparkSession,
    students: str,
    capacities: str,
    output: str,
    state: str,
    stage_records: int,
) -> RunningJob:
    """Backfill the alerts in bounded stages, leaving state that the alert stream can resume from.

    Writes one row per completed stage to ``staged/progress`` under the state directory.
    """
    paths = students, capacities, output, state
    return stream_capacity_alerts(spark, *paths, stage_records=stage_records)


def align_changelogs(
    spark: SparkSession,
    students: str,
    capacities: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> RunningJob:
    """Merge both changelogs into one ordered log, buffering records while either log lags."""
    job = AlignedLogStream(spark, output, state)
    return job.start(*read_changelogs(spark, students, capacities), every=every)


def close_changelog(spark: SparkSession, state: str, log_name: str) -> None:
    """Notify an alignment job that the 'student' or 'capacity' log is complete.

    For a room stream started with ``align``, pass the ``aligned`` subdirectory of its state.
    """
    request_alignment_round(spark, state, f"{log_name}-closed", [log_name])


def ingest_changelog_lines(
    spark: SparkSession,
    student_lines: str,
    capacity_lines: str,
    students: str,
    capacities: str,
    state: str,
    *,
    every: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> RunningJob:
    """Ingest files of key,value lines into two changelogs that share a persistent ordering."""
    job = ChangelogLinesStream(spark, students, capacities, state, quarantine, strict)
    sources = (
        stream_file_lines(spark, folder) for folder in (student_lines, capacity_lines)
    )
    return job.start(*sources, every=every)


def stream_room_status(
    spark: SparkSession,
    students: str,
    capacities: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    align: bool = False,
    stage_records: int = 0,
) -> RunningJob:
    """Publish a room's occupancy and capacity after every change in either changelog."""
    job = rooms.RoomStatusStream(
        spark, output, state, quarantine, strict, align, stage_records
    )
    return job.start(*read_changelogs(spark, students, capacities), every=every)


def stream_room_occupancy(
    spark: SparkSession,
    students: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    stage_records: int = 0,
) -> RunningJob:
    """Maintain an occupancy count per room from the student changelog."""
    job = rooms.RoomOccupancyStream(spark, output, state, stage_records)
    return job.start(read_changelog(spark, students), every=every)


def stream_hourly_arrivals(
    spark: SparkSession,
    students: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Count arrivals and distinct students per room and hour from the student changelog."""
    job = rooms.HourlyArrivalsStream(spark, output, state)
    source = read_changelog(spark, students, batch_bytes)
    return job.start(source, every=every)


def stream_latest_by_key(
    spark: SparkSession,
    changelog: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Maintain the latest value for each key in a changelog."""
    job = rooms.LatestByKeyStream(spark, output, state)
    source = read_changelog(spark, changelog, batch_bytes)
    return job.start(source, every=every)


def stream_typed_changelog(
    spark: SparkSession,
    changelog: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    topic: str | None = None,
) -> RunningJob:
    """Write the valid records of a numeric changelog to a directory and, optionally, a topic."""
    job = rooms.TypedChangelogStream(spark, output, state, quarantine, strict, topic)
    return job.start(read_changelog(spark, changelog), every=every)


def stream_copy_changelog(
    spark: SparkSession,
    changelog: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Copy a changelog unchanged; source and sink are each a directory or kafka://servers/topic."""
    records = to_keyed_records(read_changelog(spark, changelog), "key", "value")
    return start_query(write_changelog(records, output, f"{state}/checkpoint"), every)


def subscribe(
    spark: SparkSession,
    source: str,
    export: str,
    state: str,
    *,
    every: str | None = None,
    from_batch: int | None = None,
) -> RunningJob:
    """Export another stream's keyed output records exactly once, as a table and as text lines.

    A subscriber started with ``from_batch`` must be given the same value whenever it resumes.
    """
    job = SubscriberStream(spark, export, state)
    return job.start(read_output_stream(spark, source, from_batch), every=every)


def stream_replica_feed(
    spark: SparkSession,
    log: str,
    feed: str,
    state: str,
    *,
    every: str | None = None,
    joins_at: datetime | None = None,
    stage_records: int = 0,
) -> RunningJob:
    """Forward puts from an operation log directory to a replica feed, with consecutive versions."""
    job = keyvalue.ReplicaFeedStream(spark, feed, state, joins_at, stage_records)
    return job.start(stream_table(spark, log, schemas.KV_LOG), every=every)


def stream_replicate(
    spark: SparkSession,
    feed: str,
    replica: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Maintain a replica table from a directory of bulk-load rows and versioned updates."""
    job = keyvalue.ReplicaStream(spark, replica, state)
    source = stream_table(spark, feed, schemas.REPLICA_FEED, batch_bytes)
    return job.start(source, every=every)


def stream_replay_reads(
    spark: SparkSession,
    log: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    stage_records: int = 0,
) -> RunningJob:
    """Replay an operation log directory, resolving each get against the preceding puts."""
    job = keyvalue.ReplayReadsStream(spark, output, state, stage_records)
    return job.start(stream_table(spark, log, schemas.KV_LOG), every=every)


def stream_throughput(
    spark: SparkSession,
    calls: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Track calls, failures and latency per second from a directory of history rows."""
    job = history.ThroughputStream(spark, output, state)
    source = stream_table(spark, calls, schemas.KV_HISTORY, batch_bytes)
    return job.start(source, every=every)


def stream_history_audit(
    spark: SparkSession,
    calls: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Maintain a linearizability check result per key from a directory of history rows."""
    job = history.HistoryAuditStream(spark, output, state)
    source = stream_table(spark, calls, schemas.KV_HISTORY, batch_bytes)
    return job.start(source, every=every)


def stream_ratings_per_user(
    spark: SparkSession,
    matrix: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Update each user's rating count as matrix files arrive in a directory."""
    job = ratings.RatingsPerUserStream(spark, output, state)
    source = stream_lines(spark, matrix, batch_bytes)
    return job.start(source, every=every)


def stream_top_raters(
    spark: SparkSession,
    log: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Maintain each title's top raters from a directory of rating changes."""
    job = ratings.TopRatersStream(spark, output, state)
    source = stream_table(spark, log, schemas.RATING_LOG, batch_bytes)
    return job.start(source, every=every)


def stream_pair_similarity(
    spark: SparkSession,
    log: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Maintain pairwise title similarities from a directory of rating changes."""
    job = ratings.PairSimilarityStream(spark, output, state)
    source = stream_table(spark, log, schemas.RATING_LOG, batch_bytes)
    return job.start(source, every=every)


def stream_connected_components(
    spark: SparkSession,
    edges: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Update connected component labels as edge files arrive in a directory."""
    job = graphs.ComponentsStream(spark, output, state)
    source = stream_lines(spark, edges, batch_bytes)
    return job.start(source, every=every)


def stream_hash_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Process each password hashing request that arrives in a directory exactly once."""
    job = passwords.HashRequestStream(spark, output, state)
    source = stream_table(spark, requests, schemas.PASSWORD_BATCHES, batch_bytes)
    return job.start(source, every=every)


def stream_verify_passwords(
    spark: SparkSession,
    attempts: str,
    credentials: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
    batch_bytes: int = 0,
) -> RunningJob:
    """Verify login attempts arriving in a directory and track consecutive failures per account."""
    accounts = read_table(spark, credentials, schemas.CREDENTIALS)
    job = passwords.LoginStream(spark, output, state, accounts)
    source = stream_table(spark, attempts, schemas.LOGIN_ATTEMPTS, batch_bytes)
    return job.start(source, every=every)
