"""Queries over the operation log in ``kv_log`` and the replication feed in ``replica_feed``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import keyvalue as jobs
from keyloom.operators import keyvalue, replication, workload
from keyloom.operators.membership import FAILS, JOINS, Event
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load, table_path
from keyloom.streaming.keyvalue import (
    ReplayReadsStream,
    ReplicaFeedStream,
    ReplicaStream,
)
from keyloom.streaming.replay import TableReplayer
from keyloom.streaming.replica_set import ReplicaSetStream

# Default timestamps and membership events for the queries.
BACKUP_JOINS_AT = datetime(2024, 3, 7, tzinfo=UTC)
EARLIER_SNAPSHOT = datetime(2024, 3, 8, tzinfo=UTC)
LATER_SNAPSHOT = datetime(2024, 3, 15, tzinfo=UTC)
NODE_EVENTS = (
    Event(2, JOINS, datetime(2024, 3, 6, tzinfo=UTC)),
    Event(1, FAILS, datetime(2024, 3, 8, tzinfo=UTC)),
    Event(3, JOINS, datetime(2024, 3, 11, tzinfo=UTC)),
    Event(3, FAILS, datetime(2024, 3, 13, tzinfo=UTC)),
    Event(4, JOINS, datetime(2024, 3, 15, tzinfo=UTC)),
)


def replay_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to reconstruct the value returned by each get."""
    output_path = ScratchDirectory(spark, "reads").path("answers")
    return jobs.replay_reads(spark, table_path(data_dir, "kv_log"), output_path)


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest write per key."""
    snapshot_path = ScratchDirectory(spark, "snapshot").path("table")
    return jobs.publish_snapshot(spark, table_path(data_dir, "kv_log"), snapshot_path)


def value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's values with their validity intervals and read counts."""
    output_path = ScratchDirectory(spark, "intervals").path("table")
    return jobs.value_intervals(spark, table_path(data_dir, "kv_log"), output_path)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = EARLIER_SNAPSHOT,
    later: datetime = LATER_SNAPSHOT,
) -> DataFrame:
    """Return the keys whose values differ between two point-in-time snapshots."""
    return keyvalue.snapshot_diff(load(spark, data_dir, "kv_log"), earlier, later)


def lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the key of each logged get in the replica's bulk snapshot."""
    gets = (
        load(spark, data_dir, "kv_log")
        .filter(keyvalue.is_get())
        .select("seq", "kv_key")
    )
    snapshot = replication.bulk_snapshot(load(spark, data_dir, "replica_feed"))
    results = keyvalue.lookup_values(gets.distinct(), snapshot, like=gets)
    return results.select("seq", "kv_key", "kv_value", "found")


def backfill_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot from the log and backfill missing keys from the bulk snapshot."""
    snapshot_path = ScratchDirectory(spark, "snapshot").path("table")
    jobs.publish_snapshot(spark, table_path(data_dir, "kv_log"), snapshot_path)
    return jobs.backfill_snapshot(
        spark, table_path(data_dir, "replica_feed"), snapshot_path
    ).drop("seq")


def merge_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk snapshot and upsert the versioned updates into it."""
    feed_path = table_path(data_dir, "replica_feed")
    replica_path = ScratchDirectory(spark, "replica").path("table")
    jobs.load_bulk_copy(spark, feed_path, replica_path)
    return jobs.merge_updates(spark, feed_path, replica_path)


def publish_replica_feed(
    spark: SparkSession, data_dir: str, joins_at: datetime = BACKUP_JOINS_AT
) -> DataFrame:
    """Publish a new replica's bootstrap feed: a snapshot at ``joins_at``, then all later writes."""
    output_path = ScratchDirectory(spark, "feed").path("feed")
    return jobs.publish_replica_feed(
        spark, table_path(data_dir, "kv_log"), joins_at, output_path
    )


def replica_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are missing, extra or different on the replica versus the primary."""
    primary = keyvalue.snapshot(load(spark, data_dir, "kv_log"))
    replica = replication.replica_state(load(spark, data_dir, "replica_feed"))
    return replication.replica_divergence(primary, replica)


def stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that the replica ignored because a newer version arrived first."""
    return replication.stale_updates(load(spark, data_dir, "replica_feed"))


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version ranges missing from the replication feed."""
    return replication.version_gaps(load(spark, data_dir, "replica_feed"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 0.1% of all operations."""
    return workload.hot_keys(load(spark, data_dir, "kv_log"))


def approx_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative counts of distinct keys accessed."""
    return workload.working_set(load(spark, data_dir, "kv_log"))


def stream_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the replica table from a bulk snapshot interleaved with live updates."""
    with TableReplayer([load(spark, data_dir, "replica_feed")], "seq") as replayer:
        return replayer.feed(ReplicaStream.in_scratch(spark))


def stream_replay_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each get against the state built from the puts in the same stream."""
    with TableReplayer([load(spark, data_dir, "kv_log")], "seq") as replayer:
        return replayer.feed(ReplayReadsStream.in_scratch(spark))


def stream_replica_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each write to a replication feed, with consecutive versions across batches."""
    with TableReplayer([load(spark, data_dir, "kv_log")], "seq") as replayer:
        return replayer.feed(ReplicaFeedStream.in_scratch(spark))


def rebuild_replica_feed(
    spark: SparkSession,
    data_dir: str,
    joins_at: datetime = BACKUP_JOINS_AT,
    stages: int = 4,
) -> DataFrame:
    """Rebuild a lost replication feed from the full unordered backlog in bounded stages.

    The job is stopped at its middle stage and resumed to exercise recovery.
    """
    log = load(spark, data_dir, "kv_log")
    stage_size = log.count() // stages + 1
    job = ReplicaFeedStream.in_scratch(
        spark, joins_at=joins_at, stage_records=stage_size
    )
    with TableReplayer([log], "seq", parts=1) as replayer:
        replayer.deliver(0)
        job.start(*replayer.sources).stop_when(
            lambda: job.upstream.output.last() >= stages // 2
        )
        resumed_job = ReplicaFeedStream(spark, job.output.path, job.state, joins_at)
        resumed_job.catch_up(*replayer.sources)
    resumed_job.attach()
    return resumed_job.result()


def failover_lookup(
    spark: SparkSession, data_dir: str, joins_at: datetime = BACKUP_JOINS_AT
) -> DataFrame:
    """Simulate failover to a replica that joined midway, then look up every logged key on it."""
    scratch = ScratchDirectory(spark, "failover")
    paths = [scratch.path(name) for name in ("feed", "replica", "state")]
    with TableReplayer([load(spark, data_dir, "kv_log")], "seq") as replayer:
        for part in replayer.parts:
            replayer.deliver(part)
            is_last = part == replayer.parts[-1]
            log_path = replayer.inbox.path
            jobs.replicate_log(
                replayer.session, log_path, *paths, joins_at=joins_at, fail_over=is_last
            )
    keys_path = table_path(data_dir, "kv_log")
    return jobs.lookup_values(
        spark, keys_path, scratch.path("replica"), scratch.path("answers")
    )


def rejoin_backups(
    spark: SparkSession, data_dir: str, events: Sequence[Event] = NODE_EVENTS
) -> DataFrame:
    """Return each replica's state at promotion, at failure or at the end of the log."""
    scratch = ScratchDirectory(spark, "replica-set")
    paths = [scratch.path(name) for name in ("feeds", "replicas", "state")]
    with TableReplayer([load(spark, data_dir, "kv_log")], "seq") as replayer:
        replayer.feed(ReplicaSetStream(spark, *paths, events), replayer.parts[:-1])
        replayer.deliver(replayer.parts[-1])
        resumed_job = ReplicaSetStream(spark, *paths, events)
        resumed_job.finish(*replayer.sources)
    return resumed_job.result().drop("epoch")
