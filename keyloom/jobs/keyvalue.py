"""Jobs that process a key-value store's operation log and replication feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyloom.concurrency import run_concurrently
from keyloom.operators import keyvalue, replication
from keyloom.operators.membership import Event
from keyloom.sources.catalog import (
    BULK_FILE_ROWS,
    replica_table,
    snapshot_table,
    read_stored_values,
)
from keyloom.sources.schemas import KV_LOG, REPLICA_FEED
from keyloom.sources.tables import read_table, stream_table, write_table
from keyloom.streaming.keyvalue import ReplicaFeedStream, ReplicaStream
from keyloom.streaming.replica_set import ReplicaSetStream
from keyloom.streaming.running import RunningJob


def replay_reads(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Replay an operation log and write the result of every get to a table."""
    return write_table(keyvalue.replay_reads(read_table(spark, log, KV_LOG)), output)


def value_intervals(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write each key's value history, with the reads served by each value."""
    return write_table(keyvalue.value_intervals(read_table(spark, log, KV_LOG)), output)


def publish_snapshot(spark: SparkSession, log: str, table: str) -> DataFrame:
    """Compact a log into the next version of a snapshot table."""
    return snapshot_table(spark, table).publish(
        keyvalue.snapshot(read_table(spark, log, KV_LOG))
    )


def backfill_snapshot(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Backfill the keys missing from a snapshot table using a feed's bulk rows."""
    target_table = snapshot_table(spark, table)
    bulk_df = read_table(spark, feed, REPLICA_FEED).filter(~replication.is_update())
    return target_table.publish(
        replication.backfill_snapshot(target_table.read(), bulk_df)
    )


def load_bulk_copy(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Insert a feed's bulk rows into a replica table, skipping keys that already exist."""
    target_table = replica_table(spark, table)
    bulk_df = read_table(spark, feed, REPLICA_FEED).filter(~replication.is_update())
    return target_table.publish(
        replication.merge_versioned(target_table.read(), bulk_df)
    )


def merge_updates(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Upsert a feed's versioned updates into a replica table."""
    target_table = replica_table(spark, table)
    updates_df = read_table(spark, feed, REPLICA_FEED).filter(replication.is_update())
    return target_table.publish(
        replication.merge_versioned(target_table.read(), updates_df)
    )


def publish_replica_feed(
    spark: SparkSession,
    log: str,
    joins_at: datetime,
    output: str,
    *,
    rows_per_file: int = BULK_FILE_ROWS,
) -> DataFrame:
    """Write the 'bulk' and 'updates' tables that bootstrap a backup joining at the given time."""
    bulk_df, updates_df = replication.bootstrap_feed(
        read_table(spark, log, KV_LOG), joins_at
    )
    stored_bulk_df, stored_updates_df = run_concurrently(
        spark,
        lambda: write_table(bulk_df, f"{output}/bulk", rows_per_file),
        lambda: write_table(updates_df, f"{output}/updates"),
    )
    return stored_bulk_df.unionByName(stored_updates_df)


def replicate_log(
    spark: SparkSession,
    log: str,
    feed: str,
    replica: str,
    state: str,
    *,
    joins_at: datetime | None = None,
    fail_over: bool = False,
    stage_records: int = 0,
) -> None:
    """Sync the replication feed from an operation log, then sync the replica from the feed.

    Rerun to resume. With ``fail_over``, a backup that has not yet joined is attached at the end.
    """
    primary = ReplicaFeedStream(spark, feed, f"{state}/feed", joins_at, stage_records)
    primary.catch_up(stream_table(spark, log, KV_LOG))
    if fail_over:
        primary.attach()
    backup = ReplicaStream(spark, replica, f"{state}/replica")
    backup.catch_up(stream_table(spark, feed, REPLICA_FEED))


def rejoin_backups(
    spark: SparkSession,
    log: str,
    events: str,
    feeds: str,
    replicas: str,
    state: str,
    *,
    every: str | None = None,
    finish: bool = False,
    stage_records: int = 0,
) -> RunningJob | None:
    """Replicate a store across membership events such as '2 joins 2024-03-06, 1 fails 2024-03-08'.

    Node 1 starts as the primary. Rerun to resume. With ``finish``, any pending events are applied
    after the last operation.
    """
    schedule = [Event.parse(event) for event in events.split(",") if event.strip()]
    job = ReplicaSetStream(spark, feeds, replicas, state, schedule, stage_records)
    operations_df = stream_table(spark, log, KV_LOG)
    return (
        job.finish(operations_df) if finish else job.start(operations_df, every=every)
    )


def lookup_values(spark: SparkSession, keys: str, store: str, output: str) -> DataFrame:
    """Look up each distinct kv_key from a table in a snapshot or any replica."""
    keys_df = read_table(spark, keys, "kv_key string").distinct()
    stored_df = read_stored_values(spark, store)
    return write_table(
        keyvalue.lookup_values(keys_df, stored_df, also=["write_version"]), output
    )
