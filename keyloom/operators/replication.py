"""Replicate a key-value store and validate the replica against the primary.

A feed has ``seq`` (arrival order), ``kv_key``, ``kv_value`` and ``write_version``. Rows without a
version are *bulk rows* from the initial snapshot and never overwrite existing values. All other
rows are *updates*: the highest version wins, with ties broken by the latest arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.changelog import get_latest_records
from keyloom.operators.keyvalue import is_write
from keyloom.operators.windows import Frame, SlicedWindow, highest, row_count

# Sentinel version for values loaded from the initial snapshot.
BULK_VERSION = -1

_WRITE_COLUMNS = ("seq", "kv_key", "kv_value")


def is_update() -> Column:
    return F.col("write_version").isNotNull()


def bulk_snapshot(feed: DataFrame) -> DataFrame:
    """Return ``(kv_key, kv_value, write_version)`` from the first bulk row of each key."""
    return (
        feed.filter(~is_update())
        .groupBy("kv_key")
        .agg(F.min_by("kv_value", "seq").alias("kv_value"))
        .withColumn("write_version", F.lit(BULK_VERSION).cast("bigint"))
    )


def replica_state(feed: DataFrame) -> DataFrame:
    """Return ``(kv_key, kv_value, write_version)`` after applying the entire feed.

    The result is independent of row order. Supports streaming.
    """
    return feed.groupBy("kv_key").agg(_winning_row()).select(*_winning_columns())


def backfill_snapshot(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert keys missing from ``target``, using each key's earliest ``incoming`` row by ``seq``.

    Returns ``(kv_key, kv_value, seq, origin)``, where ``origin`` is ``target`` or ``incoming``.
    """
    columns = ["kv_key", "kv_value", "seq"]
    combined = target.select(*columns, F.lit(False).alias("is_new")).union(
        incoming.select(*columns, F.lit(True))
    )
    origin = F.when(F.col("first.is_new"), "incoming").otherwise("target")
    return (
        combined.groupBy("kv_key")
        .agg(F.min(F.struct("is_new", "seq", "kv_value")).alias("first"))
        .select("kv_key", "first.kv_value", "first.seq", origin.alias("origin"))
    )


def merge_versioned(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Idempotently upsert feed rows into a ``(kv_key, kv_value, write_version)`` target.

    Each key's ``outcome`` is ``inserted``, ``updated``, or ``kept`` if no update has a version at
    least as high as the stored one.
    """
    existing = target.select(
        "kv_key",
        "kv_value",
        F.nullif("write_version", F.lit(BULK_VERSION)).alias("write_version"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    outcome = (
        F.when(F.col("winner.arrival").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        existing.unionByName(feed.select(*existing.columns))
        .groupBy("kv_key")
        .agg(_winning_row(), F.bool_or(F.col("seq").isNull()).alias("was_stored"))
        .select(*_winning_columns(), outcome.alias("outcome"))
    )


def bootstrap_feed(log: DataFrame, cutover_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Return the initial snapshot and the updates for a replica that joins at ``cutover_ts``.

    The cutover is the lowest ``seq`` at or after that timestamp. The snapshot holds the state
    before the cutover; the remaining writes become updates, versioned consecutively from 1.
    """
    cutover_seq = get_cutover_seq(log, cutover_ts)
    is_live = F.lit(False) if cutover_seq is None else F.col("seq") >= cutover_seq
    writes = log.filter(is_write()).select(*_WRITE_COLUMNS)
    return bulk_rows(writes.filter(~is_live)), assign_write_versions(
        writes.filter(is_live)
    )


def get_cutover_seq(log: DataFrame, cutover_ts: datetime) -> int | None:
    """Return the lowest ``seq`` at or after ``cutover_ts``, or None if there is no such row."""
    return log.filter(F.col("ts") >= cutover_ts).agg(F.min("seq")).first()[0]


def bulk_rows(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key as an unversioned feed row."""
    null_version = F.lit(None).cast("bigint").alias("write_version")
    return get_latest_records(writes, ["kv_key"], "kv_value").select(
        *_WRITE_COLUMNS, null_version
    )


def assign_write_versions(writes: DataFrame, after: int = 0) -> DataFrame:
    """Deduplicate writes and assign consecutive versions from ``after + 1`` in ``seq`` order."""
    numbered = SlicedWindow.fit(writes, [], ["seq"]).scan(
        writes, {"n": row_count()}, distinct=True
    )
    return numbered.select(*writes.columns, (after + F.col("n")).alias("write_version"))


def replica_divergence(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the replica's ``missing``, ``extra`` and ``different`` keys, with both values."""
    expected = F.col("primary_value")
    actual = F.col("replica_value")
    kind = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("different")
    )
    return (
        primary.select("kv_key", F.col("kv_value").alias("primary_value"))
        .join(
            replica.select("kv_key", F.col("kv_value").alias("replica_value")),
            "kv_key",
            "full",
        )
        .filter(~expected.eqNullSafe(actual))
        .select("kv_key", kind.alias("kind"), expected, actual)
    )


def stale_updates(feed: DataFrame) -> DataFrame:
    """Return updates that arrived after a higher version (``stored_version``) of the same key."""
    updates = feed.filter(is_update()).select("seq", "kv_key", "write_version")
    return (
        SlicedWindow.fit(updates, ["kv_key"], ["seq"])
        .scan(
            updates,
            {"stored_version": highest("write_version", Frame.BEFORE)},
            distinct=True,
        )
        .filter(F.col("write_version") < F.col("stored_version"))
    )


def version_gaps(feed: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing versions between 1 and the highest version seen."""
    version = F.col("write_version")
    versions = feed.filter(version >= 1).select(version)
    previous_version = F.coalesce("previous", F.lit(0))
    return (
        SlicedWindow.fit(versions, [], ["write_version"])
        .scan(versions, {"previous": highest(version, Frame.BEFORE)}, distinct=True)
        .filter(version - previous_version > 1)
        .select(
            (previous_version + 1).alias("first_missing"),
            (version - 1).alias("last_missing"),
            (version - previous_version - 1).alias("missing"),
        )
    )


def _winning_row() -> Column:
    """Select each key's winning row using a total order, so processing order does not matter.

    A row with a null ``seq`` is already stored and is treated as the earliest arrival.
    """
    tiebreaker = F.when(is_update(), F.col("seq")).otherwise(F.bitwise_not("seq"))
    is_stored_bulk = ~is_update() & F.col("seq").isNull()
    sort_key = F.struct(
        "write_version", is_stored_bulk, tiebreaker.alias("arrival"), "kv_value"
    )
    return F.max(sort_key).alias("winner")


def _winning_columns() -> list[Column]:
    version = F.coalesce("winner.write_version", F.lit(BULK_VERSION))
    return [F.col("kv_key"), F.col("winner.kv_value"), version.alias("write_version")]
