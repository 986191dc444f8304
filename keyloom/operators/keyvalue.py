"""Reconstruct a key-value store's state and read results from its call log.

The log has ``seq``, ``op``, ``kv_key`` and ``kv_value``. Calls apply in ``seq`` order and may be
delivered twice. The store does not support deletes: it rejects a put of null and returns ``''``
for a missing key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.changelog import get_latest_records
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import (
    Frame,
    SlicedWindow,
    highest,
    nearest,
    run_detection_steps,
)


def is_write() -> Column:
    return (F.col("op") == "put") & F.col("kv_value").isNotNull()


def is_get() -> Column:
    return F.col("op") == "get"


def select_writes_and_gets(log: DataFrame) -> DataFrame:
    """Return ``(seq, kv_key, kv_value)`` for writes and gets; a null value identifies a get."""
    written_value = F.when(is_write(), F.col("kv_value")).alias("kv_value")
    return log.filter(is_write() | is_get()).select("seq", "kv_key", written_value)


def snapshot(log: DataFrame) -> DataFrame:
    """Return ``(kv_key, kv_value, seq)`` for the latest write to each key."""
    return get_latest_records(log.filter(is_write()), ["kv_key"], "kv_value")


def replay_reads(log: DataFrame) -> DataFrame:
    """Resolve each get to the latest preceding write to its key, identified by ``write_seq``."""
    write = F.when(F.col("kv_value").isNotNull(), F.struct("seq", "kv_value"))
    return (
        SlicedWindow.fit(log, ["kv_key"], ["seq"])
        .scan(select_writes_and_gets(log), {"write": nearest(write)}, distinct=True)
        .filter(F.col("kv_value").isNull())
        .select(
            "seq",
            "kv_key",
            F.coalesce("write.kv_value", F.lit("")).alias("kv_value"),
            F.col("write.seq").alias("write_seq"),
        )
    )


def apply_calls_to_state(state: DataFrame, calls: DataFrame) -> DataFrame:
    """Deduplicate calls and add each key's ``current`` value, continuing from ``state``.

    ``calls`` comes from ``select_writes_and_gets``. A state row holds its key's latest write, if
    any, and the ``seq`` of its ``last_call``; it is also returned, with a null ``is_old``. A put is
    flagged ``is_old`` unless it is newer than that write, and a get unless newer than that call.
    """
    is_stored = F.col("last_call").isNotNull()
    window_aggs = {
        "current": nearest("kv_value"),
        "marks": highest(F.when(is_stored, F.struct("seq", "last_call")), Frame.WHOLE),
    }
    watermark = F.when(F.col("kv_value").isNull(), F.col("marks.last_call")).otherwise(
        F.col("marks.seq")
    )
    return (
        SlicedWindow.fit(calls, ["kv_key"], ["seq"])
        .scan(
            state.unionByName(calls, allowMissingColumns=True),
            window_aggs,
            distinct=True,
        )
        .withColumn(
            "is_old",
            F.when(~is_stored, F.coalesce(F.col("seq") <= watermark, F.lit(False))),
        )
        .drop("marks")
    )


def value_intervals(log: DataFrame) -> DataFrame:
    """Return the ``seq`` range, write count and get count for each run of equal writes to a key."""
    return (
        SlicedWindow.fit(log, ["kv_key"], ["seq"])
        .scan(
            select_writes_and_gets(log),
            *run_detection_steps(F.col("kv_value"), F.col("seq")),
            distinct=True,
        )
        .filter(F.col("run").isNotNull())
        .groupBy("kv_key", F.col("run").alias("from_seq"))
        .agg(
            F.max("next_run").alias("to_seq"),
            F.max("kv_value").alias("kv_value"),
            F.count("kv_value").alias("writes"),
            F.count_if(F.col("kv_value").isNull()).alias("gets"),
        )
    )


def snapshot_diff(log: DataFrame, from_ts: datetime, to_ts: datetime) -> DataFrame:
    """Return the keys that were ``added`` or ``changed`` between two timestamps.

    ``ts`` determines which writes each snapshot includes, but the latest is still chosen by ``seq``.
    """

    def get_value_as_of(timestamp: datetime) -> Column:
        return F.max_by("kv_value", F.when(F.col("ts") < timestamp, F.col("seq")))

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    return (
        log.filter(is_write() & (F.col("ts") < max(from_ts, to_ts)))
        .groupBy("kv_key")
        .agg(
            get_value_as_of(from_ts).alias("old_value"),
            get_value_as_of(to_ts).alias("new_value"),
        )
        .filter(new_value.isNotNull() & ~new_value.eqNullSafe(old_value))
        .withColumn("kind", F.when(old_value.isNull(), "added").otherwise("changed"))
        .select("kv_key", "kind", old_value, new_value)
    )


def lookup_values(
    requests: DataFrame,
    state: DataFrame,
    default: str | None = "",
    like: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Look up each requested key's ``kv_value``, or ``default``, and add a ``found`` flag.

    ``like`` is a cheaper DataFrame with the same key distribution as ``requests``, and ``also``
    lists additional state columns to include.
    """
    values = state.select("kv_key", "kv_value", *also, F.lit(True).alias("found"))
    return lookup_join(requests, values, ["kv_key"], "left", like).withColumns(
        {
            "kv_value": F.coalesce("kv_value", F.lit(default)),
            "found": F.col("found").isNotNull(),
        }
    )
