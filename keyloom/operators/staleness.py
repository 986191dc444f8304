"""Measure read staleness in an operation history, in elapsed time and in versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import INT64_MIN, INT64_MAX
from keyloom.operators.linearizability import (
    ZONE_KEYS,
    filter_auditable_calls,
    is_initial,
    is_put,
    score_zones,
    value_zones,
)
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import (
    WindowAggregate,
    Frame,
    SlicedWindow,
    lowest,
    nearest,
    total,
)
from keyloom.sources.scratch import materialize

_UNEXPLAINED = "unexplained"
# Event kinds, in tie-breaking order for equal timestamps.
_LAST_READ, _WRITE_STARTS, _WRITE_DUE = 0, 1, 2


def stale_reads(history: DataFrame) -> DataFrame:
    """Return gets that started after their value was overwritten, with the lag in ``staleness_us``.

    A value is overwritten by a put of another value that starts after all its own puts have ended.
    """
    calls = filter_auditable_calls(history)
    gets = calls.filter(~is_put()).select("op_id", *ZONE_KEYS, "start_us")
    staleness = F.col("start_us") - F.col("overwritten_us")
    return (
        lookup_join(gets, _overwrite_times(calls), ZONE_KEYS)
        .filter(staleness > 0)
        .select("op_id", *ZONE_KEYS, staleness.alias("staleness_us"))
    )


def _overwrite_times(calls: DataFrame) -> DataFrame:
    """Return the earliest end time among the puts that overwrite each value."""
    put_end = F.when(is_put(), F.coalesce("end_us", F.lit(INT64_MAX))).otherwise(
        INT64_MIN
    )
    last_put_ends = (
        calls.filter(is_put() | is_initial())
        .groupBy(*ZONE_KEYS)
        .agg(F.max(put_end).alias("time_us"))
    )
    puts = calls.filter(is_put() & F.col("end_us").isNotNull()).select(
        *ZONE_KEYS, F.col("start_us").alias("time_us"), "op_id", "end_us"
    )
    # A probe row has a null op_id, so it sorts before puts that start at the same timestamp.
    # Adding one microsecond ensures that exactly the strictly later puts sort after it.
    probes = last_put_ends.filter(F.col("time_us") < INT64_MAX).withColumn(
        "time_us", F.col("time_us") + 1
    )
    put = F.when(F.col("op_id").isNotNull(), F.struct("end_us", "kv_value"))
    earliest = F.col("first")
    value_differs = earliest.kv_value != F.col("kv_value")
    # A put that ends before it starts can sort after its own value's probe row, so also track the
    # earliest end time among values other than that of the earliest-ending put.
    runner_up_end = F.when(
        put.isNotNull() & value_differs, F.greatest("end_us", earliest.end_us)
    )
    return (
        SlicedWindow.fit(puts, ["kv_key"], ["time_us", "op_id"])
        .scan(
            puts.unionByName(probes, allowMissingColumns=True),
            {"first": lowest(put, Frame.AFTER)},
            {"runner_up": lowest(runner_up_end, Frame.AFTER)},
        )
        .filter(F.col("op_id").isNull() & earliest.isNotNull())
        .select(
            *ZONE_KEYS,
            F.when(value_differs, earliest.end_us)
            .otherwise(F.col("runner_up"))
            .alias("overwritten_us"),
        )
    )


def version_staleness(history: DataFrame) -> DataFrame:
    """Bound each key's k-atomicity: the least k where every read sees one of the last k writes.

    The upper bound ``k_estimate`` comes from an ordering consistent with real time that places each
    write as late as its reads allow and each read as early as possible. The lower bound
    ``k_at_least`` counts only writes that fall between a read and its write in every ordering.
    Both are 1 if and only if the key's reads are linearizable. Reads with no matching earlier write
    satisfy no k; they are counted but excluded from the bounds.
    """
    zones = materialize(
        score_zones(value_zones(_attribute_reads(history)), like=history), "zones"
    )
    is_unexplained = F.col("kv_value") == _UNEXPLAINED
    key_stats = zones.groupBy("kv_key").agg(
        F.sum("gets").alias("reads"),
        F.sum(F.when(is_unexplained, F.col("gets")).otherwise(0)).alias(
            "unexplained_reads"
        ),
        F.bool_or("order_conflict").alias("conflicts"),
    )

    def compute_k_bound(write_count_col: str) -> Column:
        return (
            F.when(F.col("conflicts"), F.greatest(write_count_col, F.lit(1))).otherwise(
                0
            )
            + 1
        )

    return key_stats.join(_max_intervening_writes(zones), "kv_key", "left").select(
        "kv_key",
        "reads",
        "unexplained_reads",
        compute_k_bound("forced").alias("k_at_least"),
        compute_k_bound("placed").alias("k_estimate"),
    )


def _max_intervening_writes(zones: DataFrame) -> DataFrame:
    """Return the maximum number of writes between any write and its last read, per key.

    A write's deadline (``due``) is its zone's ``lo``. ``placed`` counts writes with a deadline in
    that interval, and ``forced`` is a lower bound on how many of them also start in it.
    """
    lo, hi = F.col("lo"), F.col("hi")
    is_write = (F.col("puts") > 0) & lo.isNotNull()

    def build_event(condition: Column, time: Column, kind: int) -> Column:
        return F.when(
            condition, F.struct(time.alias("time_us"), F.lit(kind).alias("kind"))
        )

    def count_events(kind: int) -> WindowAggregate:
        return total((F.col("kind") == kind).cast("int"))

    def get_count_at(count_col: str, kind: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("kind") == kind, F.col(count_col))), F.lit(0)
        )

    zone_events = F.array(
        build_event(is_initial() | (is_write & (hi > lo)), hi, _LAST_READ),
        build_event(is_write, F.col("first_put_start"), _WRITE_STARTS),
        build_event(is_write, lo, _WRITE_DUE),
    )
    events = zones.select(
        *ZONE_KEYS, "order.tie", F.inline(F.array_compact(zone_events))
    )
    due_before_read = get_count_at("due", _LAST_READ)
    return (
        SlicedWindow.fit(
            events, ["kv_key"], ["time_us", "kind", "tie"], then_by=["kv_value"]
        )
        .scan(
            events,
            {"started": count_events(_WRITE_STARTS), "due": count_events(_WRITE_DUE)},
        )
        .groupBy(*ZONE_KEYS)
        .agg(
            (due_before_read - get_count_at("started", _WRITE_DUE)).alias("forced"),
            (due_before_read - get_count_at("due", _WRITE_DUE)).alias("placed"),
        )
        .groupBy("kv_key")
        .agg(F.max("forced").alias("forced"), F.max("placed").alias("placed"))
    )


def _attribute_reads(history: DataFrame) -> DataFrame:
    """Replace each value with its put's ``op_id``, so a value written twice counts as two writes.

    Each get is attributed to the latest put of its value that starts no later than the get ends.
    """
    start, end = F.col("start_us"), F.col("end_us")
    calls = (
        filter_auditable_calls(history)
        .withColumn("end_us", F.when(end < start, start).otherwise(end))
        .withColumns(
            {"time_us": F.when(is_put(), start).otherwise(end), "is_get": ~is_put()}
        )
    )
    fallback_value = F.when(is_initial(), "").otherwise(_UNEXPLAINED)
    return (
        SlicedWindow.fit(calls, ZONE_KEYS, ["time_us", "is_get", "op_id"])
        .scan(calls, {"source": nearest(F.when(is_put(), F.col("op_id")))})
        .withColumn(
            "kv_value", F.coalesce(F.col("source").cast("string"), fallback_value)
        )
    )
