"""Linearizability checks for an operation history that avoid pairwise comparisons.

The puts of one value on one key and the gets that return it form a *zone* (Gibbons and Korach,
"Testing Shared Memories", 1997). Its ``lo`` is their earliest end time and its ``hi`` their latest
start time. Two zones of a key conflict when each one's ``lo`` is below the other's ``hi``, because
each value would then have to precede the other.

If zone A has a lower ``lo + hi`` than zone B, then ``A.hi - B.lo`` is the smaller of the two
overlaps. With a key's zones sorted in that order, a running maximum of ``hi`` and a running minimum
of ``lo`` detect every conflict. If there are no conflicts, the sort order is a linearization.

Every key is initialized by a put of ``''`` at negative infinity. A put without a response ends at
positive infinity. Gets without a response and calls with a null value are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import INT64_MIN, INT64_MAX
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, highest, lowest, row_count
from keyloom.sources.scratch import materialize

ZONE_KEYS = ["kv_key", "kv_value"]
ZONE_SCHEMA = (
    "kv_key string, kv_value string, puts bigint, gets bigint, lo bigint, hi bigint, "
    "first_put_start bigint, first_get_end bigint"
)

# Score codes for a value: consistent, violating, or read but never written.
SOUND, VIOLATING, JUNK = 0, 1, 2


def is_put() -> Column:
    return F.col("op") == "put"


def is_initial() -> Column:
    return F.col("kv_value") == ""


def filter_auditable_calls(history: DataFrame) -> DataFrame:
    is_completed_get = (F.col("op") == "get") & F.col("end_us").isNotNull()
    return history.filter(F.col("kv_value").isNotNull() & (is_put() | is_completed_get))


def value_zones(history: DataFrame) -> DataFrame:
    """Aggregate the history into one ``ZONE_SCHEMA`` row per key and value.

    A null ``lo`` represents positive infinity. Supports streaming DataFrames.
    """
    return (
        filter_auditable_calls(history)
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count_if(is_put()).alias("puts"),
            F.count_if(~is_put()).alias("gets"),
            F.min("end_us").alias("lo"),
            F.max("start_us").alias("hi"),
            F.min(F.when(is_put(), F.col("start_us"))).alias("first_put_start"),
            F.min(F.when(~is_put(), F.col("end_us"))).alias("first_get_end"),
        )
    )


def score_zones(zones: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add each zone's ``order`` within its key, violation flags, ``score`` and ``slack_us``.

    The slack is the clock error that would explain the zone's reads before writes and its conflicts
    with preceding zones. ``like`` is an optional history to sample instead of the zones.
    """
    lo, hi = F.col("lo"), F.col("hi")
    is_unwritten = (F.col("puts") == 0) & ~is_initial()
    zones_with_order = zones.withColumn("order", _zone_order(lo, hi))
    sample_source = zones_with_order
    if like is not None:
        sample_source = like.withColumn(
            "order", _zone_order(F.col("end_us"), F.col("start_us"))
        )
    with_bounds = SlicedWindow.fit(
        sample_source, ["kv_key"], ["order"], then_by=["kv_value"]
    ).scan(
        zones_with_order,
        {
            "earlier_hi": highest(F.when(~is_unwritten, hi), Frame.BEFORE),
            "later_lo": lowest(F.when(~is_unwritten, lo), Frame.AFTER),
        },
    )
    overlap_us = F.when(~is_unwritten, F.col("earlier_hi") - lo)
    early_read_us = F.when(
        ~is_initial(), F.col("first_put_start") - F.col("first_get_end")
    )
    order_conflict = _is_true(
        (overlap_us > 0) | (~is_unwritten & (F.col("later_lo") < hi))
    )
    read_before_write = _is_true(early_read_us > 0)
    has_violation = order_conflict | read_before_write
    score = F.when(is_unwritten, JUNK).when(has_violation, VIOLATING).otherwise(SOUND)
    return with_bounds.select(
        *zones_with_order.columns,
        order_conflict.alias("order_conflict"),
        read_before_write.alias("read_before_write"),
        score.alias("score"),
        F.greatest(overlap_us, early_read_us, F.lit(0)).alias("slack_us"),
    )


def score_history(history: DataFrame) -> DataFrame:
    return score_zones(value_zones(history), like=history)


def key_verdicts(scored_zones: DataFrame) -> DataFrame:
    """Return ``junk_reads``, ``violating_values`` and a ``linearizable`` flag for each key."""
    score = F.col("score")
    return scored_zones.groupBy("kv_key").agg(
        F.sum(F.when(score == JUNK, F.col("gets")).otherwise(0)).alias("junk_reads"),
        F.count_if(score == VIOLATING).alias("violating_values"),
        F.bool_and(score == SOUND).alias("linearizable"),
    )


def audit_summary(scored_zones: DataFrame) -> DataFrame:
    """Aggregate the per-key audit results into a single summary row."""
    failed_key_count = F.count_if(~F.col("linearizable"))
    return key_verdicts(scored_zones.filter(F.col("score") != SOUND)).agg(
        F.coalesce(F.sum("junk_reads"), F.lit(0)).alias("junk_reads"),
        F.coalesce(F.sum("violating_values"), F.lit(0)).alias("violating_values"),
        failed_key_count.alias("bad_keys"),
        (failed_key_count == 0).alias("linearizable"),
    )


def linearizability_violations(history: DataFrame) -> DataFrame:
    """Return ``(kv_key, kv_value, reason)`` for each violation.

    ``reason`` is either ``read_before_write`` or ``order_conflict``.
    """
    reasons = [
        F.when(F.col(name), name) for name in ("read_before_write", "order_conflict")
    ]
    return (
        score_history(history)
        .filter(F.col("score") == VIOLATING)
        .select(
            *ZONE_KEYS, F.explode(F.array_compact(F.array(*reasons))).alias("reason")
        )
    )


def clock_slack(history: DataFrame) -> DataFrame:
    """Return ``slack_us`` for each key with timing violations.

    This is the smallest offset that resolves the violations when added to every end time.
    """
    return (
        score_history(history)
        .filter(F.col("slack_us") > 0)
        .groupBy("kv_key")
        .agg(F.max("slack_us").alias("slack_us"))
    )


def junk_reads(history: DataFrame) -> DataFrame:
    """Return the gets whose value was never written to their key by a completed or pending put."""
    calls = filter_auditable_calls(history)
    gets = calls.filter(~is_put() & ~is_initial()).drop("op")
    written_values = calls.filter(is_put()).select(*ZONE_KEYS).distinct()
    return lookup_join(gets, written_values, ZONE_KEYS, "left_anti").select(
        *gets.columns
    )


def linearization_order(history: DataFrame) -> DataFrame:
    """Return a valid linearization of each linearizable key as ``(op_id, kv_key, place)``.

    Keys are excluded if a value is put twice, ``''`` is put, or a call ends before it starts.
    """
    calls = filter_auditable_calls(history)
    zones = materialize(score_history(history), "zones")
    is_ambiguous = F.col("puts") > F.when(is_initial(), 0).otherwise(1)
    excluded_keys = (
        zones.filter(is_ambiguous | (F.col("score") != SOUND))
        .select("kv_key")
        .union(calls.filter(F.col("end_us") < F.col("start_us")).select("kv_key"))
        .distinct()
    )
    orders = lookup_join(
        zones.select(*ZONE_KEYS, "order"), excluded_keys, ["kv_key"], "left_anti"
    )
    # Within a zone, sort the put first and then the gets by start time.
    sort_key = F.struct((~is_put()).alias("is_get"), "start_us", "op_id")
    calls_with_order = materialize(
        lookup_join(
            calls.select(*ZONE_KEYS, sort_key.alias("turn")), orders, ZONE_KEYS
        ),
        "placed-calls",
    )
    return (
        SlicedWindow.fit(calls_with_order, ["kv_key"], ["order", "kv_value", "turn"])
        .scan(calls_with_order, {"place": row_count()})
        .select("turn.op_id", "kv_key", "place")
    )


def _zone_order(lo: Column, hi: Column) -> Column:
    """Build a sort key from twice the zone's midpoint and a hash tiebreaker.

    The hash allows zones with equal midpoints to be split across slices.
    """
    bounds_sum = F.when(is_initial(), INT64_MIN).otherwise(
        F.coalesce(lo + hi, F.lit(INT64_MAX))
    )
    return F.struct(bounds_sum.alias("middle"), F.xxhash64("kv_value").alias("tie"))


def _is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
