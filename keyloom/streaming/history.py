"""Streaming jobs over an operation history. Rows may arrive out of order and arbitrarily late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.functions.integers import INT64_MIN
from keyloom.operators.history import throughput
from keyloom.operators.linearizability import (
    JUNK,
    ZONE_KEYS,
    ZONE_SCHEMA,
    is_initial,
    score_zones,
    value_zones,
)
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable, UpsertTable
from keyloom.streaming.job import StatefulJob, StreamJob
from keyloom.streaming.state import GroupedState, KeyedState

# Linearizability violations for a value, versioned by its call count.
_VIOLATIONS_SCHEMA = (
    "kv_key string, kv_value string, calls bigint, junk_reads bigint, "
    "read_before_write boolean, order_conflict boolean"
)


class ThroughputStream(StreamJob):
    """Aggregates calls, failures and latency per second, updating past windows for late rows."""

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        schema = (
            "epoch_second bigint, op string, completed bigint, failed bigint, "
            "mean_latency_us double, max_latency_us bigint"
        )
        super().__init__(
            UpsertTable(spark, output, schema, ["epoch_second", "op"]), state_dir
        )

    def transform(self, history: DataFrame) -> DataFrame:
        return throughput(history)


class _ZonesStream(StatefulJob):
    """Publishes each batch's changed zones, plus a null-value row per key with their time span."""

    def __init__(self, spark: SparkSession, state_dir: str):
        schema = f"{ZONE_SCHEMA}, first_lo bigint, last_hi bigint"
        super().__init__(AppendTable(spark, f"{state_dir}/log", schema), state_dir)

    def parts(self, history: DataFrame) -> Sequence[DataFrame]:
        return [value_zones(history)]

    def apply(self, batch_id: int, zones: DataFrame) -> None:
        spans = (
            zones.groupBy("kv_key")
            .agg(*_time_span_aggregates())
            .toDF("kv_key", "first_lo", "last_hi")
        )
        self.output.append(zones.unionByName(spans, allowMissingColumns=True), batch_id)


class _ViolationsStream(StatefulJob):
    """Scores changed zones together with the stored zones that overlap their time span."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str, zones_job: _ZonesStream):
        super().__init__(
            AppendTable(spark, f"{state_dir}/log", _VIOLATIONS_SCHEMA),
            state_dir,
            zones_job,
        )
        bounds = dict(zip(("least_lo", "most_hi"), _time_span_aggregates()))
        self.zones = GroupedState(
            spark, f"{state_dir}/zones", ZONE_SCHEMA, ["kv_key"], bounds
        )

    def parts(self, changes: DataFrame) -> Sequence[DataFrame]:
        is_span = F.col("kv_value").isNull()
        spans = changes.filter(is_span).select("kv_key", "first_lo", "last_hi")
        overlapping_zones = self.zones.recall(
            spans, "least_lo < last_hi AND first_lo < most_hi"
        )
        return changes.filter(~is_span).drop("first_lo", "last_hi"), overlapping_zones

    def apply(
        self, batch_id: int, changed_zones: DataFrame, overlapping_zones: DataFrame
    ) -> None:
        call_count = F.col("puts") + F.col("gets")
        zone_versions = changed_zones.withColumn("is_changed", F.lit(True)).unionByName(
            overlapping_zones, True
        )
        latest_zones = zone_versions.groupBy(*ZONE_KEYS).agg(
            F.max_by(F.struct("*"), call_count).alias("zone")
        )
        scored_zones = score_zones(materialize(latest_zones.select("zone.*"), "zones"))
        junk_reads = F.when(F.col("score") == JUNK, F.col("gets")).otherwise(0)
        violations = scored_zones.filter(F.col("is_changed") | F.col("order_conflict"))
        violations = violations.withColumns(
            {"calls": call_count, "junk_reads": junk_reads}
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(violations, batch_id),
            lambda: self.zones.add(changed_zones, batch_id),
        )


class HistoryAuditStream(StatefulJob):
    """Checks linearizability per key incrementally, without rescanning the key's full history.

    Calls are aggregated into one zone per value. New calls can only widen a zone, so existing
    conflicts persist and any new conflict involves a changed zone. A value's other violations
    depend only on its own calls, so a late put clears reads previously classified as junk.
    """

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        schema = "kv_key string, junk_reads bigint, violating_values bigint, linearizable boolean"
        self.verdicts = KeyedState(spark, output, schema, ["kv_key"])
        self.values = KeyedState(
            spark, f"{state_dir}/values", _VIOLATIONS_SCHEMA, ZONE_KEYS
        )
        violations_job = _ViolationsStream(
            spark, f"{state_dir}/faults", _ZonesStream(spark, f"{state_dir}/zones")
        )
        super().__init__(self.verdicts.changes, state_dir, violations_job)

    def parts(self, violations: DataFrame) -> Sequence[DataFrame]:
        return (
            violations,
            self.values.recall(violations),
            self.verdicts.recall(violations),
        )

    def apply(
        self,
        batch_id: int,
        violations: DataFrame,
        previous_violations: DataFrame,
        verdicts: DataFrame,
    ) -> None:
        # Force a sort-merge join: compression can make a large batch look small enough to broadcast.
        previous_violations = previous_violations.join(
            violations.hint("merge"), ZONE_KEYS, "left_semi"
        )
        latest = F.max(F.struct("calls", "junk_reads", "read_before_write")).alias(
            "newest"
        )
        merged = violations.unionByName(
            previous_violations, allowMissingColumns=True
        ).groupBy(*ZONE_KEYS)
        merged = merged.agg(latest, F.bool_or("order_conflict").alias("order_conflict"))
        current_violations = self.values.update(
            merged.select("*", "newest.*"), batch_id
        )
        junk_reads = F.sum("junk_reads")
        violating_values = F.sum("violating_values")
        totals = (
            verdicts.drop("linearizable")
            .union(_signed_violation_counts(previous_violations, -1))
            .withColumn("is_touched", F.lit(False))
            .union(
                _signed_violation_counts(current_violations, 1).withColumn(
                    "is_touched", F.lit(True)
                )
            )
            .groupBy("kv_key")
            .agg(
                junk_reads,
                violating_values,
                junk_reads + violating_values == 0,
                F.max("is_touched").alias("is_touched"),
            )
            .filter("is_touched")
            .drop("is_touched")
        )
        self.verdicts.update(totals.toDF(*verdicts.columns), batch_id)


def _time_span_aggregates() -> tuple[Column, Column]:
    """Return min and max aggregates bounding the time span in which the zones can conflict."""
    return F.min(F.when(is_initial(), INT64_MIN).otherwise(F.col("lo"))), F.max("hi")


def _signed_violation_counts(violations: DataFrame, sign: int) -> DataFrame:
    violation_flag = (F.col("read_before_write") | F.col("order_conflict")).cast("int")
    return violations.select(
        "kv_key", sign * F.col("junk_reads"), sign * violation_flag
    )
