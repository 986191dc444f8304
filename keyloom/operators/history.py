"""Throughput metrics, latency metrics and validation for an operation history.

A history has one row per call: ``op_id``, ``thread_id``, ``op``, ``kv_key``, ``kv_value``,
``start_us`` and ``end_us``. A call with a null ``end_us`` received no response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.clock import SECOND_US
from keyloom.functions.integers import floor_div, truncating_div
from keyloom.operators.windows import (
    Frame,
    SlicedWindow,
    highest,
    nearest,
    row_count,
    total,
)

INVOCATION, RESPONSE = "invocation", "response"

_EXACT_DECIMAL_TYPE = "decimal(28, 0)"


def latency_us() -> Column:
    return F.col("end_us") - F.col("start_us")


def operation_stats(history: DataFrame) -> DataFrame:
    """Return one row of completed ``ops``, ``failed`` calls, ``ops_per_s`` and ``avg_latency_ms``.

    Throughput is truncated to an integer and latency to two decimals, using exact arithmetic.
    """
    ops, elapsed = F.col("ops"), F.col("elapsed")
    ops_per_second = truncating_div(ops.cast(_EXACT_DECIMAL_TYPE) * SECOND_US, elapsed)
    hundredths_ms = truncating_div(F.col("latency"), ops * 10)
    return history.agg(
        F.count("end_us").alias("ops"),
        F.count_if(F.col("end_us").isNull()).alias("failed"),
        (F.max("end_us") - F.min("start_us")).alias("elapsed"),
        F.sum(latency_us().cast(_EXACT_DECIMAL_TYPE)).alias("latency"),
    ).select(
        "ops",
        "failed",
        F.when(elapsed > 0, ops_per_second).alias("ops_per_s"),
        F.when(ops > 0, hundredths_ms / 100).alias("avg_latency_ms"),
    )


def client_requests(history: DataFrame) -> DataFrame:
    """Group each call with its retries into ``(op_id, thread_id, start_us, attempts, wait_us)``.

    A thread retries until it gets a response, so its count of prior responses identifies a request.
    """
    calls = history.select("thread_id", "start_us", "op_id", "end_us")
    prior_response_count = total(F.when(F.col("end_us").isNotNull(), 1), Frame.BEFORE)
    return (
        SlicedWindow.fit(calls, ["thread_id"], ["start_us", "op_id"])
        .scan(calls, {"request": prior_response_count})
        .groupBy("thread_id", "request")
        .agg(
            F.min_by("op_id", F.struct("start_us", "op_id")).alias("op_id"),
            F.min("start_us").alias("start_us"),
            F.count("*").alias("attempts"),
            (F.max("end_us") - F.min("start_us")).alias("wait_us"),
        )
        .select("op_id", "thread_id", "start_us", "attempts", "wait_us")
    )


def request_stats(requests: DataFrame) -> DataFrame:
    """Return one row with the ``answered`` count and ``mean_wait_ms``, truncated to two decimals."""
    answered_count = F.count("wait_us")
    hundredths_ms = truncating_div(
        F.sum(F.col("wait_us").cast(_EXACT_DECIMAL_TYPE)), answered_count * 10
    )
    mean_wait_ms = F.when(answered_count > 0, hundredths_ms / 100)
    return requests.agg(
        answered_count.alias("answered"), mean_wait_ms.alias("mean_wait_ms")
    )


def throughput(history: DataFrame) -> DataFrame:
    """Aggregate completions, failures and latency by start second and ``op``. Supports streaming."""
    epoch_second = floor_div(F.col("start_us"), SECOND_US).alias("epoch_second")
    return history.groupBy(epoch_second, "op").agg(
        F.count("end_us").alias("completed"),
        F.count_if(F.col("end_us").isNull()).alias("failed"),
        F.avg(latency_us()).alias("mean_latency_us"),
        F.max(latency_us()).alias("max_latency_us"),
    )


def latency_quantiles(
    history: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate quantiles ``(op, permille, latency_us)`` with rank error ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    return (
        history.filter(F.col("end_us").isNotNull())
        .groupBy("op")
        .agg(
            F.percentile_approx(latency_us(), probabilities, accuracy).alias(
                "latency_us"
            )
        )
        .withColumn("permille", F.lit(list(permilles)))
        .select("op", F.inline(F.arrays_zip("permille", "latency_us")))
    )


def outage_windows(history: DataFrame, min_gap_us: int = 250_000) -> DataFrame:
    """Find gaps of at least ``min_gap_us`` between responses and count the failed calls in each.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last
    response of each bucket need to be sorted.
    """
    end = F.col("end_us")
    responses = (
        history.filter(end.isNotNull())
        .groupBy(floor_div(end, min_gap_us))
        .agg(F.array_distinct(F.array(F.min(end), F.max(end))).alias("edges"))
        .select(F.explode("edges").alias("time_us"), F.lit(0).alias("failed"))
    )
    failures = (
        history.filter(end.isNull())
        .groupBy(F.col("start_us").alias("time_us"))
        .agg(F.count("*").alias("failed"))
    )
    is_response = F.col("failed") == 0
    time_window = SlicedWindow.fit(
        _start_times(history), [], ["time_us"], then_by=["failed"]
    )
    events = time_window.scan(
        responses.unionByName(failures),
        {"failed_so_far": total("failed")},
        {
            "last": nearest(
                F.when(is_response, F.struct("time_us", "failed_so_far")), Frame.BEFORE
            )
        },
    )
    return (
        events.filter(is_response)
        .select(
            F.col("last.time_us").alias("from_us"),
            F.col("time_us").alias("to_us"),
            (F.col("time_us") - F.col("last.time_us")).alias("duration_us"),
            (F.col("failed_so_far") - F.col("last.failed_so_far")).alias(
                "failed_calls"
            ),
        )
        .filter(F.col("duration_us") >= min_gap_us)
    )


def peak_concurrency(history: DataFrame) -> DataFrame:
    """Return calls ``started``, ``peak`` concurrency and the time of the first peak, per second."""
    calls = history.filter(F.col("end_us") > F.col("start_us"))
    start_event = F.struct(F.col("start_us").alias("time_us"), F.lit(1).alias("change"))
    end_event = F.struct(F.col("end_us").alias("time_us"), F.lit(-1).alias("change"))
    concurrency_deltas = (
        calls.select(F.inline(F.array(start_event, end_event)))
        .groupBy("time_us")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    return (
        SlicedWindow.fit(_start_times(history), [], ["time_us"])
        .scan(concurrency_deltas, {"load": total("change")})
        .filter(F.col("started") > 0)
        .groupBy(floor_div(F.col("time_us"), SECOND_US).alias("epoch_second"))
        .agg(
            F.sum("started").alias("started"),
            F.max("load").alias("peak"),
            F.min_by("time_us", F.struct(-F.col("load"), "time_us")).alias("peak_us"),
        )
    )


def history_problems(history: DataFrame) -> DataFrame:
    """Return ``(op_id, problem)`` for each audit assumption that a call violates."""
    start, end = F.col("start_us"), F.col("end_us")
    timing_checks = F.array(
        F.when(end.isNull(), "no_response"),
        F.when(end < start, "ends_before_start"),
        F.when(start < F.col("thread_busy_until"), "thread_overlap"),
    )
    calls = history.select("op_id", "thread_id", start, end)
    timing_problems = (
        SlicedWindow.fit(calls, ["thread_id"], ["start_us", "op_id"])
        .scan(calls, {"thread_busy_until": highest(end, Frame.BEFORE)})
        .select("op_id", F.explode(F.array_compact(timing_checks)).alias("problem"))
    )
    value = F.col("kv_value")
    is_write = (F.col("op") == "put") & value.isNotNull()
    puts = history.filter(is_write).select("op_id", "kv_key", value)
    duplicate_writes = (
        SlicedWindow.fit(puts, ["kv_key", "kv_value"], ["op_id"])
        .scan(puts, {"puts": row_count(Frame.WHOLE)})
        .filter((F.col("puts") > 1) | (value == ""))
        .select("op_id", F.lit("repeated_value").alias("problem"))
    )
    return timing_problems.unionByName(duplicate_writes)


def match_invocations_and_responses(records: DataFrame) -> DataFrame:
    """Add a ``partner`` column with the time and value of each client log record's match, if any.

    An invocation and a response match when they are consecutive within a thread and have the same
    ``op`` and key. ``op_id`` is only a tiebreaker for equal timestamps.
    """
    record = F.struct("event", "op", "kv_key", "kv_value", "time_us")

    def match_adjacent(
        adjacent_col: str, current_event: str, adjacent_event: str
    ) -> Column:
        adjacent = F.col(adjacent_col)
        is_same_call = (adjacent.op == F.col("op")) & (
            adjacent.kv_key == F.col("kv_key")
        )
        is_match = (
            (F.col("event") == current_event)
            & (adjacent.event == adjacent_event)
            & is_same_call
        )
        return F.when(is_match, adjacent.dropFields("event", "op", "kv_key"))

    matched_record = F.coalesce(
        match_adjacent("next", INVOCATION, RESPONSE),
        match_adjacent("previous", RESPONSE, INVOCATION),
    )
    return (
        SlicedWindow.fit(
            records, ["thread_id"], ["time_us", "op_id"], then_by=["event"]
        )
        .scan(
            records,
            {
                "previous": nearest(record, Frame.BEFORE),
                "next": nearest(record, Frame.AFTER),
            },
        )
        .select(*records.columns, matched_record.alias("partner"))
    )


def build_call_history(matched_records: DataFrame) -> DataFrame:
    """Build a history with one row per invocation from matched client log records."""
    value = F.when(F.col("op") == "put", F.col("kv_value")).otherwise(
        F.col("partner.kv_value")
    )
    return matched_records.filter(F.col("event") == INVOCATION).select(
        "op_id",
        "thread_id",
        "op",
        "kv_key",
        value.alias("kv_value"),
        F.col("time_us").alias("start_us"),
        F.col("partner.time_us").alias("end_us"),
    )


def orphan_responses(matched_records: DataFrame) -> DataFrame:
    """Return the responses that have no matching invocation."""
    return matched_records.filter(
        (F.col("event") == RESPONSE) & F.col("partner").isNull()
    ).drop("partner")


def _start_times(history: DataFrame) -> DataFrame:
    return history.select(F.col("start_us").alias("time_us"))
