"""Jobs that analyze the client operation history of a key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import history as calls
from keyloom.operators import linearizability
from keyloom.sources.schemas import CLIENT_LOG, KV_HISTORY
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import read_table, quarantine_rejected, write_table


def operation_stats(spark: SparkSession, history: str) -> DataFrame:
    """Report the throughput and mean latency of an operation history."""
    return calls.operation_stats(read_table(spark, history, KV_HISTORY))


def client_requests(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write calls merged with their retries and report the mean latency of completed requests."""
    requests_df = calls.client_requests(read_table(spark, history, KV_HISTORY))
    return calls.request_stats(write_table(requests_df, output))


def audit_history(spark: SparkSession, history: str, scores: str) -> DataFrame:
    """Score each key-value pair (2 junk, 1 violation, else 0) and report linearizability violations."""
    scored_df = linearizability.score_history(read_table(spark, history, KV_HISTORY))
    stored_df = write_table(
        scored_df.select("kv_key", "kv_value", "score", "puts", "gets"), scores
    )
    return linearizability.audit_summary(stored_df)


def pair_records(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a history table by matching invocations to responses in JSON Lines client logs."""
    records_df = materialize(
        spark.read.schema(CLIENT_LOG).json(source, mode="FAILFAST"), "records"
    )
    paired_df = materialize(calls.match_invocations_and_responses(records_df), "linked")
    quarantine_rejected(
        calls.orphan_responses(paired_df),
        "responses to no invocation",
        quarantine,
        strict,
    )
    return write_table(calls.build_call_history(paired_df), output)
