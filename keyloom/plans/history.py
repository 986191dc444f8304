"""Queries over the operation history in ``kv_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import history as jobs
from keyloom.operators import history, linearizability, staleness
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load, table_path
from keyloom.streaming.history import HistoryAuditStream, ThroughputStream
from keyloom.streaming.replay import TableReplayer


def operation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and mean latency for the whole run."""
    return jobs.operation_stats(spark, table_path(data_dir, "kv_history"))


def client_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each call with its retries and compute the end-to-end client latency."""
    output_path = ScratchDirectory(spark, "requests").path("table")
    jobs.client_requests(spark, table_path(data_dir, "kv_history"), output_path)
    return spark.read.parquet(output_path)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latencies of puts and gets."""
    return history.latency_quantiles(_load_history(spark, data_dir))


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 250 ms in which no client received a response."""
    return history.outage_windows(_load_history(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls in each second."""
    return history.peak_concurrency(_load_history(spark, data_dir))


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that violate the audit's preconditions."""
    return history.history_problems(_load_history(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit linearizability, reporting reads of unwritten values and values with violations."""
    scores_path = ScratchDirectory(spark, "audit").path("scores")
    return jobs.audit_history(spark, table_path(data_dir, "kv_history"), scores_path)


def junk_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that returned a value never written to their key."""
    return linearizability.junk_reads(_load_history(spark, data_dir))


def linearizability_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values whose reads conflict with every real-time ordering of their key's calls."""
    return linearizability.linearizability_violations(_load_history(spark, data_dir))


def clock_slack_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key with violations, compute the clock skew that would account for them."""
    return linearizability.clock_slack(_load_history(spark, data_dir))


def linearization_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a valid linearization of the calls for each linearizable key."""
    return linearizability.linearization_order(_load_history(spark, data_dir))


def stale_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that returned an already overwritten value and measure their staleness."""
    return staleness.stale_reads(_load_history(spark, data_dir))


def approx_version_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-key bounds on how many recent versions reads must be allowed to return."""
    return staleness.version_staleness(_load_history(spark, data_dir))


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-second call, failure and latency metrics as the history streams in."""
    with TableReplayer([_load_history(spark, data_dir)], "op_id") as replayer:
        return replayer.feed(ThroughputStream.in_scratch(spark))


def stream_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each key's linearizability result as the history streams in."""
    with TableReplayer([_load_history(spark, data_dir)], "op_id") as replayer:
        return replayer.feed(HistoryAuditStream.in_scratch(spark))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "kv_history")
