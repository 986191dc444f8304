"""Streaming jobs for hash requests and login attempts. Passwords are never stored in state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import rank_trees
from keyloom.operators.credentials import hash_requests, verify_passwords
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable
from keyloom.streaming.job import StatefulJob, StreamJob, materialize_batch
from keyloom.streaming.state import KeyedState, deduplicate_by_key


class HashRequestStream(StreamJob):
    """Deduplicates requests across batches and hashes each once. Published hashes are immutable.

    A batch's hashes and rejections are committed together, so they become visible atomically.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        schema = (
            "request_id bigint, slot int, status string, prefix string, pw_hash string"
        )
        super().__init__(
            AppendTable(spark, output, schema, ["request_id", "slot"]), state_dir
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            requests.filter(F.col("op") == "hash"), ["request_id"]
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        materialize_batch(hash_requests(batch_df), self.output, batch_id)

    def result(self) -> DataFrame:
        return self.output.read().filter(F.col("status") == "ok").drop("status")

    def refusals(self) -> DataFrame:
        """Return rejections as ``(request_id, slot, reason)``. Slot 0 means the whole request."""
        rejections = self.output.read().filter(F.col("status") != "ok")
        return rejections.select("request_id", "slot", F.col("status").alias("reason"))


class _VerificationStream(StreamJob):
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output: str, state_dir: str, credentials: DataFrame
    ):
        schema = "attempt_id bigint, account_id bigint, ok boolean"
        super().__init__(
            AppendTable(spark, output, schema, ["account_id"], ["attempt_id"]),
            state_dir,
        )
        self.credentials = credentials

    def transform(self, attempts: DataFrame) -> DataFrame:
        return attempts

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(verify_passwords(batch_df, self.credentials), batch_id)


class LoginStream(StatefulJob):
    """Appends each login result and tracks each account's failures since its last success.

    Attempts can arrive out of order, so a success may fall between failures already counted.
    Failures are stored in a per-account rank tree, so counting those after a success reads only
    a few nodes.
    """

    def __init__(
        self, spark: SparkSession, output: str, state_dir: str, credentials: DataFrame
    ):
        verification_job = _VerificationStream(
            spark, output, f"{state_dir}/verdicts", credentials
        )
        super().__init__(verification_job.output, state_dir, verification_job)
        accounts_schema = (
            "account_id bigint, attempts bigint, successes bigint, trailing_failures bigint, "
            "last_success bigint"
        )
        self.accounts = KeyedState(
            spark, f"{state_dir}/accounts", accounts_schema, ["account_id"]
        )
        self.failures = KeyedState(
            spark, f"{state_dir}/failures", rank_trees.NODE_SCHEMA, rank_trees.NODE_KEYS
        )

    def parts(self, login_results: DataFrame) -> Sequence[DataFrame]:
        login_results = login_results.filter(F.col("account_id").isNotNull())
        nodes = self.failures.recall(
            rank_trees.paths(login_results.select("account_id", "attempt_id"))
        )
        return login_results, self.accounts.recall(login_results), nodes

    def apply(
        self,
        batch_id: int,
        login_results: DataFrame,
        previous_accounts: DataFrame,
        nodes: DataFrame,
    ) -> None:
        accounts = materialize(
            _update_failure_counts(login_results, previous_accounts), "accounts"
        )
        is_after_last_success = F.coalesce(
            F.col("attempt_id") > F.col("last_success"), F.lit(True)
        )
        failures = lookup_join(
            login_results.filter(~F.col("ok")), accounts, ["account_id"]
        ).filter(is_after_last_success)
        failures = materialize(failures.select("account_id", "attempt_id"), "failures")
        new_successes = accounts.filter("has_moved").select(
            "account_id", "last_success"
        )
        trailing_failure_counts = (
            accounts.filter(~F.col("has_moved"))
            .select("account_id", "trailing_failures")
            .union(rank_trees.count_above(nodes, new_successes))
            .union(failures.select("account_id", F.lit(1)))
            .groupBy("account_id")
            .agg(F.sum("trailing_failures").alias("trailing_failures"))
        )
        accounts = accounts.drop("trailing_failures").join(
            trailing_failure_counts, "account_id", "left"
        )
        self.failures.update(rank_trees.get_updated_nodes(nodes, failures), batch_id)
        self.accounts.update(accounts.fillna({"trailing_failures": 0}), batch_id)

    def result(self) -> DataFrame:
        return self.accounts.changes.read().drop("last_success")


def _update_failure_counts(
    login_results: DataFrame, previous_accounts: DataFrame
) -> DataFrame:
    """Return updated counts for accounts in the batch. ``has_moved`` flags a new last success."""
    attempts = login_results.select(
        "account_id",
        "attempt_id",
        F.lit(1).alias("attempts"),
        F.col("ok").cast("int").alias("successes"),
        F.when(F.col("ok"), F.col("attempt_id")).alias("success"),
    )
    last_success = F.greatest(F.max("success"), F.max("last_success"))
    return (
        attempts.unionByName(previous_accounts, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "successes", "trailing_failures")
            ),
            last_success.alias("last_success"),
            (~last_success.eqNullSafe(F.max("last_success"))).alias("has_moved"),
            F.count("attempt_id").alias("new_attempts"),
        )
        .filter(F.col("new_attempts") > 0)
    )
