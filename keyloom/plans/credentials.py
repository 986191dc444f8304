"""Queries over ``credentials``, ``login_attempts`` and ``password_batches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.bcrypt import validate_cost
from keyloom.jobs import credentials as jobs
from keyloom.operators import credentials
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load, table_path
from keyloom.streaming.credentials import HashRequestStream, LoginStream
from keyloom.streaming.replay import TableReplayer


def hash_password_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every password in the valid hash requests with bcrypt at the requested cost."""
    scratch = ScratchDirectory(spark, "hashes")
    input_path = table_path(data_dir, "password_batches")
    return jobs.hash_batches(
        spark, input_path, scratch.path("hashes"), refused=scratch.path("refused")
    )


def check_password_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every password in the valid check requests against its hash."""
    output_path = ScratchDirectory(spark, "verdicts").path("verdicts")
    return jobs.check_batches(
        spark, table_path(data_dir, "password_batches"), output_path
    )


def hash_passwords(spark: SparkSession, data_dir: str, cost: int = 4) -> DataFrame:
    """Hash every pending password and store all accounts without plaintext."""
    validate_cost(cost)
    hashes_path = ScratchDirectory(spark, "accounts").path("hashes")
    return jobs.hash_passwords(
        spark, table_path(data_dir, "credentials"), hashes_path, cost
    )


def verify_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each login attempt against its account's stored hash."""
    attempts = load(spark, data_dir, "login_attempts")
    accounts = load(spark, data_dir, "credentials")
    return credentials.verify_passwords(attempts, accounts)


def rehash_weak_credentials(
    spark: SparkSession, data_dir: str, cost: int = 5
) -> DataFrame:
    """Upgrade each low-cost hash whose password is known from a successful login."""
    validate_cost(cost)
    hashes_path = ScratchDirectory(spark, "accounts").path("hashes")
    jobs.load_hashes(spark, table_path(data_dir, "credentials"), hashes_path)
    return jobs.rehash_weak(
        spark, table_path(data_dir, "login_attempts"), hashes_path, cost
    )


def audit_stored_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account's hash as missing, malformed or valid, with its cost and salt reuse."""
    return credentials.audit_hashes(load(spark, data_dir, "credentials"))


def stream_hash_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of password hash requests with exactly-once semantics."""
    with TableReplayer(
        [load(spark, data_dir, "password_batches")], "request_id"
    ) as replayer:
        return replayer.feed(HashRequestStream.in_scratch(spark))


def stream_verify_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's attempts, successes and consecutive failures from a login stream."""
    accounts = load(spark, data_dir, "credentials")
    with TableReplayer(
        [load(spark, data_dir, "login_attempts")], "attempt_id"
    ) as replayer:
        return replayer.feed(LoginStream.in_scratch(spark, credentials=accounts))
