"""Password hashing and verification jobs. They return stored hashes and never persist plaintext."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.functions.bcrypt import validate_cost
from keyloom.operators import credentials as passwords
from keyloom.sources.catalog import password_hash_table
from keyloom.sources.schemas import CREDENTIALS, LOGIN_ATTEMPTS, PASSWORD_BATCHES
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import read_table, write_table


def hash_batches(
    spark: SparkSession, source: str, output: str, *, refused: str | None = None
) -> DataFrame:
    """Hash the passwords in batch requests, optionally writing rejected requests with a reason."""
    results_df = passwords.hash_requests(read_table(spark, source, PASSWORD_BATCHES))
    return _write_results(results_df, output, refused)


def check_batches(
    spark: SparkSession, source: str, output: str, *, refused: str | None = None
) -> DataFrame:
    """Verify the passwords in batch requests against the hashes at the same positions."""
    results_df = passwords.check_password_requests(
        read_table(spark, source, PASSWORD_BATCHES)
    )
    return _write_results(results_df, output, refused)


def hash_passwords(
    spark: SparkSession, credentials: str, table: str, cost: int
) -> DataFrame:
    """Hash pending passwords and publish all accounts, without plaintext, to a password hash table."""
    validate_cost(cost)
    accounts_df = read_table(spark, credentials, CREDENTIALS)
    hashed_df = materialize(passwords.hash_passwords(accounts_df, cost), "hashes")
    password_hash_table(spark, table).publish(
        passwords.apply_new_hashes(accounts_df, hashed_df)
    )
    return hashed_df


def load_hashes(spark: SparkSession, credentials: str, table: str) -> DataFrame:
    """Publish existing account hashes as the next version of a password hash table."""
    return password_hash_table(spark, table).publish(
        read_table(spark, credentials, CREDENTIALS)
    )


def rehash_weak(spark: SparkSession, attempts: str, table: str, cost: int) -> DataFrame:
    """Upgrade hashes below the target cost, using the passwords from successful logins."""
    validate_cost(cost)
    target_table = password_hash_table(spark, table)
    if not target_table.versions():
        raise KeyloomError(f"{table} holds no hash table yet")
    accounts_df = target_table.read()
    logins_df = read_table(spark, attempts, LOGIN_ATTEMPTS)
    rehashed_df = materialize(
        passwords.rehash_weak_passwords(logins_df, accounts_df, cost), "hashes"
    )
    target_table.publish(passwords.apply_new_hashes(accounts_df, rehashed_df))
    return rehashed_df


def _write_results(
    results_df: DataFrame, output: str, refused: str | None
) -> DataFrame:
    stored_df = write_table(results_df, output)
    if refused:
        write_table(passwords.get_rejected_requests(stored_df), refused)
    return stored_df
