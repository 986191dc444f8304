"""Bulk password hashing and verification.

bcrypt is deliberately slow, so passwords are always repartitioned by their own id across a fixed
number of tasks. This prevents a small input, a large request or a hot account from running on a
single core. New hashes are nondeterministic; materialize results that contain them before reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import bcrypt
from keyloom.operators.skew import lookup_join
from keyloom.settings import task_count

# Sentinel slot for the single row emitted for a rejected request.
REFUSED_SLOT = 0


def hash_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, slot, status, prefix, pw_hash)`` per password in the hash requests.

    Invalid requests are rejected with ``empty_list`` or ``bad_cost``. Otherwise each password has
    status ``ok`` or ``bad_password``.
    """
    cost = F.col("log_rounds")
    rejection_reason = F.when(_is_empty("passwords"), "empty_list").when(
        ~F.coalesce(cost.between(bcrypt.MIN_COST, bcrypt.MAX_COST), F.lit(False)),
        "bad_cost",
    )
    password = F.col("item")
    return (
        _explode_requests(requests, "hash", rejection_reason, F.col("passwords"))
        .withColumn("pw_hash", bcrypt.hash_password(password, cost))
        .select(
            "request_id",
            "slot",
            F.coalesce("refusal", _hash_status(password)).alias("status"),
            bcrypt.extract_prefix(F.col("pw_hash")).alias("prefix"),
            "pw_hash",
        )
    )


def check_password_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, slot, status, ok)`` per password-hash pair in the check requests.

    Invalid requests are rejected with ``empty_list`` or ``unequal_lists``. Otherwise each slot has
    status ``checked``.
    """
    rejection_reason = F.when(
        _is_empty("passwords") | _is_empty("hashes"), "empty_list"
    ).when(F.size("passwords") != F.size("hashes"), "unequal_lists")
    is_match = bcrypt.matches(F.col("item.passwords"), F.col("item.hashes"))
    return _explode_requests(
        requests, "check", rejection_reason, F.arrays_zip("passwords", "hashes")
    ).select(
        "request_id",
        "slot",
        F.coalesce("refusal", F.lit("checked")).alias("status"),
        F.when(F.col("refusal").isNull(), is_match).alias("ok"),
    )


def get_rejected_requests(results: DataFrame) -> DataFrame:
    """Return ``(request_id, reason)`` for each rejected request in hash or check results."""
    return results.filter(F.col("slot") == REFUSED_SLOT).select(
        "request_id", F.col("status").alias("reason")
    )


def hash_passwords(credentials: DataFrame, cost: int) -> DataFrame:
    """Hash each non-null ``plaintext`` and return ``(account_id, status, prefix, new_hash)``."""
    bcrypt.validate_cost(cost)
    password = F.col("plaintext")
    pending = credentials.filter(password.isNotNull()).select("account_id", password)
    return _with_new_hash(pending, cost).select(
        "account_id", _hash_status(password).alias("status"), "prefix", "new_hash"
    )


def apply_new_hashes(credentials: DataFrame, new_hashes: DataFrame) -> DataFrame:
    """Return ``(account_id, pw_hash)`` for all accounts, using ``new_hash`` where available."""
    return credentials.join(new_hashes, "account_id", "left").select(
        "account_id", F.coalesce("new_hash", "pw_hash").alias("pw_hash")
    )


def verify_passwords(attempts: DataFrame, credentials: DataFrame) -> DataFrame:
    """Return ``(attempt_id, account_id, ok)``; unknown accounts and malformed hashes yield false."""
    return _checked(attempts, credentials, "left").select(
        "attempt_id", "account_id", "ok"
    )


def get_weak_hash_logins(
    attempts: DataFrame, credentials: DataFrame, cost_threshold: int
) -> DataFrame:
    """Return ``(account_id, attempt_id, old_cost)`` of the last successful login per low-cost hash."""
    cost = bcrypt.extract_cost(F.col("pw_hash"))
    last_success = F.max(F.when(F.col("ok"), F.col("attempt_id")))
    return (
        _checked(attempts, credentials.filter(cost < cost_threshold), "inner")
        .groupBy("account_id")
        .agg(last_success.alias("attempt_id"), F.max(cost).alias("old_cost"))
        .filter(F.col("attempt_id").isNotNull())
    )


def rehash_weak_passwords(
    attempts: DataFrame, credentials: DataFrame, target_cost: int
) -> DataFrame:
    """Rehash lower-cost passwords at ``target_cost``, using plaintext from a successful login."""
    bcrypt.validate_cost(target_cost)
    verified_logins = get_weak_hash_logins(attempts, credentials, target_cost)
    with_password = verified_logins.join(
        attempts.select("attempt_id", "plaintext"), "attempt_id"
    )
    return _with_new_hash(with_password, target_cost).select(
        *verified_logins.columns, "prefix", "new_hash"
    )


def audit_hashes(credentials: DataFrame) -> DataFrame:
    """Report each account's hash validity and cost, and how many other accounts share its salt."""
    pw_hash = F.col("pw_hash")
    status = (
        F.when(pw_hash.isNull(), "missing")
        .when(bcrypt.is_well_formed(pw_hash), "valid")
        .otherwise("malformed")
    )
    accounts = credentials.select(
        "account_id",
        status.alias("status"),
        bcrypt.extract_cost(pw_hash).alias("cost"),
        bcrypt.extract_salt(pw_hash).alias("salt"),
        F.col("plaintext").isNotNull().alias("has_plaintext"),
    )
    reused_salts = accounts.groupBy("salt").count().filter(F.col("count") > 1)
    other_account_count = F.when(
        F.col("salt").isNotNull(), F.coalesce("count", F.lit(1)) - 1
    )
    return lookup_join(accounts, reused_salts, ["salt"], "left").select(
        "account_id",
        "status",
        "cost",
        other_account_count.alias("salt_shared_with"),
        "has_plaintext",
    )


def _explode_requests(
    requests: DataFrame, op: str, rejection_reason: Column, items: Column
) -> DataFrame:
    """Explode each distinct request into one row per ``item``, or one ``refusal`` row if rejected."""
    accepted_items = F.when(F.col("refusal").isNull(), items)
    return (
        requests.filter(F.col("op") == op)
        .distinct()
        .withColumn("refusal", rejection_reason)
        .select("*", F.posexplode_outer(accepted_items).alias("slot", "item"))
        .drop("op", "passwords", "hashes")
        .withColumn("slot", F.coalesce(F.col("slot") + 1, F.lit(REFUSED_SLOT)))
        .transform(_repartition_by_ids, "request_id", "slot")
    )


def _checked(attempts: DataFrame, credentials: DataFrame, how: str) -> DataFrame:
    hashes = credentials.select("account_id", "pw_hash")
    return (
        lookup_join(attempts, hashes, ["account_id"], how)
        .transform(_repartition_by_ids, "attempt_id")
        .withColumn("ok", bcrypt.matches(F.col("plaintext"), F.col("pw_hash")))
    )


def _with_new_hash(accounts: DataFrame, cost: int) -> DataFrame:
    return (
        _repartition_by_ids(accounts, "account_id")
        .withColumn("new_hash", bcrypt.hash_password(F.col("plaintext"), F.lit(cost)))
        .withColumn("prefix", bcrypt.extract_prefix(F.col("new_hash")))
    )


def _repartition_by_ids(rows: DataFrame, *ids: str) -> DataFrame:
    return rows.repartition(task_count(rows.sparkSession), *ids)


def _hash_status(password: Column) -> Column:
    return F.when(bcrypt.is_hashable(password), "ok").otherwise("bad_password")


def _is_empty(array_col: str) -> Column:
    return F.col(array_col).isNull() | (F.size(array_col) == 0)
