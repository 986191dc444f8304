"""Password hashing and verification tests. All passwords are synthetic or published test vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.functions import bcrypt
from keyloom.jobs import credentials as jobs
from keyloom.plans import credentials
from keyloom.sources.catalog import password_hash_table
from keyloom.sources.tables import load, table_path
from tests.awkward_tables import MALFORMED_HASHES, KNOWN_HASHES
from tests.support import frame, rows, write_data_dir

LONG_PASSWORD = (
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
)
LONG_HASH = "$2a$05$abcdefghijklmnopqrstuu5s2v8.iXieOjg/.AySBTTZIIVFJeBui"


def verdicts(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = frame(spark, indexed_pairs, "n int, pw string, hash string")
    return [
        is_match
        for _, is_match in rows(
            df.select("n", bcrypt.matches(F.col("pw"), F.col("hash")))
        )
    ]


def assert_hashes_with_unique_salts(spark, pairs):
    assert pairs and all(verdicts(spark, pairs))
    assert len({pw_hash[7:29] for _, pw_hash in pairs}) == len(pairs)


def test_published_vectors_match_and_passwords_truncate_at_72_bytes(spark):
    assert all(
        verdicts(
            spark,
            [
                *KNOWN_HASHES.items(),
                (LONG_PASSWORD, LONG_HASH),
                (LONG_PASSWORD * 20, LONG_HASH),
            ],
        )
    )


def test_wrong_passwords_and_malformed_hashes_never_match(spark):
    valid_hash = KNOWN_HASHES["abc"]
    pairs = [(password, valid_hash) for password in ("ABC", "abc ", "abc\0", "", None)]
    pairs += [
        ("abc", pw_hash)
        for pw_hash in (*MALFORMED_HASHES, valid_hash[:28] + "v" + valid_hash[29:])
    ]
    pairs += [(LONG_PASSWORD[:-1], LONG_HASH), (LONG_PASSWORD + "\0", LONG_HASH)]
    assert verdicts(spark, pairs) == [False] * len(pairs)


def test_hash_requests_are_validated_hashed_and_stored(spark, tmp_path):
    passwords = ["same", "same", "", "x" + "ñ" * 600, None, "a\0b"]
    batches = [
        *[(1, "hash", 5, passwords, None)] * 2,
        (2, "hash", 3, [], None),
        (3, "hash", 4, None, None),
        (4, "hash", 31, ["x"], None),
        (5, "hash", None, ["x"], None),
        (6, "check", None, ["x"], ["y"]),
    ]
    input_path = table_path(
        write_data_dir(tmp_path, password_batches=batches), "password_batches"
    )
    output_path = str(tmp_path / "out")
    rejected_path = str(tmp_path / "refused")
    result = rows(
        jobs.hash_batches(spark, input_path, output_path, refused=rejected_path)
    )
    rejections = [
        (2, "empty_list"),
        (3, "empty_list"),
        (4, "bad_cost"),
        (5, "bad_cost"),
    ]
    assert [row[:4] for row in result[:4]] == [
        (1, slot, "ok", "$2a$05$") for slot in range(1, 5)
    ]
    assert result[4:6] == [(1, slot, "bad_password", None, None) for slot in (5, 6)]
    assert result[6:] == [
        (request_id, 0, reason, None, None) for request_id, reason in rejections
    ]
    assert_hashes_with_unique_salts(
        spark, [(password, row[4]) for password, row in zip(passwords, result[:4])]
    )
    assert rows(spark.read.parquet(output_path)) == result
    assert rows(spark.read.parquet(rejected_path)) == rejections


@pytest.mark.parametrize(
    "query", [credentials.hash_password_batches, credentials.stream_hash_requests]
)
def test_hashes_every_valid_password_in_sample_data(spark, small_dir, query):
    expected = {
        (request.request_id, slot): password
        for request in load(spark, small_dir, "password_batches").collect()
        if request.op == "hash" and request.log_rounds in range(4, 31)
        for slot, password in enumerate(request.passwords or [], 1)
        if password is not None and "\0" not in password
    }
    hashed = rows(
        query(spark, small_dir).select("request_id", "slot", "pw_hash").dropna()
    )
    assert [row[:2] for row in hashed] == sorted(expected)
    assert_hashes_with_unique_salts(
        spark, [(expected[row[:2]], row[2]) for row in hashed]
    )


def test_check_requests_pair_passwords_and_hashes_by_position(spark, tmp_path):
    valid_hash = KNOWN_HASHES["abc"]
    batches = [
        *[
            (
                1,
                "check",
                None,
                ["abc", "abc", None, "no"],
                [valid_hash, None, valid_hash, valid_hash],
            )
        ]
        * 2,
        (2, "check", None, [], [valid_hash]),
        (3, "check", None, ["abc"], None),
        (4, "check", None, ["abc"], [valid_hash, valid_hash]),
        (5, "hash", 4, ["abc"], None),
    ]
    data_dir = write_data_dir(tmp_path, password_batches=batches)
    assert rows(credentials.check_password_batches(spark, data_dir)) == [
        *[(1, slot, "checked", slot == 1) for slot in range(1, 5)],
        (2, 0, "empty_list", None),
        (3, 0, "empty_list", None),
        (4, 0, "unequal_lists", None),
    ]


def test_verifies_every_login_attempt(spark, awkward_dir, split_everything):
    hashes = dict(
        rows(load(spark, awkward_dir, "credentials").select("account_id", "pw_hash"))
    )
    expected = [
        (
            attempt_id,
            account_id,
            (password, hashes.get(account_id)) in KNOWN_HASHES.items(),
        )
        for attempt_id, account_id, password in rows(
            load(spark, awkward_dir, "login_attempts")
        )
    ]
    assert rows(credentials.verify_passwords(spark, awkward_dir)) == expected


def test_hashing_stores_all_accounts_without_plaintext(spark, tmp_path):
    plaintext_accounts = [(1, "new", "old"), (2, "", None), (3, "a\0", "kept")]
    accounts = [*plaintext_accounts, (4, None, "kept"), (5, None, None)]
    input_path = table_path(
        write_data_dir(tmp_path, credentials=accounts), "credentials"
    )
    first, second, third = rows(
        jobs.hash_passwords(spark, input_path, str(tmp_path / "table"), 4)
    )
    assert (first[:3], second[:3]) == ((1, "ok", "$2a$04$"), (2, "ok", "$2a$04$"))
    assert third == (3, "bad_password", None, None)
    assert_hashes_with_unique_salts(spark, [("new", first[3]), ("", second[3])])
    stored_df = spark.read.parquet(str(tmp_path / "table" / "*"))
    assert rows(stored_df) == [
        (1, first[3]),
        (2, second[3]),
        (3, "kept"),
        (4, "kept"),
        (5, None),
    ]


def test_rehash_upgrades_verified_weak_hashes_and_is_idempotent(spark, tmp_path):
    weak_hash = KNOWN_HASHES["U*U"]
    strong_hash = KNOWN_HASHES["abc"]
    data_dir = write_data_dir(
        tmp_path,
        credentials=[
            (1, None, weak_hash),
            (2, None, weak_hash),
            (3, None, strong_hash),
        ],
        login_attempts=[
            (1, 1, "U*U"),
            (2, 1, "U*U"),
            (3, 1, "no"),
            (4, 2, "no"),
            (5, 3, "abc"),
        ],
    )
    hashes_path = str(tmp_path / "table")
    attempts_path = table_path(data_dir, "login_attempts")
    with pytest.raises(KeyloomError, match="no hash table"):
        jobs.rehash_weak(spark, attempts_path, hashes_path, 6)
    jobs.load_hashes(spark, table_path(data_dir, "credentials"), hashes_path)
    ((*upgrade, new_hash),) = rows(
        jobs.rehash_weak(spark, attempts_path, hashes_path, 6)
    )
    assert upgrade == [1, 2, 5, "$2a$06$"]
    assert_hashes_with_unique_salts(spark, [("U*U", new_hash), ("U*U", weak_hash)])
    assert rows(jobs.rehash_weak(spark, attempts_path, hashes_path, 6)) == []
    assert rows(password_hash_table(spark, hashes_path).read()) == [
        (1, new_hash),
        (2, weak_hash),
        (3, strong_hash),
    ]


@pytest.mark.parametrize("job", [jobs.hash_passwords, jobs.rehash_weak])
@pytest.mark.parametrize("cost", [3, 31])
def test_invalid_cost_fails_fast(job, cost):
    with pytest.raises(ValueError, match="from 4 to 30"):
        job(None, "unread", "unwritten", cost)
