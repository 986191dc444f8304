"""Tests for snapshots, replicas and workload estimates."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom.functions.clock import DAY_US
from keyloom.jobs import keyvalue as jobs
from keyloom.operators.keyvalue import lookup_values, snapshot
from keyloom.operators.replication import (
    bootstrap_feed,
    replica_divergence,
    replica_state,
)
from keyloom.operators.workload import hot_keys
from keyloom.plans import keyvalue
from keyloom.sources.schemas import KV_LOG, REPLICA_FEED
from keyloom.sources.tables import load, table_path
from tests.support import frame, rows, write_parquet

FEED = [
    (1, "a", "x", 2),
    (2, "a", "y", 1),
    (3, "a", "z", 2),
    (4, "a", "old", None),
    (5, "b", "p", None),
    (6, "b", "q", None),
    (7, "c", "", 1),
]
EXPECTED_REPLICA = [("a", "z", 2), ("b", "p", -1), ("c", "", 1)]


@pytest.fixture
def feed(tmp_path):
    return write_parquet(tmp_path / "feed.parquet", FEED, REPLICA_FEED)


@pytest.mark.parametrize(
    "steps",
    [
        (jobs.load_bulk_copy, jobs.merge_updates, jobs.merge_updates),
        (jobs.merge_updates, jobs.load_bulk_copy, jobs.load_bulk_copy),
    ],
)
def test_bulk_copy_and_updates_are_commutative_and_idempotent(
    spark, tmp_path, feed, steps
):
    table = str(tmp_path / "replica")
    results = [rows(step(spark, feed, table).drop("outcome")) for step in steps]
    assert results[1] == results[2] == EXPECTED_REPLICA


def test_stale_update_does_not_overwrite_newer_version(spark, tmp_path, feed):
    table = str(tmp_path / "replica")
    jobs.merge_updates(spark, feed, table)
    updates = [(8, "a", "no", 1), (9, "c", "tie", 1)]
    late_feed = write_parquet(tmp_path / "late.parquet", updates, REPLICA_FEED)
    assert rows(jobs.merge_updates(spark, late_feed, table)) == [
        ("a", "z", 2, "kept"),
        ("c", "tie", 1, "updated"),
    ]


def test_backfill_never_overwrites_and_is_idempotent(spark, tmp_path, feed):
    table = str(tmp_path / "snapshot")
    log = [(9, datetime(2024, 3, 4, tzinfo=UTC), "put", "a", "")]
    jobs.publish_snapshot(
        spark, write_parquet(tmp_path / "log.parquet", log, KV_LOG), table
    )
    for origin in ("incoming", "target"):
        backfilled = jobs.backfill_snapshot(spark, feed, table).drop("seq")
        assert rows(backfilled) == [("a", "", "target"), ("b", "p", origin)]


def test_lookup_distinguishes_missing_key_from_empty_value(spark):
    stored = frame(spark, [("a", "")], "kv_key string, kv_value string")
    requests = frame(spark, [("a",), ("A",)], "kv_key string")
    result = lookup_values(requests, stored, default=None)
    assert rows(result) == [("A", None, False), ("a", "", True)]


def test_published_feed_reproduces_primary_state(spark, tmp_path, small_dir):
    log_path = table_path(small_dir, "kv_log")
    published = jobs.publish_replica_feed(
        spark, log_path, keyvalue.BACKUP_JOINS_AT, str(tmp_path), rows_per_file=50
    )
    primary = snapshot(load(spark, small_dir, "kv_log"))
    assert rows(replica_divergence(primary, replica_state(published))) == []
    row_counts = [
        pq.read_metadata(part).num_rows for part in (tmp_path / "bulk").glob("part-*")
    ]
    assert max(row_counts) == 50 < sum(row_counts)


def test_bootstrap_after_end_of_log_returns_only_bulk_copy(spark, small_dir):
    log = load(spark, small_dir, "kv_log")
    bulk, updates = bootstrap_feed(log, datetime(2030, 1, 1, tzinfo=UTC))
    assert (bulk.count(), updates.count()) == (snapshot(log).count(), 0)


def assert_reports_hot_keys(reported, counts, share):
    threshold = share * counts.total()
    assert {key for key, count in counts.items() if count >= threshold} <= set(reported)
    assert all(calls == counts[key] >= threshold / 2 for key, calls in reported.items())


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_hot_keys_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter(
        key for (key,) in rows(load(spark, data_dir, "kv_log").select("kv_key"))
    )
    assert_reports_hot_keys(
        dict(rows(keyvalue.approx_hot_keys(spark, data_dir))), counts, 0.001
    )


def test_hot_keys_from_small_sample(spark):
    key = F.floor(400_000 / F.col("id")).cast("string")
    log = spark.range(1, 400_001).select(key.alias("kv_key"))
    counts = Counter(str(400_000 // row_id) for row_id in range(1, 400_001))
    assert_reports_hot_keys(dict(rows(hot_keys(log, share=0.01))), counts, 0.01)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_working_set_estimate_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls = rows(load(spark, data_dir, "kv_log").select("ts", "kv_key"))
    accesses = {(date(1970, 1, 1) + timedelta(ts // DAY_US), key) for ts, key in calls}
    result = rows(keyvalue.approx_working_set(spark, data_dir))
    assert [row[0] for row in result] == sorted({day for day, _ in accesses})
    for as_of, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7, 10_000)):
            exact = len(
                {key for day, key in accesses if 0 <= (as_of - day).days < window_days}
            )
            assert estimate == pytest.approx(exact, rel=0.05)
