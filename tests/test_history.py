"""Tests for the history jobs, and for consistency audits against an exhaustive search."""

from __future__ import annotations

import itertools
import json
import math
from random import Random

import pytest

from keyloom.errors import MalformedInputError
from keyloom.jobs import history as jobs
from keyloom.operators.linearizability import (
    key_verdicts,
    linearization_order,
    score_history,
)
from keyloom.operators.staleness import version_staleness
from keyloom.plans import history, history_sql
from keyloom.sources.schemas import KV_HISTORY
from keyloom.sources.tables import load
from tests.brute_force import (
    calls_by_key,
    is_k_atomic,
    has_unique_writes,
    is_linearization,
)
from tests.support import frame, rows, run_sql, write_parquet, write_text


@pytest.fixture(scope="module")
def short_histories():
    """Generate 600 keys with a few overlapping calls each; written values are unique per key."""
    rng = Random(0)
    calls = []
    for key in range(600):
        values = [""]
        for start in sorted(rng.choices(range(16), k=rng.randint(1, 8))):
            end = rng.choice(
                [None, *(start + duration for duration in (0, 0, 1, 1, 2, 2, 3, 6))]
            )
            if rng.random() < 0.55:
                values.append(str(len(values)))
                calls.append(("put", str(key), values[-1], start, end))
            else:
                value = rng.choice([*values, *values[-1:] * 3, str(len(values))])
                calls.append(("get", str(key), value, start, end))
    return [
        (op_id, 0, *call) for op_id, call in enumerate(rng.sample(calls, len(calls)))
    ]


def assert_ordered_keys_equal(result, histories, expected_keys):
    ordered_keys = set()
    ordered_rows = rows(result.select("kv_key", "place", "op_id"))
    for key, group in itertools.groupby(ordered_rows, key=lambda row: row[0]):
        _, positions, op_ids = zip(*group)
        calls = {call.op_id: call for call in histories[key]}
        assert positions == tuple(range(1, len(calls) + 1)) and set(op_ids) == set(
            calls
        )
        assert is_linearization([calls[op_id] for op_id in op_ids])
        ordered_keys.add(key)
    assert ordered_keys == expected_keys


def test_verdicts_and_linearization_order_match_exhaustive_search(
    spark, short_histories
):
    calls = frame(spark, short_histories, KV_HISTORY)
    histories = calls_by_key(short_histories)
    linearizable = {key for key in histories if is_k_atomic(histories[key], 1)}
    assert 100 < len(linearizable) < len(histories) - 100
    verdicts = rows(key_verdicts(score_history(calls)).filter("linearizable"))
    assert {row[0] for row in verdicts} == linearizable
    assert_ordered_keys_equal(linearization_order(calls), histories, linearizable)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_linearization_order_on_full_tables(spark, request, split_everything, tables):
    data_dir = request.getfixturevalue(tables)
    histories = calls_by_key(rows(load(spark, data_dir, "kv_history")))
    verdicts = rows(run_sql(data_dir, history_sql.KEY_VERDICTS))
    expected = {
        key
        for key, *_, is_valid in verdicts
        if is_valid and has_unique_writes(histories[key])
    }
    assert_ordered_keys_equal(
        history.linearization_order(spark, data_dir), histories, expected
    )


def test_version_staleness_bounds_contain_exact_value(spark, short_histories):
    calls = calls_by_key(short_histories)
    result = rows(version_staleness(frame(spark, short_histories, KV_HISTORY)))
    assert {row[0] for row in result} == set(calls)
    stale_count, exact_count = 0, 0
    for key, reads, unexplained, lower_bound, estimate in result:
        starts = {"": -math.inf} | {
            call.value: call.start for call in calls[key] if call.is_put
        }
        explained = [
            call for call in calls[key] if call.end >= starts.get(call.value, math.inf)
        ]
        k = next(k for k in itertools.count(1) if is_k_atomic(explained, k))
        assert reads == sum(not call.is_put for call in calls[key])
        assert unexplained == len(calls[key]) - len(explained)
        assert lower_bound <= k <= estimate and (k == 1) == (estimate == 1) == (
            lower_bound == 1
        )
        stale_count = stale_count + (k > 1)
        exact_count = exact_count + (1 < k == estimate)
    assert exact_count > 0.7 * stale_count > 50


def test_rewriting_value_resets_staleness(spark, split_everything):
    puts = [
        (n, 0, "put", "k", value, 2 * n, 2 * n + 1)
        for n, value in enumerate("abcdefghija")
    ]
    fresh, stale = (
        frame(spark, [*puts, (99, 0, "get", "k", v, 50, 51)], KV_HISTORY) for v in "ab"
    )
    assert rows(version_staleness(fresh)) == [("k", 1, 0, 1, 1)]
    assert rows(version_staleness(stale)) == [("k", 1, 0, 10, 10)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_latency_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls = rows(
        load(spark, data_dir, "kv_history").select("op", "start_us", "end_us").dropna()
    )
    result = rows(history.approx_latency_quantiles(spark, data_dir))
    assert len(result) == 4 * len({op for op, _, _ in calls})
    for op, permille, latency in result:
        latencies = sorted(
            end - start for call_op, start, end in calls if call_op == op
        )
        min_rank = max(math.floor((permille - 0.5) * len(latencies) / 1000), 1)
        max_rank = min(
            math.ceil((permille + 0.5) * len(latencies) / 1000), len(latencies)
        )
        assert latencies[min_rank - 1] <= latency <= latencies[max_rank - 1]


def test_audit_scores_every_value(spark, tmp_path):
    calls = [
        ("put", "stale", "v1", 0, 1),
        ("put", "stale", "v2", 4, 7),
        ("get", "stale", "v1", 8, 9),
        ("put", "fine", "v1", 0, 1),
        ("put", "fine", "v2", 4, 7),
        ("get", "fine", "v1", 5, 6),
        ("put", "early", "v2", 4, 7),
        ("get", "early", "v2", 2, 3),
        ("get", "early", "v9", 2, 3),
    ]
    records = [(op_id, 0, *call) for op_id, call in enumerate(calls)]
    source = write_parquet(tmp_path / "in.parquet", records, KV_HISTORY)
    scores_path = str(tmp_path / "out")
    assert rows(jobs.audit_history(spark, source, scores_path)) == [(1, 3, 2, False)]
    assert rows(
        spark.read.parquet(scores_path).select("kv_key", "kv_value", "score")
    ) == [
        ("early", "v2", 1),
        ("early", "v9", 2),
        ("fine", "v1", 0),
        ("fine", "v2", 0),
        ("stale", "v1", 1),
        ("stale", "v2", 1),
    ]


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([(0, 2_999), (0, 2_999), (1, None)], (2, 1, 666, 2.99)),
        ([(2_999, 0)], (1, 0, None, -2.99)),
        ([(5, None)], (0, 1, None, None)),
    ],
)
def test_operation_stats_truncate_toward_zero(spark, tmp_path, times, expected):
    records = [
        (op_id, 0, "get", "k", "", *interval) for op_id, interval in enumerate(times)
    ]
    source = write_parquet(tmp_path / "in.parquet", records, KV_HISTORY)
    assert rows(jobs.operation_stats(spark, source)) == [expected]


def test_pairs_only_adjacent_invocation_and_response_records(spark, tmp_path):
    columns = ("op_id", "thread_id", "event", "op", "kv_key", "kv_value", "time_us")
    records = [
        (1, 7, "response", "get", "a", "v", 10),
        (1, 7, "invocation", "get", "a", None, 10),
        (2, 7, "invocation", "put", "a", "w", 20),
        (3, 7, "invocation", "put", "b", "x", 30),
        (2, 7, "response", "put", "a", None, 40),
    ]
    log = "\n".join(json.dumps(dict(zip(columns, record))) for record in records)
    source = write_text(tmp_path / "log.json", log)
    output = str(tmp_path / "out")
    assert rows(
        jobs.pair_records(spark, source, output, quarantine=str(tmp_path / "bad"))
    ) == [
        (1, 7, "get", "a", "v", 10, 10),
        (2, 7, "put", "a", "w", 20, None),
        (3, 7, "put", "b", "x", 30, None),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == records[-1:]
    with pytest.raises(MalformedInputError):
        jobs.pair_records(spark, source, output, strict=True)
