"""Tests for the physical plan properties that determine how the operators scale."""

from __future__ import annotations

import re

import pytest

from keyloom.operators import keyvalue, linearizability, matrix, rooms, tokens, workload
from keyloom.operators.neighbours import top_similar_titles
from keyloom.operators.ratings import current_ratings
from keyloom.sources.matrix import parse_matrix
from keyloom.sources.tables import load

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, small_dir):
    return lambda name: load(spark, small_dir, name)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_matrix_statistics_use_no_python_udfs_and_at_most_one_shuffle(plan_of, table):
    lines = table("rating_lines")
    rating_matrix = parse_matrix(lines)
    assert count_shuffles(plan_of(matrix.row_top_raters(rating_matrix))) == 0
    for result in (
        tokens.token_counts(lines),
        matrix.user_rating_profiles(rating_matrix),
    ):
        plan = plan_of(result)
        assert (
            count_shuffles(plan) == 1
            and "partial_count" in plan
            and "Python" not in plan
        )
        assert plan.count("split(") == 1


def test_deduplication_and_window_share_one_shuffle(plan_of, table):
    assert count_shuffles(plan_of(keyvalue.replay_reads(table("kv_log")))) == 1
    assert count_shuffles(plan_of(keyvalue.value_intervals(table("kv_log")))) == 1
    assert count_shuffles(plan_of(rooms.room_changes(table("student_log")))) == 1


def test_hot_key_adds_shuffles_only_for_aggregates(plan_of, table, split_everything):
    plan = plan_of(keyvalue.replay_reads(table("kv_log")))
    assert (
        count_shuffles(plan) == 3
        and "partial_max_by" in plan
        and "HashAggregate" not in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, table):
    plan = plan_of(keyvalue.snapshot(table("kv_log")))
    assert "EqualTo(op,put)" in plan and "ts:timestamp" not in plan
    assert "kv_value" not in plan_of(workload.hot_keys(table("kv_log")))


def test_linearizability_audit_avoids_self_join(plan_of, table):
    plan = plan_of(linearizability.linearizability_violations(table("kv_history")))
    assert count_shuffles(plan) == 2 and "Join" not in plan


def test_top_k_limit_is_applied_before_shuffle(plan_of, table):
    plan = plan_of(top_similar_titles(current_ratings(table("rating_log"))))
    assert re.search("WindowGroupLimit.*Partial", plan) and not re.search(
        CROSS_JOIN_PATTERN, plan
    )


def test_sliced_window_sorts_by_slice_id_before_string_columns(
    plan_of, table, split_everything
):
    plan = plan_of(keyvalue.replay_reads(table("kv_log")))
    leading_sort_keys = re.findall(r"Sort \[(\w+)#.* seq#", plan)
    assert leading_sort_keys and set(leading_sort_keys) == {"_slice"}
