"""Tests for periodic run detection. The repetitive texts used here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.basic_factors import find_repetitions
from keyloom.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from keyloom.llm.queries import build_periodic_run_report
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

_NESTED_LOOPS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 4)), max_size=3).map(
        lambda parts: [symbol for part, repeats in parts for symbol in part * repeats][
            :400
        ]
    ),
)


def fibonacci_words(count: int) -> str:
    previous, current = "b", "a"
    while len(current) < count:
        previous, current = current, current + previous
    return " ".join(current[:count])


@settings(deadline=None, max_examples=500)
@given(st.lists(_NESTED_LOOPS, max_size=3))
def test_repetitions_match_brute_force(sequences):
    bounds = np.cumsum([0, *map(len, sequences)])
    _, symbols = np.unique(np.array(sum(sequences, []), int), return_inverse=True)
    actual = [
        (a, q, b - a)
        for a, b, q in find_repetitions(symbols, bounds).tolist()
        if b - a >= 3 * q
    ]
    assert sorted(actual) == [
        (offset + start, period, length)
        for offset, sequence in zip(bounds.tolist(), sequences)
        for start, period, length in brute_force.periodic_runs(sequence, 0)
    ]


def test_report_matches_brute_force(spark):
    texts = [
        "ha " * 23,
        "ha " * 24,
        "ha " * 12 + "HA " + "ha " * 12,
        f"{generate_text(1, 9)} " * 3,
        (f"{generate_text(1, 9)} " * 3).rsplit(" ", 2)[0],
        ("😀\t" * 30 + "x\n") * 4 + "tail",
        "a b " * 12 + "c d " * 12,
        f"{generate_text(2, 5)} " + f"{generate_text(3, 300)} " * 3,
        fibonacci_words(1_000),
    ]
    short_rows = [
        row
        for row in EDGE_CASE_ROWS
        if len(brute_force.split_on_whitespace(row[1])) <= 3_000
    ]
    records = [*enumerate(texts, 100), *short_rows]
    report_df = build_periodic_run_report(
        with_conflicting_columns(documents(spark, records).coalesce(2))
    )
    assert rows(report_df) == in_order(
        (n, *brute_force.summarize_periodic_runs(brute_force.split_on_whitespace(text)))
        for n, text in records
    )


def test_run_offsets_refer_to_original_text(spark):
    text = "😀 says:\n  é  b é b\té b é.\n"
    row = find_runs(documents(spark, [(1, text)]), RunThresholds(words=6)).first()
    (run,) = row.runs
    assert (*run[:3], text[run.start : run.end]) == (2, 2, 6, "é  b é b\té b")
    assert row.collapsed == "😀 says:\n  é  b é.\n"


def test_collapse_changes_only_texts_with_periodic_runs(spark):
    repeat_unit = f"{generate_text(20, 40_000)} "
    result_df = collapse_runs(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (20, repeat_unit * 3)])
        )
    )
    expected = [
        *(row for row in EDGE_CASE_ROWS if row[0] != 8),
        (8, "ha "),
        (20, repeat_unit),
    ]
    assert rows(result_df) == in_order((*row, *CONFLICTING_COLUMNS) for row in expected)


def test_handles_empty_input_and_rejects_fewer_than_three_repeats(spark):
    assert (
        rows(build_periodic_run_report(documents(spark, [])))
        == rows(collapse_runs(documents(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="three times"):
        RunThresholds(repeats=2)
