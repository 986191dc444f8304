"""Compare column functions and task kernels with pure Python references on generated input."""

from __future__ import annotations

import itertools
import re

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.functions import cells, integers, parsing
from tests.support import frame, rows


def enumerate_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def assert_matches_reference(spark, column_fn, reference_fn, values, dtype="string"):
    df = frame(spark, [(value,) for value in values], f"value {dtype}")
    actual = dict(rows(df.select("value", column_fn(F.col("value")))))
    assert actual == {value: reference_fn(value) for value in values}


@pytest.mark.parametrize("sep", [",", " ", "|", "\\", "é"])
def test_tokens_match_reference(spark, sep):
    def reference(line):
        stripped = line.rstrip(sep)
        return stripped.split(sep) if stripped or not line else []

    assert_matches_reference(
        spark,
        lambda line: parsing.tokens(line, sep),
        reference,
        enumerate_strings(f"a\r{sep}", 5),
    )


@pytest.mark.parametrize(("kind", "bits"), [("int", 32), ("bigint", 64)])
def test_parse_integer_matches_reference(spark, kind, bits):
    limit = 2 ** (bits - 1)

    def reference(text):
        is_valid = re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_valid else None

    edge_cases = [str(number) for number in (-limit - 1, -limit, limit - 1, limit)] + [
        "0" * 40 + "7"
    ]
    texts = enumerate_strings("07+-. \ne٥", 3) + edge_cases
    assert_matches_reference(
        spark, lambda text: parsing.parse_integer(text, kind), reference, texts
    )


def test_parse_number_pair_matches_reference(spark):
    def parse_pair(line):
        return F.when(
            parsing.is_number_pair(line), F.array(*parsing.parse_number_pair(line))
        )

    def reference(line):
        fields = [field for field in re.split("[ \t\r]", line) if field]
        is_pair = len(fields) == 2 and all(
            field.isdigit() and len(field) < 19 for field in fields
        )
        return [int(field) for field in fields] if is_pair else None

    edge_cases = [f"{'9' * digits} 1" for digits in (18, 19)]
    assert_matches_reference(
        spark, parse_pair, reference, enumerate_strings("07 \t\r\n-", 5) + edge_cases
    )


def test_matrix_line_splits_into_title_and_cells(spark):
    def split_line(line):
        return F.array_prepend(cells.extract_cells(line), cells.extract_title(line))

    assert_matches_reference(
        spark, split_line, lambda line: line.split(","), enumerate_strings("é ,", 5)
    )


def test_floor_div_is_exact_at_int64_bounds(spark):
    numbers = [integers.INT64_MIN, -8, -7, -1, 0, 6, 7, 2**53 + 1, integers.INT64_MAX]
    assert_matches_reference(
        spark, lambda n: integers.floor_div(n, 7), lambda n: n // 7, numbers, "bigint"
    )


VECTORS = st.lists(
    st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 2**20)), max_size=6
)


_PROFILES = st.lists(st.frozensets(st.integers(0, 6), min_size=1), max_size=12)
