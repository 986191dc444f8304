from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries, queries_sql
from keyloom.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import frame, rows


def test_query_matches_reference_sql(spark, tmp_path, small_dir):
    items = read_records(small_dir, "benchmark", "item_id", "text")
    edge_case_items = [
        (100, "HA, ha"),
        (9, "日本語"),
        (1000, items[0][1]),
        (101, None),
        (102, "?!"),
    ]
    edge_case_texts = [text for _, text in EDGE_CASE_ROWS] + [
        items[0][1].upper(),
        items[1][1].replace(" ", "_"),
    ]
    records = read_records(small_dir, "documents", "doc_id", "text") + list(
        enumerate(edge_case_texts, 900)
    )
    data_dir = write_corpus(tmp_path, records, benchmark=items + edge_case_items)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = rows(connection.sql(queries_sql.CONTAMINATION).to_arrow_table())
    assert sum(row[-1] for row in expected) > 3
    assert rows(queries.contamination(spark, data_dir)) == expected


def test_span_offsets_refer_to_original_text(spark):
    items = [
        (1, "what is été?", "forty two"),
        (2, "is été like now", None),
        (None, "zero", ""),
    ]
    benchmark_df = frame(spark, items, "item_id bigint, question string, answer string")
    text = "😀 So, WHAT  is été... like? Somewhat is été. FORTY-two, or zero"
    docs_df = documents(spark, [(1, "é"), (2, text)])
    result_df = benchmark_overlap(docs_df, benchmark_df, ["question", "answer"], 3)
    row = result_df.filter(F.col("doc_id") == 2).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (13, 7, ["1", "2"])
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT  is été... like",
        "FORTY-two",
        "zero",
    ]


@pytest.mark.parametrize("items", [[], [(1, generate_text(77, 12))] * 2])
def test_only_contaminated_rows_are_dropped(spark, items):
    contaminated_row = (None, f"{generate_text(1, 5)} {generate_text(77, 10)}")
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, contaminated_row, (20, generate_text(77, 9))]
        )
    )
    expected = [
        *EDGE_CASE_ROWS,
        (20, generate_text(77, 9)),
        *([] if items else [contaminated_row]),
    ]
    result_df = drop_contaminated(
        docs_df, frame(spark, items, "item_id bigint, text string")
    )
    assert rows(result_df) == in_order((*row, *CONFLICTING_COLUMNS) for row in expected)


@pytest.mark.parametrize("window", [1, 4, 10])
def test_overlapping_patterns_match_brute_force_across_window_sizes(spark, window):
    rng = random.Random(window)

    def generate_words(letters, min_words, max_words):
        return " ".join(rng.choices(letters, k=rng.randint(min_words, max_words)))

    items = [(item_id, generate_words("abc", 3, 14)) for item_id in range(60)]
    records = [
        (doc_id, generate_words("aAbcd", 0, 300)) for doc_id in range(20, 80)
    ] + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, records).coalesce(2))
    benchmark_df = frame(spark, items, "item_id bigint, text string")
    result_df = benchmark_overlap(docs_df, benchmark_df, window=window)
    assert rows(result_df.drop("spans")) == brute_force.contamination(
        records, items, window
    )


def test_10mb_benchmark_is_matched_in_a_single_pass(spark, capsys):
    items = [(item_id, generate_text(item_id, 150)) for item_id in range(100, 10_400)]
    assert sum(len(text.encode()) for _, text in items) > 10_000_000
    records = [
        (n, f"{generate_text(n, 50)} {items[500 * n][1][: 40 * n]}") for n in range(20)
    ]
    benchmark_df = frame(spark, items, "item_id bigint, text string")
    result_df = benchmark_overlap(documents(spark, records).coalesce(1), benchmark_df)
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )
    assert rows(result_df.drop("spans")) == brute_force.contamination(
        records, items, 10
    )
    with pytest.raises(ValueError, match="more than the 1000 allowed"):
        benchmark_overlap(documents(spark, records), benchmark_df, max_bytes=1000)
