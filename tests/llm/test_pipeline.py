"""Tests for the corpus pipeline. The toxic texts and the credential used here are synthetic."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keyloom.llm import corpus, queries, recipes
from keyloom.llm.fingerprints import fingerprint_documents
from keyloom.llm.periodic_runs import collapse_runs
from keyloom.llm.token_files import read_documents, write_token_files
from keyloom.sources.scratch import ScratchDirectory, materialize
from tests.llm.brute_force import expected_pieces, token_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edited,
    in_order,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def fingerprints(spark, data_dir):
    return fingerprint_documents(corpus.load(spark, data_dir, "documents"))


def sequences(spark, data_dir):
    docs = corpus.load(spark, data_dir, "documents")
    return recipes.write_training_data(
        docs, ScratchDirectory(spark, "training").path("data")
    )


def fetched_tokens(spark, data_dir):
    docs = corpus.load(spark, data_dir, "documents")
    path = ScratchDirectory(spark, "tokens").path("files")
    write_token_files(docs, path, corpus.get_tokenizer_path(corpus.BYTE_VOCABULARY))
    return read_documents(path, docs)


def test_output_sequences_match_tokenized_output_documents(spark, tmp_path):
    records = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, "token=not-a-real-one"),
        (4, generate_text(4, 90)),
    ]
    corpus_pipeline.write(spark, write_corpus(tmp_path, records), str(tmp_path / "out"))
    texts = dict(
        rows(pq.read_table(tmp_path / "out" / "documents", columns=["doc_id", "text"]))
    )
    assert texts == {
        1: generate_text(1, 60),
        3: "token=<redacted>",
        4: generate_text(4, 90),
    }
    (sequence,) = pq.read_table(tmp_path / "out" / "sequences").to_pylist()
    assert sorted(sequence["doc_ids"]) == sorted(texts)
    assert sequence["token_ids"] == b"".join(
        token_bytes(texts[n]) for n in sequence["doc_ids"]
    )


def test_operator_does_not_modify_session_config(spark, tmp_path):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    collapse_runs(corpus.load(spark, write_corpus(tmp_path), "documents"))
    assert spark.conf.getAll == original_conf


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 150)) for n in range(100, 200)]
    toxic = [(n, f"dullard {generate_text(n, 40)} blockhead") for n in range(200, 230)]
    duplicates = [
        (300, clean[0][1]),
        (301, edited(clean[1][1], 0, 2)),
        EDGE_CASE_ROWS[8],
        EDGE_CASE_ROWS[-1],
    ]
    contaminated = (400, f"{generate_text(400, 50)} {generate_text(999, 10)}")
    secret = (500, "use password: not-a-real-one now")
    redacted = (500, "use password: <redacted> now")
    unchanged = [*clean, *EDGE_CASE_ROWS[:8], *EDGE_CASE_ROWS[9:-1]]
    labels = [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in toxic]
    records = [*unchanged, secret, contaminated, *duplicates, *toxic]
    data_dir = write_corpus(tmp_path, records, labels, [(1, generate_text(999, 30))])

    docs = with_conflicting_columns(corpus.load(spark, data_dir, "documents"))
    expected_dtypes = docs.dtypes
    extra_rows_by_stage = [
        [secret, contaminated, *duplicates],
        [secret, contaminated],
        [secret],
        [redacted],
    ]
    for (name, stage), extra_rows in zip(
        corpus_pipeline.STAGES[:-1], extra_rows_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == expected_dtypes
        assert rows(docs.select("doc_id", "text")) == in_order(unchanged + extra_rows)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).drop(
        "sequence_id", "offset"
    )
    pieces = expected_pieces([*unchanged, redacted], 2048)
    assert rows(packed_df) == in_order(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.packed_sequences,
        sequences,
        queries.stored_tokens,
        fetched_tokens,
        queries.secret_spans,
        queries.near_duplicates,
        queries.toxicity_scores,
        fingerprints,
        queries.contamination,
        queries.unigram_token_counts,
        queries.deduplicated_passages,
        queries.hilbert_shards,
        queries.url_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, all_cases_at_once, query):
    data_dir = write_corpus(tmp_path)

    def assert_empty_result(query):
        assert query(spark, data_dir).collect() == []

    all_cases_at_once(assert_empty_result)
