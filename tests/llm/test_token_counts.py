from __future__ import annotations

import functools

from sentencepiece import SentencePieceProcessor

from keyloom.llm import queries
from keyloom.llm.corpus import PIECE_VOCABULARY, get_tokenizer_path
from keyloom.llm.token_counts import WORD_MARKER, UnigramModel, count_tokens
from tests.llm.brute_force import best_segmentation
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    read_records,
    with_conflicting_columns,
)
from tests.support import rows


def expected_counts(records: list[tuple], model: UnigramModel) -> list[tuple]:
    @functools.cache
    def segment_word(word: bytes) -> tuple[int, int]:
        marked_word = WORD_MARKER + word.decode()
        return best_segmentation(
            marked_word, model.log_probabilities, model.byte_log_probability
        )

    counts = []
    for doc_id, text in records:
        word_stats = [segment_word(word) for word in (text or "").encode().split()]
        cost, token_count = (
            sum(stats[index] for stats in word_stats) for index in (0, 1)
        )
        counts.append((doc_id, len(word_stats), token_count, -cost / 1e6))
    return in_order(counts)


def test_query_matches_per_word_segmentation(spark, small_dir):
    tokenizer_path = get_tokenizer_path(PIECE_VOCABULARY)
    records = read_records(small_dir, "documents", "doc_id", "text")
    actual = rows(queries.unigram_token_counts(spark, small_dir))
    assert actual == expected_counts(
        records, UnigramModel.from_sentencepiece(tokenizer_path)
    )
    sentencepiece_ids = SentencePieceProcessor(model_file=tokenizer_path).encode(
        [" ".join(text.split()) for _, text in records]
    )
    assert 0.9 < sum(row[2] for row in actual) / sum(map(len, sentencepiece_ids)) < 1.1


def test_counts_edge_case_rows_when_matcher_cache_overflows(spark, monkeypatch):
    monkeypatch.setattr("keyloom.llm.batches.SLICE_BYTES", 64)
    monkeypatch.setattr("keyloom.llm.token_counts._MAX_MEMOISED_STEPS", 50)
    pieces = {
        "▁": -1.0,
        "a": -2.0,
        "b": -2.0,
        "ba": -4.0,
        "xx": -1.0,
        "xxx": -2.5,
        "▁keli": -3.0,
    }
    model = UnigramModel(pieces, byte_log_probability=-5.0)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    assert rows(counts_df) == expected_counts(EDGE_CASE_ROWS, model)


def test_tie_break_prefers_fewer_tokens(spark):
    model = UnigramModel({"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -4.0})
    assert rows(count_tokens(documents(spark, [(1, "abab")]), model)) == [
        (1, 1, 3, -9.0)
    ]
