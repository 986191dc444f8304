from __future__ import annotations

import random

import pytest

from keyloom.llm.corpus import BYTE_VOCABULARY, get_tokenizer_path
from keyloom.llm.encoding import encode_documents
from tests.llm.brute_force import token_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    with_conflicting_columns,
)
from tests.support import rows

# Fragments that exercise edge cases when splitting text at word boundaries.
_FRAGMENTS = [
    *"aZé×ÿяの😀7'.,!|-",
    *" \n\t\r\x0b\x1c\x85\xa0   　",
    *["  ", "\n\n", " the", "'s", "'ll", "<|endoftext|>", "é"],
]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(0)
    random_records = [
        (n, "".join(rng.choices(_FRAGMENTS, k=n % 12))) for n in range(100, 6000)
    ]
    records = EDGE_CASE_ROWS + random_records
    docs_df = with_conflicting_columns(documents(spark, records))
    expected = [
        (doc_id, len(ids) // 4, ids)
        for doc_id, text in records
        if (ids := token_bytes(text, vocabulary))
    ]
    assert rows(encode_documents(docs_df, get_tokenizer_path(vocabulary))) == in_order(
        expected
    )


def test_word_cache_reuse_and_eviction_across_slices(spark, monkeypatch):
    monkeypatch.setattr("keyloom.llm.batches.SLICE_BYTES", 64)
    monkeypatch.setattr("keyloom.llm.encoding._REMEMBERED_WORDS", 50)
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS).coalesce(1),
        get_tokenizer_path(BYTE_VOCABULARY),
    )
    assert rows(encoded_df.drop("n_tokens")) == in_order(
        (doc_id, token_bytes(text)) for doc_id, text in EDGE_CASE_ROWS
    )
