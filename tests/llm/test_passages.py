from __future__ import annotations

import itertools
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from keyloom.llm import passages, queries
from keyloom.llm.passages import (
    Chunking,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.brute_force import shingles
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import rows


def find_docs_with_repeated_passages(records: list[tuple], min_words: int) -> set[int]:
    """Return IDs of documents that share ``min_words`` consecutive words with an earlier document."""
    seen_hashes, doc_ids = set(), set()
    for doc_id, text in sorted(records):
        doc_hashes = {
            hash(shingle)
            for shingle in shingles(text, min_words)
            if len(shingle) == min_words
        }
        doc_ids |= {doc_id} if doc_hashes & seen_hashes else set()
        seen_hashes |= doc_hashes
    return doc_ids


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(passages._GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert passages._gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    before, after = (
        Chunking().cut(f"{prefix} {insertion}{suffix}".encode())
        for insertion in ("", "one more ")
    )
    assert np.diff(before.word_bounds).max() <= 16
    assert 0 < len(set(before.digests[:, 0]) - set(after.digests[:, 0])) <= 5


def test_repeated_word_is_not_split_into_single_word_chunks():
    assert np.median(np.diff(Chunking().cut(b"ha " * 500).word_bounds)) == 16


def test_shared_passage_is_kept_only_in_first_document(spark, split_everything):
    shared_passages = [
        generate_text(1000 + n % 40 * (n % 3 > 0), 51) for n in range(240)
    ]
    records = [
        (n, f"{generate_text(n, n % 30)} {passage} {generate_text(n + 500, 20)}")
        for n, passage in enumerate(shared_passages)
    ]
    actual = (
        find_repeated_passages(documents(spark, records)).orderBy("doc_id").collect()
    )
    for (doc_id, text), passage, row in zip(
        records, shared_passages, actual, strict=True
    ):
        ((start, end),) = row.repeated
        assert " ".join(text[start:end].split()[1:-1]) in passage
        is_first = shared_passages.index(passage) == doc_id
        assert row.text == text if is_first else len(row.text) < len(text)
        for start, end in row.removed:
            assert row.text == text[:start] + text[end:]


def test_preserves_columns_for_edge_case_rows(spark):
    records = [
        *EDGE_CASE_ROWS,
        (None, generate_text(9, 80)),
        (20, EDGE_CASE_ROWS[5][1]),
        (21, "one"),
    ]
    docs = documents(spark, records).withColumn("n_chars", F.length("text"))
    expected = [(n, "" if n in (20, 2**63 - 1) else text) for n, text in records]
    assert rows(remove_repeated_passages(with_conflicting_columns(docs))) == in_order(
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in expected
    )


def test_query_removes_long_repeats_and_preserves_clean_documents(spark, medium_dir):
    records = read_records(medium_dir, "documents", "doc_id", "text")
    # Hex-encode each word to make the brute-force shingles case-sensitive.
    hex_records = [
        (n, " ".join(word.hex() for word in text.encode().split()))
        for n, text in records
    ]
    actual = rows(queries.deduplicated_passages(spark, medium_dir))
    changed_ids = {doc_id for doc_id, _, _, removed_chars, _ in actual if removed_chars}
    assert (
        find_docs_with_repeated_passages(hex_records, 51)
        <= changed_ids
        <= find_docs_with_repeated_passages(hex_records, 8)
    )
    lengths = [
        (doc_id, removed_chars + len(text))
        for doc_id, _, _, removed_chars, text in actual
    ]
    assert lengths == sorted((doc_id, len(text)) for doc_id, text in records)


def reference_chunks(text: str) -> list[str]:
    """Split the text before the word with the minimum gear hash in each 16-word sliding window."""
    starts = [match.start() for match in re.finditer(r"\S+", text)]
    rolling_hashes = passages._gear_hashes(np.frombuffer(text.encode(), np.uint8))
    word_hashes = {
        start: rolling_hashes[len(text[:start].encode())] for start in starts
    }
    boundaries = {
        min(starts[i : i + 16], key=word_hashes.get) for i in range(len(starts) - 15)
    }
    return [
        text[a:b] for a, b in itertools.pairwise(sorted({0, *boundaries, len(text)}))
    ]


def test_removed_spans_and_texts_match_brute_force(spark):
    parts = [generate_text(seed, 10 + 7 * seed) for seed in range(10)]
    records = [
        (n, " ".join(parts[n * step % 10] for step in (1, 3, 7))) for n in range(1, 9)
    ]
    doc_ids_by_chunk, expected = defaultdict(set), []
    for doc_id, text in records:
        for chunk in reference_chunks(text):
            doc_ids_by_chunk[chunk.rstrip()].add(doc_id)
        deduplicated_text, removed_spans, end = "", [], 0
        runs = itertools.groupby(
            reference_chunks(text), lambda c: len(doc_ids_by_chunk[c.rstrip()]) > 1
        )
        for is_repeat, run in (
            (is_repeat, "".join(chunks)) for is_repeat, chunks in runs
        ):
            end += len(run)
            if is_repeat and len(run.split()) >= 16:
                removed_spans.append({"start": end - len(run), "end": end})
            else:
                deduplicated_text += run
        expected.append((doc_id, deduplicated_text, removed_spans))
    assert (
        rows(find_repeated_passages(documents(spark, records)).drop("repeated"))
        == expected
    )
