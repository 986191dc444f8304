from __future__ import annotations

import statistics
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from keyloom.llm.fingerprints import (
    Fingerprinter,
    fingerprint_documents,
    fingerprint_neighbours,
)
from keyloom.llm.queries import build_edit_report
from tests.llm.brute_force import jaccard, sha256, shingles, split_on_whitespace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    in_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows


@pytest.mark.parametrize(
    "method", [Fingerprinter(), Fingerprinter(2, bins=256, bits=1)]
)
@pytest.mark.parametrize("words", [20, 600])
def test_similarity_estimates_jaccard_without_bias(spark, method, words):
    texts = [generate_text(seed, words) for seed in range(150)]
    pairs = [
        (text, edited(text, n, 1 + n % (words // 10))) for n, text in enumerate(texts)
    ]
    left, right = (
        method.fingerprint(F.col(name)).alias(name) for name in ("one", "other")
    )
    fingerprints_df = frame(spark, pairs, "one string, other string").select(
        left, right
    )
    estimates = fingerprints_df.select(
        method.likeness(F.col("one"), F.col("other"))
    ).collect()
    shingle_size = method.shingle_words
    errors = [
        estimate
        - jaccard(shingles(text, shingle_size), shingles(edited_text, shingle_size))
        for (estimate,), (text, edited_text) in zip(estimates, pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.015
    assert statistics.stdev(errors) < 0.07


def test_edge_case_fingerprints_match_only_when_words_match(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    fingerprints = [
        bytes(row.fingerprint) for row in fingerprint_documents(docs).collect()
    ]
    words = [tuple((text or "").split()) for _, text in EDGE_CASE_ROWS]
    assert {len(fingerprint) for fingerprint in fingerprints} == {128}
    assert (
        len(set(zip(words, fingerprints))) == len(set(words)) == len(set(fingerprints))
    )


def test_similarity_of_identical_disjoint_and_null_inputs(spark):
    method = Fingerprinter()
    left, right = (method.fingerprint(F.lit(text)) for text in ("one", "other"))
    cases = (
        method.likeness(left, other)
        for other in (left, right, F.lit(None).cast("binary"))
    )
    assert tuple(spark.range(1).select(*cases).first()) == (
        1,
        pytest.approx(0.01, abs=0.01),
        None,
    )


def spark_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, where each value's hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed - (seed >> 63 << 64)


def plain_fingerprint(text: str) -> str:
    """Compute the default fingerprint bin by bin and return it as a hex string."""
    pack_long = struct.Struct("<q").pack
    pack_int = struct.Struct("<i").pack
    word_hashes = [
        pack_long(spark_hash(word.encode()))
        for word in split_on_whitespace(text.lower())
    ]
    hashes = (
        spark_hash(*word_hashes[i : i + 5]) for i in range(max(len(word_hashes) - 4, 1))
    )
    bin_minima = {
        hashed % 2**64 >> 57: hashed for hashed in sorted(hashes, reverse=True)
    }
    signature = []
    for bin_id in range(128):
        probes = [
            spark_hash(pack_int(bin_id), pack_int(-n)) % 2**64 >> 57
            for n in range(1, 9)
        ]
        fallback_bin = min(
            bin_minima, key=lambda other: spark_hash(pack_int(bin_id), pack_int(other))
        )
        source_bin = next(
            other for other in (bin_id, *probes, fallback_bin) if other in bin_minima
        )
        signature.append(
            spark_hash(pack_long(bin_minima[source_bin]), pack_int(bin_id)) % 256
        )
    return bytes(signature).hex().upper()


def test_edit_report_matches_brute_force(spark):
    def expected_similarity(left, right):
        mismatches = sum(
            a != b for a, b in zip(bytes.fromhex(left), bytes.fromhex(right))
        )
        return pytest.approx(max(0, 1 - mismatches / 127.5))

    neighbours_df = fingerprint_neighbours(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    actual = rows(
        build_edit_report(
            neighbours_df.withColumn("edited", F.concat("text", F.lit(" more")))
        )
    )
    records = in_order((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    for (doc_id, text), (_, next_text) in zip(records, records[1:] + records[:1]):
        original_fp, edited_fp, next_fp = map(
            plain_fingerprint, (text, f"{text} more", next_text)
        )
        digests = len(text), sha256(f"{text} more"), original_fp, edited_fp
        actual.remove(
            (
                doc_id,
                *digests,
                expected_similarity(original_fp, edited_fp),
                expected_similarity(original_fp, next_fp),
            )
        )
    assert actual == []
