"""Toxicity scoring tests. All insults and misspellings are synthetic test data."""

from __future__ import annotations

import math
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import queries, recipes, toxicity
from keyloom.llm.lexicon import LexiconMatcher, allowed_edits
from keyloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.brute_force import edit_distance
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

_INSULTS = ["nincompoop", "dullard", "blockhead"]
_MODEL = ToxicityModel(dict.fromkeys(_INSULTS, 1.0), harmless=frozenset(["dollard"]))
_WORDS = st.text("abé", min_size=1, max_size=11)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(_WORDS, max_size=20), st.lists(_WORDS, max_size=20))
def test_nearest_term_matches_brute_force_edit_distance(terms, words):
    matcher = LexiconMatcher(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = ((edit_distance(word, term), term) for term in terms)
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert matcher.nearest(word) == min(candidates, default=None)


def test_context_distinguishes_abuse_from_quotation(spark):
    abusive = ["É you are a Dulard!", "what a nincompooop, such a b1ockhed"]
    harmless = [
        'The note read "you dullard".',
        "Someone called me a dullard.",
        "you dollard",
        "",
        None,
    ]
    scored = score_toxicity(documents(spark, enumerate(abusive + harmless)), _MODEL)
    scored = scored.orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scored] == [True] * len(abusive) + [
        False
    ] * len(harmless)
    assert all(0 < row.score < 1 for row in scored)
    assert [tuple(hit)[:4] for hit in scored[0].hits] == [(12, 18, "dullard", 1)]


def test_drop_toxic_keeps_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, "you dullard")])
    )
    assert rows(drop_toxic(docs_df, _MODEL)) == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )


def test_training_learns_insults_and_ignores_cooccurring_words(spark):
    toxic_rows = [
        (n, f"{generate_text(n, 30)} {_INSULTS[n % 3]} {_INSULTS[n % 2]}")
        for n in range(100, 160)
    ]
    cooccurrence_rows = [
        (n, f"dullard nincompoop bystander {n}") for n in range(160, 163)
    ]
    clean_rows = [(n, f"{generate_text(n, 200)} dollard") for n in range(200, 500)]
    labels = [(n, 1) for n, _ in toxic_rows + cooccurrence_rows] + [
        (n, 0) for n, _ in clean_rows + EDGE_CASE_ROWS
    ]
    labels = frame(spark, [*labels, (100, 0), (200, None)], "doc_id bigint, toxic int")
    docs_df = documents(
        spark, toxic_rows + cooccurrence_rows + clean_rows + EDGE_CASE_ROWS
    )
    model = train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )
    assert set(model.terms) == set(_INSULTS)
    assert model.harmless == {"dollard"}


def test_training_excludes_held_out_labels(spark, tmp_path):
    records = [
        (n, f"{n} " + ("hidden" if is_held_out(n) else "seen")) for n in range(60)
    ]
    data_dir = write_corpus(tmp_path, records, [(n, 1) for n in range(60)])
    assert set(recipes.build_toxicity_model(spark, data_dir).terms) == {"seen"}


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = dict(read_records(large_dir, "labels", "doc_id", "toxic"))
    scored = rows(queries.toxicity_scores(spark, large_dir))
    doc_ids = sorted(read_records(large_dir, "documents", "doc_id"))
    assert [row[:2] for row in scored] == [(n, is_held_out(n)) for (n,) in doc_ids]
    outcomes = [
        (labels[n], predicted)
        for n, held_out, _, predicted in scored
        if held_out and n in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_large_lexicon_is_not_truncated(spark):
    terms = [f"x{zlib.crc32(bytes(n)):010d}" for n in range(5_000)]
    records = list(
        enumerate(term + punctuation for term in terms for punctuation in ".!?")
    )
    labels_df = frame(spark, [(n, 1) for n, _ in records], "doc_id bigint, toxic int")
    assert set(train_toxicity(documents(spark, records), labels_df).terms) == set(terms)


def reference_hits(text: str) -> list[tuple]:
    """Find lexicon hits by comparing every word with every term, then weight them by context."""
    matches = list(re.finditer(toxicity.WORD_PATTERN, text))
    words = [match[0].lower() for match in matches]
    hits = []
    for index, (match, word) in enumerate(zip(matches, words)):
        distances = [
            (edit_distance(word, term), term) for term in _INSULTS if len(word) < 20
        ]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        if not candidates or word in _MODEL.harmless:
            continue
        before = set(words[max(index - 4, 0) : index])
        after = set(words[index + 1 : index + 5])
        quotations = re.finditer(toxicity.QUOTATION_PATTERN, text)
        is_quoted = any(
            match.start() in range(*quotation.span()) for quotation in quotations
        )
        is_reported = bool(before & toxicity.REPORTED_SPEECH_WORDS)
        is_targeted = bool((before | after) & toxicity.SECOND_PERSON_WORDS) and not (
            is_quoted or is_reported
        )
        edits, term = min(candidates)
        weight = 0.8**edits * 0.25**is_quoted * 0.4**is_reported * 2**is_targeted
        hits.append((*match.span(), term, edits, weight))
    return hits


def test_hits_and_scores_match_brute_force(spark):
    rng = random.Random(0)
    tokens = (
        'Dullard dulard dollard b1ockhed you said " " \n> \n 😀 the of a b c d'.split(
            " "
        )
    )
    records = [
        (n, " ".join(rng.choices(tokens, k=n))) for n in range(20, 90)
    ] + EDGE_CASE_ROWS[6:]
    expected = []
    for doc_id, text in records:
        hits = reference_hits(text or "")
        logit = -3 + 5 * math.log1p(sum(hit[-1] for hit in hits))
        expected.append((doc_id, 1 / (1 + math.exp(-logit)), hits))
    scored = rows(
        score_toxicity(with_conflicting_columns(documents(spark, records)), _MODEL)
    )
    for (doc_id, score, hits), expected_row in zip(
        scored, in_order(expected), strict=True
    ):
        assert (doc_id, pytest.approx(score)) == expected_row[:2]
        assert [pytest.approx(tuple(hit.values())) for hit in hits] == expected_row[2]
