"""Tests for secret scanning. All credentials are fake and come from a seeded random generator."""

from __future__ import annotations

import hashlib
import math
import random
import string

import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.automata import Automaton
from keyloom.llm.secret_scan import (
    find_secrets,
    extract_labelled_tokens,
    learn_formats,
    redact_secrets,
)
from tests.llm.brute_force import find_rule_spans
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


def made_up_key(
    seed: int, prefix: str = "demo_key_", alphabet: str = "", length: int = 28
) -> str:
    alphabet = alphabet or string.ascii_letters + string.digits
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def test_query_reports_all_rule_based_spans(spark, tmp_path, medium_dir):
    digest = made_up_key(0, "", "0123456789abcdef")
    access_key = made_up_key(0, "AKIA", "XYZ789", 16)
    edge_cases = [
        f"😀 \"API_KEY\" : '{digest}' passwd={access_key} {access_key[:-1]} {digest[:23]}",
        "token=short secret=token=abcdef apikey:\tabcdefgh toKen=abcdefgh",
    ]
    records = read_records(medium_dir, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    records += list(enumerate(edge_cases, 5000))
    expected = []
    for doc_id, text in records:
        spans = find_rule_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        span_string = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        # The truncated key and digest are too short for their rules but match learned formats.
        learned_spans = (
            ["learned:73:92", "learned:93:116"] if text == edge_cases[0] else []
        )
        checksum = hashlib.sha256(span_string.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                checksum,
                ",".join([span_string, *learned_spans]),
                len(learned_spans),
            )
        )
    assert rows(
        queries.secret_spans(spark, write_corpus(tmp_path, records))
    ) == in_order(expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    # In the second text, the key name starts inside the run of hex digits.
    records = [(1, f'é token = "{"0f" * 12}"'), (2, f"{'0f' * 12}api_key:sample")]
    result_df = queries.secret_spans(spark, write_corpus(tmp_path, records))
    span_strings = ["assign:2:35,hex:11:35", "hex:0:25,assign:24:38"]
    assert rows(result_df.select("spans", "base_sha256")) == [
        (span_string, hashlib.sha256(span_string.encode()).hexdigest())
        for span_string in span_strings
    ]


def test_format_learned_from_labelled_keys_detects_unlabelled_key(spark):
    labelled = [
        (n, f"{generate_text(n, 30)} api_key={made_up_key(n)}") for n in range(40)
    ]
    clean = [
        (n, generate_text(n, 12).replace(" ", "_")[:37] + " 4000123412341234")
        for n in range(40, 99)
    ]
    docs = documents(spark, [*labelled, *clean, (100, f"é see {made_up_key(100)}.")])
    result_df = find_secrets(docs, learn_formats(extract_labelled_tokens(docs))).filter(
        "doc_id >= 40"
    )
    spans_df = result_df.select("doc_id", F.inline("spans")).drop("bits")
    assert rows(spans_df) == [(100, "learned", 6, 43, "assign")]


def test_redaction_changes_only_secrets_and_lengths(spark):
    digest = made_up_key(1, "", "0123456789abcdef")
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (20, f'é token = "x{digest}" and {digest}!')]
    )
    docs = with_conflicting_columns(docs.withColumn("n_chars", F.length("text")))
    blank_examples_df = frame(
        spark, [(None, None), ("kind", None), ("kind", "")], "kind string, value string"
    )
    expected = [*EDGE_CASE_ROWS, (20, 'é token = "<redacted>" and <redacted>!')]
    assert rows(redact_secrets(docs, learn_formats(blank_examples_df))) == in_order(
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in expected
    )


def test_state_merging_preserves_prefix_and_generalises_random_suffix():
    automaton = Automaton.learn([made_up_key(seed) for seed in range(200)])
    assert len("demo_key_") <= len(automaton.moves) <= 20
    for transitions in automaton.moves:
        assert sum(2**-bits for _, bits in transitions.values()) == pytest.approx(1)
    held_out_bits = [automaton.bits(made_up_key(seed)) for seed in range(200, 300)]
    assert max(held_out_bits) < 28 * math.log2(62) + 15
    assert (
        automaton.bits(made_up_key(0, "demo_kez_")) > automaton.bits(made_up_key(0)) + 8
    )
    assert automaton.bits(made_up_key(0, "DEMO_KEY_")) == math.inf


def dotted_key(seed: int) -> str:
    return f"{made_up_key(seed, 'SG.', length=12)}.{made_up_key(-seed, '', length=20)}"


_FORMATS = {
    "usual": made_up_key,
    "dotted": dotted_key,
    "short": lambda seed: made_up_key(seed, "pin_", length=8),
    "long": lambda seed: made_up_key(seed, "cert-", length=400),
}
_SECRET_VARIANTS = {
    **{name: ("see {} here", make_key) for name, make_key in _FORMATS.items()},
    "longer": ("{}", lambda seed: made_up_key(seed, length=29 + seed % 300)),
    "shorter": ("({})", lambda seed: made_up_key(seed, length=27 - seed % 15)),
    "named": ("auth={}&page=2", made_up_key),
    "in a URL": ("https://example.org/v1/{}/items.", made_up_key),
    "after a digest": ("0" * 32 + "_{}", made_up_key),
    "dotted in a URL": ("example.org/{}?q", dotted_key),
}


@pytest.fixture(scope="module")
def formats(spark):
    examples = [
        (kind, make_key(seed))
        for kind, make_key in _FORMATS.items()
        for seed in range(1, 201)
    ]
    examples += [
        ("hex", made_up_key(seed, "", "0123456789abcdef", 32)) for seed in range(200)
    ]
    return learn_formats(frame(spark, examples, "kind string, value string"))


@pytest.mark.parametrize("disguise", _SECRET_VARIANTS)
def test_detects_unseen_keys_regardless_of_length_and_context(formats, disguise):
    template, make_key = _SECRET_VARIANTS[disguise]
    texts = {key: template.format(key) for key in map(make_key, range(1000, 1200))}
    detected = [
        [
            text[span.start : span.end]
            for span in formats.spans(text)
            if span.kind == "learned"
        ]
        for text in texts.values()
    ]
    assert sum(spans == [key] for spans, key in zip(detected, texts)) >= 0.95 * len(
        texts
    )


def test_no_false_positives_on_clean_text(formats, medium_dir):
    texts = [text for (text,) in read_records(medium_dir, "documents", "text")]
    texts += [
        "deadbeef 4000123412341234 demo_key_ pin_code SG.com cert-manager "
        + "a/" * 50_000
    ]
    assert [
        span for text in texts for span in formats.spans(text) if span.kind == "learned"
    ] == []


def test_long_learned_format_match_yields_single_span(spark):
    phrases = [("phrase", "-".join(["ab", "ba"] * size)) for size in range(2, 30)]
    formats = learn_formats(frame(spark, phrases, "kind string, value string"))
    long_phrase = "-".join(["ab", "ba"] * 20_000)
    assert [span[1:3] for span in formats.spans(f"see {long_phrase}.")] == [
        (4, 4 + len(long_phrase))
    ]
