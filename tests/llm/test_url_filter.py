"""URL filter tests. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.character_models import CharacterModels
from keyloom.llm.url_filter import (
    Rule,
    drop_blocked,
    classify_urls,
    label_urls_by_rules,
    train_url_model,
)
from tests.llm.brute_force import log_likelihood
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    in_order,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import frame, rows

_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "HTTP://WWW.Example.COM/en/É?q=/#x",
    "https://É.EXAMPLE.com/EN/",
    "https://notexample.com/en/1",
    "https://example.com",
    "https://example.com?/en/",
    "https://example.com:8080/en/",
    "https://net/es/#😀",
    "x://example.org/a://example.net/fr/",
    "https://a\nb.example.net/fr/\n",
    "https://example.org/" + "long/" * 20_000,
]


def generate_url(seed: int, is_spam: bool) -> str:
    rng = random.Random(seed)
    words = (
        "bet win 777 cash bonus spin"
        if is_spam
        else "wiki news docs library science guide"
    )
    host, *path = (rng.choice(words.split()) for _ in range(rng.randint(3, 6)))
    return f"https://{host}.example/{'-'.join(path)}/{seed}"


def reference_rule_match(url: str | None) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, path = (
        re.match(r"([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_query_applies_rules_and_scores_unmatched_urls(spark, tmp_path, medium_dir):
    pages = read_records(medium_dir, "pages", "page_id", "url") + list(
        enumerate(_EDGE_CASE_URLS, -50)
    )
    actual = rows(queries.url_verdicts(spark, write_corpus(tmp_path, urls=pages)))
    for row, (page_id, url) in zip(actual, sorted(pages), strict=True):
        *match_fields, verdict = reference_rule_match(url)
        assert row[:5] == (
            page_id,
            *match_fields,
            verdict or ("allow" if row[6] >= 0.5 else "block"),
        )
    assert {row[4] for row in actual if row[3] is None} == {"allow", "block"}


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize(("order", "min_context"), [(0, 1), (4, 3)])
def test_log_ratios_match_brute_force(spark, order, min_context):
    accepted, rejected = (
        [generate_url(seed, is_spam) for seed in range(30)] for is_spam in (False, True)
    )
    accepted += ["", "é😀😀😀😀\n"]
    examples = [(text, text in accepted) for text in accepted + rejected]
    models = CharacterModels.fit(
        frame(spark, examples, "text string, accepted boolean"), order, min_context
    )
    texts = ["", "😀😀é\n日本", accepted[0], generate_url(99, True), "a" * 500]
    actual = rows(
        models.log_ratios(frame(spark, enumerate(texts), "key bigint, text string"))
    )
    for (_, ratio), text in zip(actual, texts, strict=True):
        accepted_loglik, rejected_loglik = (
            log_likelihood(text, corpus, order, min_context)
            for corpus in (accepted, rejected)
        )
        assert ratio == pytest.approx(accepted_loglik - rejected_loglik, abs=1e-8)


def test_unseen_url_predictions_are_accurate_and_calibrated_to_label_noise(spark):
    seeds = random.Random(0).sample(range(4_400), 4_400)
    mislabeled_seeds = set(seeds[:400])
    labels = [
        (generate_url(n, n % 2 == 0), (n % 2 == 1) != (n in mislabeled_seeds))
        for n in seeds[:4_000]
    ]
    model = train_url_model(frame(spark, labels, "url string, accepted boolean"))
    held_out = [(generate_url(n, n % 2 == 0), n % 2 == 0) for n in seeds[4_000:]]
    classified_df = classify_urls(
        frame(spark, held_out, "url string, is_spam boolean"), [], model
    )
    block_rate = F.avg((F.col("verdict") == "block").cast("int"))
    assert rows(
        classified_df.groupBy("is_spam").agg(block_rate, F.avg("acceptance"))
    ) == [
        (False, pytest.approx(0, abs=0.02), pytest.approx(0.9, abs=0.05)),
        (True, pytest.approx(1, abs=0.02), pytest.approx(0.1, abs=0.05)),
    ]


def test_only_rules_block_with_single_class_training_data(spark):
    allowed_rows = [
        (1, None),
        (None, ""),
        (2, "http://example.org/"),
        (2, "http://example.org/"),
    ]
    records = [
        *allowed_rows,
        (3, "http://ads.example.com/1"),
        (None, "http://example.com/2"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, records, "page_id bigint, url string")
    )
    pages_df = pages_df.withColumn("verdict", F.lit("own"))
    rules = [Rule("example.com", "/", "block"), Rule("example.com", "/", "allow")]
    model = train_url_model(label_urls_by_rules(pages_df, rules))
    assert rows(drop_blocked(pages_df, rules, model)) == in_order(
        (*r, *CONFLICTING_COLUMNS, "own") for r in allowed_rows
    )
    verdict_counts_df = classify_urls(pages_df, rules, model).groupBy("verdict").count()
    assert rows(verdict_counts_df) == [("allow", 4), ("block", 2)]
