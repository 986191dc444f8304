"""Tests for URL rule tables. All URLs used here are fake."""

from __future__ import annotations

import random

import pytest

from keyloom.cli import build_parser, main
from keyloom.llm import jobs, queries
from keyloom.llm.rule_tables import parse_rules, with_longest_rule
from tests.llm.corpora import in_order, write_corpus
from tests.support import frame, rows

_RULES_SCHEMA = "host string, path string, verdict string"


def run_rule_matching(spark, urls, rules):
    matched_df = with_longest_rule(
        frame(spark, urls, "host string, path string"),
        frame(spark, rules, _RULES_SCHEMA),
    )
    flattened_df = matched_df.select("host", "path", "rule.*")
    return rows(flattened_df.toDF("host", "path", "domain", "prefix", "verdict"))


def reference_rule_match(host, path, rules):
    matches = [
        (domain.lower(), prefix or "", verdict)
        for domain, prefix, verdict in rules
        if domain is not None
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    matches.sort(
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0]))
    )
    return host, path, *(matches[-1] if matches else [None] * 3)


@pytest.mark.usefixtures("split_everything")
def test_longest_rule_join_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_url(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )
        return host, "".join(rng.choices("/x😀\n", k=rng.randint(0, max_path_length)))

    rules = [(*generate_url(3, 3), rng.choice(["allow", "block"])) for _ in range(120)]
    rules += [
        ("SITE.test", None, "allow"),
        ("site.test", "", "block"),
        (None, "", "block"),
    ]
    urls = [generate_url(4, 5) for _ in range(400)] + [("www.site.test", "/")] * 200
    urls += [
        ("", ""),
        ("website.test", "/"),
        ("a." * 20_000 + "site.test", "/x" * 20_000),
    ]
    expected = in_order(reference_rule_match(*url, rules) for url in urls)
    assert {verdict for *_, verdict in expected} == {"allow", "block", None}
    assert run_rule_matching(spark, urls, rules) == expected


def test_handles_empty_url_or_rule_table(spark):
    assert run_rule_matching(spark, [("a.test", "/")], []) == [
        ("a.test", "/", None, None, None)
    ]
    assert run_rule_matching(spark, [], [("test", "/", "block")]) == []


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(ValueError, match="a verdict is"):
        run_rule_matching(spark, [], [("test", "/", "block"), ("test", "/", verdict)])


def test_parse_rules_handles_comments_schemes_and_blank_lines(spark):
    lines = [
        "# sites",
        "",
        " a.test  # why",
        "https://b.test/ads/#top",
        "/no-host",
        None,
    ]
    rules_df = parse_rules(frame(spark, zip(lines), "line string"), "block")
    assert rows(rules_df) == [("a.test", "", "block"), ("b.test", "/ads/", "block")]


def test_job_reads_rules_from_files(spark, tmp_path):
    urls = [
        "http://www.site7.test/",
        "http://site7.test/help/1",
        "http://other.test/site7.test",
    ]
    pages_path = (
        f"{write_corpus(tmp_path / 'data', urls=enumerate(urls))}/pages.parquet"
    )
    (tmp_path / "allow").write_text("test\r\nsite7.test/help/\r\n")
    (tmp_path / "block").write_text("\n".join(f"site{i}.test" for i in range(200_000)))
    paths = [str(tmp_path / name) for name in ("allow", "block", "out")]
    assert (
        main(["drop-listed-urls", pages_path, *paths], build_parser(jobs, queries)) == 0
    )
    assert rows(spark.read.parquet(paths[-1]).select("page_id")) == [(1,), (2,)]
