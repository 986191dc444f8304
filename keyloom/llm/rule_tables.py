"""Match URLs against a rule table, such as a published blocklist with millions of sites.

A URL is only compared with rules that could match it. Its host and each parent domain are looked
up to get the lengths of that domain's path rules, and then its path prefix of each length is looked
up. Both lookups are equi-joins, so the rule table can be of any size. No Python runs on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_LINE_PATTERN = r"^\s*(?:\w+://)?([^/#\s]*)([^#\s]*)"


def parse_rules(lines: DataFrame, verdict: str) -> DataFrame:
    """Parse each ``line`` (``example.com``, ``example.com/ads/``) into ``(host, path, verdict)``.

    URL schemes, surrounding whitespace and ``#`` comments are ignored. Lines without a host are
    dropped.
    """
    host, path = (
        F.regexp_extract("line", _RULE_LINE_PATTERN, group) for group in (1, 2)
    )
    rules = lines.select(host, path, F.lit(verdict)).toDF("host", "path", "verdict")
    return rules.filter(F.col("host") != "")


def with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, or null if none matches.

    Rule hosts are ASCII-lowercased. A null rule path matches every path; a null host matches none.
    Ties on length, including duplicate rules, go to a blocking rule and then to the longer host.
    """
    rules, max_domain_length = _build_rule_index(rules)
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    distinct_urls = urls.select("host", "path").distinct()
    url_domains = materialize(
        distinct_urls.select("*", _explode_domains(max_domain_length)), "domains"
    )
    candidate_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = (
        lookup_join(url_domains, prefix_lengths, ["domain"])
        .withColumn("length", F.explode(candidate_lengths))
        .select("host", "path", "domain", F.left("path", "length").alias("prefix"))
    )
    rule = F.struct(
        F.col("domain").alias("host"), F.col("prefix").alias("path"), "verdict"
    )
    precedence = F.struct(
        F.length("domain") + F.length("prefix"),
        F.col("verdict") == BLOCK,
        F.length("domain"),
    )
    best_matches = (
        lookup_join(materialize(prefixes, "prefixes"), rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max_by(rule, precedence).alias("rule"))
    )
    return lookup_join(
        urls, materialize(best_matches, "longest-rules"), ["host", "path"], "left"
    )


def _build_rule_index(rules: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one ``verdict`` per ``(domain, prefix)``; also return the max domain length."""
    domain = corpus.lower_ascii(F.col("host"))
    prefix = corpus.text_or_empty("path")
    is_valid = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    strictest_verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(
        ALLOW
    )
    merged = rules.groupBy(domain.alias("domain"), prefix.alias("prefix"))
    merged = merged.agg(
        F.when(F.bool_and(is_valid), strictest_verdict).alias("verdict")
    )
    merged = materialize(merged, "rules")
    summary = merged.agg(F.count_if(F.isnull("verdict")), F.max(F.length("domain")))
    invalid_count, max_domain_length = summary.first()
    if invalid_count:
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    return merged, max_domain_length or 0


def _explode_domains(max_length: int) -> Column:
    """Explode ``host`` into itself and its parent domains, skipping any over ``max_length``."""
    suffix = F.right(F.concat(F.lit("."), "host"), F.lit(max_length + 1))
    return F.explode(F.regexp_extract_all(suffix, F.lit(r"(?s)\.(?=(.*))"))).alias(
        "domain"
    )
