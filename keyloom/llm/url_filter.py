"""URL-based page filtering.

URLs that match a host and path rule are allowed or blocked by that rule. They also serve as
training data for two character-level models, one for accepted and one for rejected URLs, whose
likelihood ratio classifies the remaining URLs. No Python runs on the executors.

    rules = [Rule("example.com", "/", "allow"), Rule("example.net", "/ads/", "block")]
    model = train_url_model(label_urls_by_rules(pages, rules))
    clean = drop_blocked(pages, rules, model)

A list of rules is evaluated per URL without a shuffle and suits up to a few hundred rules. For any
larger number, pass a ``(host, path, verdict)`` DataFrame, which ``rule_tables`` matches using joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.character_models import CharacterModels
from keyloom.llm.rule_tables import ALLOW, BLOCK, with_longest_rule
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_RATIO_DECIMALS = 2
# The prior on the intercept and slope, and its regularization strength.
_PRIOR, _PRIOR_WEIGHT = (0.0, 1.0), 1e-3


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    host: str
    path: str
    verdict: str


Rules = Sequence[Rule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """Character-level models with a logistic calibration from log ratio to probability."""

    characters: CharacterModels
    intercept: float
    slope: float

    def acceptance(self, log_ratio: Column) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * log_ratio)))


def label_urls_by_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return ``(url, accepted)`` for every page that matches a rule."""
    matched_df = _with_rules(pages.select("url"), rules).filter(
        F.col("rule").isNotNull()
    )
    return matched_df.select(
        "row.url", (F.col("rule.verdict") == ALLOW).alias("accepted")
    )


def train_url_model(
    examples: DataFrame, order: int = 4, min_context: int = 3
) -> UrlModel:
    """Train on all ``(url, accepted)`` rows. See ``CharacterModels`` for the parameters.

    A fifth of the URLs is held out to calibrate the likelihood ratio. Rows with nulls are ignored,
    URLs are deduplicated, and URLs with conflicting labels are treated as rejected. Unless the
    training data has both classes, every URL gets a probability of 0.5.
    """
    labelled_df = examples.select(F.col("url").alias("text"), "accepted").dropna()
    labelled_df = labelled_df.groupBy("text").agg(F.min("accepted").alias("accepted"))
    labelled_df = materialize(labelled_df, "urls")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    char_models = CharacterModels.fit(
        labelled_df.filter(~is_holdout), order, min_context
    )
    if labelled_df.filter(~is_holdout).select("accepted").distinct().count() < 2:
        return UrlModel(char_models, 0.0, 0.0)
    holdout_df = labelled_df.filter(is_holdout).withColumn(
        "key", _url_key(F.col("text"))
    )
    # The smallest probability bounds the per-character ratio, and therefore the histogram's size.
    histogram = (
        char_models.log_ratios(holdout_df)
        .join(holdout_df, "key")
        .groupBy(F.round("log_ratio", _RATIO_DECIMALS))
        .agg(F.count_if("accepted"), F.count_if(~F.col("accepted")))
    )
    return UrlModel(
        char_models, *_calibrate(np.array(sorted(histogram.collect())).reshape(-1, 3))
    )


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``acceptance`` to each row.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Without ``://`` both are empty, and a null URL is treated as empty. The longest matching rule
    sets the verdict. Ties go to the first rule in a list, or to a block rule in a DataFrame.
    A URL that matches no rule is allowed if its acceptance probability is at least ``threshold``.
    A URL that matches a rule is not scored, so ``log_ratio`` and ``acceptance`` are null. Existing
    columns with the same names are overwritten.
    """
    classified_df = _classify_pages(pages, rules, model, threshold)
    output_columns = ("host", "path", "rule", "verdict", "log_ratio", "acceptance")
    return corpus.unpack_row(
        classified_df, {name: F.col(name) for name in output_columns}
    )


def drop_blocked(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with only their original columns."""
    return corpus.unpack_row(
        _classify_pages(pages, rules, model, threshold).filter(
            F.col("verdict") == ALLOW
        )
    )


def _classify_pages(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float
) -> DataFrame:
    url = corpus.text_or_empty("row.url")
    pages_with_rules = _with_rules(pages, rules).withColumn("key", _url_key(url))
    unmatched_urls = (
        pages_with_rules.filter(F.col("rule").isNull())
        .select("key", url.alias("text"))
        .distinct()
    )
    log_ratios = materialize(
        model.characters.log_ratios(materialize(unmatched_urls, "urls")), "url-ratios"
    )
    acceptance_probability = model.acceptance(F.col("log_ratio"))
    model_verdict = F.when(acceptance_probability >= threshold, ALLOW).otherwise(BLOCK)
    return lookup_join(pages_with_rules, log_ratios, ["key"], "left").withColumns(
        {
            "acceptance": acceptance_probability,
            "verdict": F.coalesce("rule.verdict", model_verdict),
            "rule": F.concat("rule.host", "rule.path"),
        }
    )


def _with_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``row`` with its ``host``, ``path`` and longest matching ``rule``, if any."""
    host, path = (
        F.regexp_extract(corpus.text_or_empty("url"), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.select(corpus.pack_row(), corpus.lower_ascii(host), path)
    parsed_df = parsed_df.toDF("row", "host", "path")
    if isinstance(rules, DataFrame):
        return with_longest_rule(parsed_df, rules)
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    def matches_rule(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return in_domain & F.col("path").startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in longest_first))
    rules_array = rules_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return parsed_df.withColumn("rule", F.get(F.filter(rules_array, matches_rule), 0))


def _url_key(url: Column) -> Column:
    """Hash a URL to a join key, kept short because it is repeated for each character of the URL."""
    return F.substring(F.unhex(F.sha2(url, 256)), 1, 16)


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (log ratio, accepted count, rejected count) rows using Newton steps.

    Targets are smoothed away from 0 and 1, so the coefficients stay finite under perfect separation.
    """
    log_ratios, accepted_counts, rejected_counts = histogram.T
    targets = accepted_counts * (
        1 - 1 / (accepted_counts.sum() + 2)
    ) + rejected_counts / (rejected_counts.sum() + 2)
    features = np.stack([np.ones_like(log_ratios), log_ratios], axis=1)
    bin_counts = accepted_counts + rejected_counts
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (
            bin_counts * probabilities - targets
        ) + _PRIOR_WEIGHT * (coefficients - _PRIOR)
        hessian = (
            features.T * bin_counts * probabilities * (1 - probabilities)
        ) @ features
        coefficients -= (
            np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(2), gradient) / 2
        )
    return tuple(coefficients.round(6).tolist())
