"""Score strings by their log-likelihood ratio under two character-level language models.

Both are variable-order Markov models: a character is predicted from the longest context that occurs
often enough in the training data. Witten-Bell smoothing interpolates with the next shorter context,
which gets more weight when more distinct characters have followed the longer one.

The counts cover all examples and are stored in tables, and each distinct character window is scored
only once. Only built-in functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import repartition_small_scan

# Start and end markers added to every string, and the number of possible next code points.
START, END = "\x02", "\x03"
ALPHABET_SIZE = 0x110000

_CLASS_LABELS = ("accepted", "rejected")
# Log ratios are summed as fixed-point integers so that results do not depend on summation order.
_UNITS_PER_NAT = 10**9


@dataclass(frozen=True)
class CharacterModels:
    """Separate models of accepted and rejected strings, with contexts up to ``order`` characters.

    ``followers`` counts each ``character`` after each ``context``. ``contexts`` holds the total of
    those counts and the number of distinct characters. A model ignores any context that it has seen
    fewer than ``min_context`` times.
    """

    followers: DataFrame
    contexts: DataFrame
    order: int
    min_context: int

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, min_context: int = 3
    ) -> CharacterModels:
        """Fit both models on materialized ``(text, accepted)`` rows. Neither column may be null."""
        if order < 0 or min_context < 1:
            raise ValueError(
                "order cannot be negative, and min_context must be positive"
            )
        window_counts = (
            repartition_small_scan(examples)
            .select(
                _explode_windows(order),
                "accepted",
                (~F.col("accepted")).alias("rejected"),
            )
            .groupBy("window")
            .agg(*(F.count_if(label).alias(label) for label in _CLASS_LABELS))
        )
        ngram_counts = _expand_contexts(window_counts, order).groupBy(
            "context", "character"
        )
        ngram_counts = ngram_counts.agg(
            *(F.sum(label).alias(label) for label in _CLASS_LABELS)
        )
        ngram_counts = materialize(ngram_counts, "followers")
        context_counts = ngram_counts.groupBy("context").agg(
            *(F.sum(label).alias(f"{label}_total") for label in _CLASS_LABELS),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
                for label in _CLASS_LABELS
            ),
        )
        return cls(
            ngram_counts, materialize(context_counts, "contexts"), order, min_context
        )

    def log_ratios(self, strings: DataFrame) -> DataFrame:
        """Return ``(key, log_ratio)`` for materialized ``(key, text)`` rows with unique keys.

        The ratio is in nats per character, including the end marker. It is positive when the text
        is more likely under the model of accepted strings.
        """
        ngrams = repartition_small_scan(strings).select(
            "key", _explode_windows(self.order)
        )
        ratios = materialize(
            self._window_ratios(ngrams.select("window").distinct()), "window-ratios"
        )
        mean = F.sum("units") / F.count("*") / _UNITS_PER_NAT
        return (
            lookup_join(ngrams, ratios, ["window"])
            .groupBy("key")
            .agg(mean.alias("log_ratio"))
        )

    def _window_ratios(self, windows: DataFrame) -> DataFrame:
        ngrams = materialize(_expand_contexts(windows, self.order), "windows")
        joined = lookup_join(ngrams, self.contexts, ["context"], "left")
        joined = lookup_join(
            joined, self.followers, ["context", "character"], "left", like=ngrams
        )
        accepted_logp, rejected_logp = (
            F.log(self._probability(label)) for label in _CLASS_LABELS
        )
        scaled_ratio = F.round((accepted_logp - rejected_logp) * _UNITS_PER_NAT).cast(
            "bigint"
        )
        return joined.groupBy("window").agg(scaled_ratio.alias("units"))

    def _probability(self, label: str) -> Column:
        """Aggregate a window's contexts into the smoothed probability of its last character."""
        total = F.col(f"{label}_total")
        n_distinct = F.col(f"{label}_kinds")

        def interpolate(backoff_prob: Column, length: int) -> Column:
            is_eligible = (F.length("context") == length) & (total >= self.min_context)
            prob = F.max(F.when(is_eligible, F.col(label) / (total + n_distinct)))
            weight = F.max(F.when(is_eligible, n_distinct / (total + n_distinct)))
            return (
                F.coalesce(prob, F.lit(0.0))
                + F.coalesce(weight, F.lit(1.0)) * backoff_prob
            )

        return functools.reduce(
            interpolate, range(self.order + 1), F.lit(1 / ALPHABET_SIZE)
        )


def _explode_windows(order: int) -> Column:
    """Explode ``text`` and its end marker into each character plus the ``order`` preceding ones."""
    padded = F.concat(F.lit(START * order), "text", F.lit(END))
    windows = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return F.explode_outer(windows).alias("window")


def _expand_contexts(windows: DataFrame, order: int) -> DataFrame:
    """Pair each window's last ``character`` with its ``context`` of every length."""
    contexts = [
        F.substring("window", order + 1 - length, length) for length in range(order + 1)
    ]
    last_char = F.right("window", F.lit(1)).alias("character")
    return windows.select("*", F.explode(F.array(contexts)).alias("context"), last_char)
