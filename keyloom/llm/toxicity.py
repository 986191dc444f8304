"""Toxicity scoring based on a learned lexicon, with fuzzy matching for misspellings.

A hit is a word that matches a lexicon term exactly or within a small edit distance. Its weight
depends on the surrounding words and quotation marks: higher when it addresses someone, lower in
quotations or reported speech. A logistic model maps the total hit weight to a score. Scoring takes
a single pass with no shuffle.

    model = train_toxicity(docs, labels)
    clean = drop_toxic(docs, model)
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.batches import text_udf
from keyloom.llm.lexicon import LexiconMatcher
from keyloom.sources.scratch import materialize

WORD_PATTERN = r"[^\W_]+"
# Text between quotation marks on one line, and lines quoted in a reply.
QUOTATION_PATTERN = r'(?m)"[^"\n]*"|[“„][^“”„\n]*[”“]|«[^«»\n]*»|^>.*'
# Second-person and reported-speech markers in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quote quoted word term slur "
    "sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra".split()
)
CONTEXT_WORDS = 4
ADDRESSED_FACTOR = 2.0
QUOTED_FACTOR = 0.25
REPORTED_FACTOR = 0.4
EDIT_FACTOR = 0.8

# Prior coefficients for the intercept, the evidence and the evidence-length interaction.
_PRIOR = (-3.0, 5.0, 0.0)
_TYPICAL_WORDS = 250
_MIN_PRECISION = 0.4
_PRECISION_SMOOTHING = 3
_MIN_CREDIT = 0.2
_CREDIT_PASSES = 2
_REMEMBERED_WORDS = 500_000
_HIT_SCHEMA = (
    "struct<start: bigint, end: bigint, term: string, edits: int, weight: double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase ``terms`` with weights up to 1, plus logistic regression coefficients.

    ``harmless`` words are excluded from fuzzy matching. ``edit_factors`` holds per-term overrides
    of ``EDIT_FACTOR``, the multiplier applied to a term's weight for each edit.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    edit_factors: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = _PRIOR

    def findings(self, text: Column) -> Column:
        """Return a struct column with the text's word count (``n_words``) and lexicon ``hits``."""
        return_type = f"struct<n_words: bigint, hits: array<{_HIT_SCHEMA}>>"
        return text_udf(lambda: _HitFinder(self), return_type)(text)

    def score(self, findings: Column) -> Column:
        logit = sum(
            weight * feature
            for weight, feature in zip(self.coefficients, _build_features(findings))
        )
        return 1 / (1 + F.exp(-logit))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses the ``max_examples`` labelled ids with the smallest hashes. The model stores
    every term and benign near match, so its size is bounded by the vocabulary of those examples.
    Null ids and labels are ignored, ids with conflicting labels are treated as toxic, and texts
    are deduplicated. Without toxic examples, the lexicon is empty and no text is flagged as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    distinct_words_udf = text_udf(lambda: _distinct_words, "array<string>")
    example_words = examples.select(
        "example",
        "toxic",
        F.explode_outer(distinct_words_udf(F.col("text"))).alias("word"),
    ).dropna()
    word_counts = materialize(
        example_words.groupBy("word").agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        ),
        "word-counts",
    )
    terms = _learn_lexicon(example_words.filter("toxic"), word_counts)
    model = ToxicityModel(terms, *_find_benign_near_matches(word_counts, terms))
    findings_df = examples.select(
        "toxic", model.findings(F.col("text")).alias("findings")
    )
    training_table = findings_df.select(
        F.col("toxic").cast("double"), *_build_features(F.col("findings"))
    ).toArrow()
    targets, *features = (column.to_numpy() for column in training_table.columns)
    return dataclasses.replace(
        model, coefficients=_fit_logistic(np.stack(features, 1), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, hits)`` per row. Each hit has code-point offsets, a term and a weight.

    Scores range from 0 to 1 and depend only on the text. Null or empty text gets the same score
    as any text without hits.
    """
    findings_df = docs.select(
        corpus.doc_id(), model.findings(corpus.text_or_empty()).alias("findings")
    )
    return findings_df.select(
        "doc_id", model.score(F.col("findings")).alias("score"), "findings.hits"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return docs.filter(model.score(model.findings(corpus.text_or_empty())) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select(corpus.doc_id(), (F.col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = corpus.select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(
        deduplicated_df.withColumn("example", F.xxhash64("text")), "examples"
    )


def _learn_lexicon(
    toxic_example_words: DataFrame, word_counts: DataFrame
) -> dict[str, float]:
    """Weight the words that occur mostly in toxic examples by how many examples they explain.

    Each example splits one unit of credit among its candidate terms, in proportion to their current
    credit. This downweights rare words that merely co-occur with a frequent toxic term.
    """
    precision = F.col("in_toxic") / (
        F.col("in_toxic") + F.col("in_clean") + _PRECISION_SMOOTHING
    )
    word_stats = word_counts.select(
        "word", precision.alias("precision"), F.col("in_toxic").alias("credit")
    )
    candidates = word_stats.filter(F.col("precision") >= _MIN_PRECISION)
    for _ in range(_CREDIT_PASSES):
        credit_share = F.col("credit") / F.sum("credit").over(
            Window.partitionBy("example")
        )
        shares_df = toxic_example_words.join(candidates, "word").withColumn(
            "share", credit_share
        )
        candidates = shares_df.groupBy("word", "precision").agg(
            F.sum("share").alias("credit")
        )
    weight = F.round(F.col("precision") * F.col("credit") / (F.col("credit") + 1), 6)
    terms = candidates.filter(F.round("credit", 6) >= _MIN_CREDIT).select(
        "word", weight.alias("weight")
    )
    return dict(terms.orderBy(F.desc("weight"), "word").collect())


def _find_benign_near_matches(
    word_counts: DataFrame, terms: Mapping[str, float]
) -> tuple[frozenset[str], dict[str, float]]:
    """Return the words in non-toxic examples that fuzzy-match a term, and per-term edit factors.

    The more benign near matches a term has, the more likely an unseen near match is also benign,
    so the lower its edit factor.
    """

    def make_batch_matcher():
        matcher = LexiconMatcher(terms)
        return lambda words: map(matcher.nearest, words.to_pylist())

    nearest_match = text_udf(make_batch_matcher, "struct<edits: int, term: string>")(
        F.col("word")
    )
    matched_df = word_counts.filter(F.col("in_clean") > 0).select(
        "*", F.inline(F.array(nearest_match))
    )
    term_by_word = dict(
        matched_df.filter(F.col("edits") > 0).select("word", "term").collect()
    )
    edit_factors = {
        term: EDIT_FACTOR / (1 + count)
        for term, count in Counter(term_by_word.values()).items()
    }
    return frozenset(term_by_word), edit_factors


def _build_features(findings: Column) -> list[Column]:
    evidence = F.log1p(
        F.aggregate(findings.hits, F.lit(0.0), lambda acc, hit: acc + hit.weight)
    )
    log_length_ratio = F.log((findings.n_words + 1) / _TYPICAL_WORDS)
    return [F.lit(1.0), evidence, evidence * log_length_ratio]


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, float, float]:
    """Fit logistic regression with a unit-variance Gaussian prior using damped Newton steps."""
    prior = np.array(_PRIOR)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (probabilities - targets) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _tokenize(text: str) -> list[str]:
    return " ".join(re.findall(WORD_PATTERN, text)).lower().split()


def _distinct_words(texts: pa.Array) -> list[list[str]]:
    return [list(set(_tokenize(text))) for text in texts.to_pylist()]


class _HitFinder:
    """Yield the word count and hits of each text, looking up each distinct word only once."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._matcher = LexiconMatcher(model.terms)
        self._innocent = set(model.harmless)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, list]]:
        if len(self._innocent) > _REMEMBERED_WORDS:
            self._innocent = set(self._model.harmless)
        for text in texts.to_pylist():
            words = _tokenize(text)
            candidates = set(words).difference(self._innocent)
            matches = {
                word: match
                for word in candidates
                if (match := self._matcher.nearest(word))
            }
            self._innocent.update(candidates.difference(matches))
            yield len(words), list(self._hits(text, words, matches)) if matches else []

    def _hits(self, text: str, words: list[str], matches: dict) -> Iterator[tuple]:
        quote_mask = bytearray(len(text))
        for quotation in re.finditer(QUOTATION_PATTERN, text):
            quote_mask[quotation.start() : quotation.end()] = b"\1" * len(quotation[0])
        for position, (word, token_match) in enumerate(
            zip(words, re.finditer(WORD_PATTERN, text))
        ):
            if word not in matches:
                continue
            edit_distance, term = matches[word]
            words_before = words[max(0, position - CONTEXT_WORDS) : position]
            words_after = words[position + 1 : position + 1 + CONTEXT_WORDS]
            weight = self._model.terms[term] * _context_factor(
                words_before, words_after, quote_mask[token_match.start()]
            )
            weight *= self._model.edit_factors.get(term, EDIT_FACTOR) ** edit_distance
            yield *token_match.span(), term, edit_distance, weight


def _context_factor(
    words_before: list[str], words_after: list[str], is_quoted: bool
) -> float:
    """Return a hit's context multiplier: higher for direct abuse, lower for a mere mention."""
    factor = QUOTED_FACTOR if is_quoted else 1.0
    if not REPORTED_SPEECH_WORDS.isdisjoint(words_before):
        return factor * REPORTED_FACTOR
    is_direct_address = not is_quoted and not SECOND_PERSON_WORDS.isdisjoint(
        words_before + words_after
    )
    return ADDRESSED_FACTOR if is_direct_address else factor
