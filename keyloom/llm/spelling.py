"""Group the spelling variants of a word under its canonical spelling.

A word's ``form`` is the most frequent word at edit distance 1, provided it is sufficiently more
frequent than the word itself. Following forms transitively leads to the group's ``root``.

    groups = group_spellings(extract_letter_runs(docs))
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.variable_grams import GramDictionary, find_single_edit_pairs
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import repartition_small_scan

# ASCII letters, and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_LETTERS = 5


def extract_letter_runs(
    docs: DataFrame, letters: str = LETTER_PATTERN, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_letters`` letters.

    ``letters`` is a regex character class. A-Z is lower-cased. Null or empty texts produce no rows,
    and input rows are not deduplicated.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_letters},}}"), 0)
    # A plain explode would evaluate the regex twice per text, just to filter out non-matching ones.
    words = docs.select(corpus.doc_id(), F.explode_outer(matches).alias("word")).dropna(
        subset="word"
    )
    return words.withColumn("word", corpus.lower_ascii(F.col("word")))


def group_spellings(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = 3,
    dominance: int = 2,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` given one row per ``word`` occurrence.

    Words that are null, are shorter than ``min_letters`` code points or occur fewer than
    ``min_count`` times are excluded. ``n`` is the word's frequency and ``n_near`` is the number of
    words at edit distance 1. The most frequent of those, with ties broken by code-point order, is
    the ``form`` if its frequency ``form_n`` is at least ``dominance`` times ``n``. Otherwise both
    are null and the word is its own ``root``.
    """
    if dominance <= 1:
        raise ValueError("a form must be commoner than its variants")
    vocabulary = materialize(
        occurrences.filter(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count),
        "vocabulary",
    )
    pairs = find_single_edit_pairs(
        vocabulary, GramDictionary.build(repartition_small_scan(vocabulary))
    )
    directed_pairs = [
        F.struct(F.col(src).word.alias("word"), F.col(dst).alias("near"))
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    top_neighbour = F.min_by("near", F.struct(-F.col("near.n"), "near.word"))
    neighbours = pairs.select(F.inline(F.array(directed_pairs))).groupBy("word")
    neighbours = neighbours.agg(
        F.count("*").alias("n_near"), top_neighbour.alias("best")
    )
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    word_forms = vocabulary.join(neighbours, "word", "left").select(
        "word",
        form.word.alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        form.n.alias("form_n"),
    )
    word_forms = materialize(word_forms, "forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form.

    Uses pointer jumping, so each iteration doubles the number of edges followed.
    """
    edges = word_forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hops = lookup_join(edges, edges.toDF("root", "next"), ["root"], "left")
        next_hops = materialize(next_hops, "roots")
        if next_hops.filter(F.col("next").isNotNull()).isEmpty():
            return edges
        edges = next_hops.select("word", F.coalesce("next", "root").alias("root"))
