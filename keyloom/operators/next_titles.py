"""Predict which titles each user is likely to rate next, using a noisy-OR model.

A title's base probability is the fraction of users who rated it. Each title a user has rated adds
an independent signal for its nearest neighbours, weighted by the fraction of its raters who also
rated the neighbour beyond what chance predicts. The score is the probability that at least one
signal applies. A title with no neighbour signal cannot outrank the most popular unrated titles, so
no user is scored against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ratings import RATING_KEYS
from keyloom.operators.skew import SaltedJoin, lookup_join
from keyloom.operators.sparse_similarity import nearest_items
from keyloom.operators.windows import (
    Frame,
    SlicedWindow,
    top_n_per_group,
    highest,
    row_count,
)
from keyloom.sources.scratch import materialize

# Pseudo-count of raters who did not rate the other title, since small samples are unreliable.
_SHRINKAGE = 5


def predict_next_titles(
    ratings: DataFrame, count: int = 10, num_neighbours: int = 10
) -> DataFrame:
    """Return up to ``count`` unrated titles per user as ``(user_id, place, title, score)``."""
    rated = ratings.select(*RATING_KEYS)
    popularity = _rank_titles_by_popularity(rated)
    title_join = SaltedJoin.fit(rated, ["title"])
    related = title_join.join(
        rated, _find_co_rated_titles(rated, popularity, num_neighbours)
    ).select(F.col("other").alias("title"), "user_id", "base", "strength")
    rated_ranks = title_join.join(rated, popularity).select("user_id", "position")
    popular = _popular_unrated(rated_ranks, popularity, count).withColumn(
        "strength", F.lit(0.0)
    )
    no_signal_prob = (1 - F.max("base")) * F.product(1 - F.col("strength"))
    # Union the ratings with the signals so one shuffle both scores titles and excludes rated ones.
    signals = related.unionByName(popular).unionByName(
        rated.dropna(), allowMissingColumns=True
    )
    num_ratings = rated.count()
    scores = (
        SaltedJoin.fit(rated, ["user_id"], num_ratings)
        .grouped(signals, ["title"], num_ratings * (num_neighbours + 1))
        .agg(
            (1 - no_signal_prob).alias("score"),
            F.bool_or(F.isnull("base")).alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
    )
    predictions = top_n_per_group(
        scores, ["user_id"], [F.desc("score"), "title"], count
    )
    return predictions.select("user_id", "place", "title", "score")


def _rank_titles_by_popularity(rated: DataFrame) -> DataFrame:
    """Return ``(title, raters, base, position)``, ranking titles by descending rater count."""
    num_users = rated.select("user_id").distinct().count()
    num_raters = F.col("raters")
    counts = materialize(
        rated.groupBy("title").agg(F.count("*").alias("raters")), "raters"
    )
    counts = counts.withColumns(
        {"base": num_raters / (num_users + 1), "obscurity": -num_raters}
    )
    window = SlicedWindow.fit(counts, [], ["obscurity", "title"])
    return materialize(
        window.scan(counts, {"position": row_count()}).drop("obscurity"), "chart"
    )


def _find_co_rated_titles(
    rated: DataFrame, popularity: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return ``(title, other, base, strength)`` for each title's most co-rated titles."""
    neighbours = nearest_items(rated.withColumnRenamed("title", "item"), num_neighbours)
    neighbours = materialize(neighbours.withColumnRenamed("item", "title"), "nearest")
    expected_overlap = F.col("raters") * F.col("base")
    # Subtract one standard deviation of the shared rater count to discount sampling noise.
    excess_overlap = F.col("similarity") - F.sqrt("similarity") - expected_overlap
    strength = excess_overlap / (F.col("raters") - expected_overlap + _SHRINKAGE)
    return (
        lookup_join(
            neighbours,
            popularity.select(F.col("title").alias("other"), "base"),
            ["other"],
        )
        .join(popularity.select("title", "raters"), "title")
        .filter(excess_overlap > 0)
        .select("title", "other", "base", strength.alias("strength"))
    )


def _popular_unrated(
    rated_ranks: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Find each user's ``count`` most popular unrated titles from the gaps in ``rated_ranks``."""
    rated_ranks = materialize(rated_ranks, "taken")
    sentinels = rated_ranks.select(
        "user_id", F.lit(popularity.count() + 1).alias("position")
    ).distinct()
    aggs = {"number": row_count(), "previous": highest("position", Frame.BEFORE)}
    gap_start = F.coalesce("previous", F.lit(0)) + 1
    gap_end = F.least(F.col("position"), F.col("number") + count) - 1
    unrated_ranks = (
        SlicedWindow.fit(rated_ranks, ["user_id"], ["position"])
        .scan(rated_ranks.union(sentinels), aggs)
        .filter(gap_start <= gap_end)
        .select("user_id", F.explode(F.sequence(gap_start, gap_end)).alias("position"))
        .transform(materialize, "free")
    )
    return lookup_join(unrated_ranks, popularity, ["position"]).select(
        *RATING_KEYS, "base"
    )
