"""Title and user similarity, and recommendations based on nearest neighbours.

``ratings`` is a materialized table of current ratings. The similarity of two titles is the number
of users who gave both the same rating.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.matrix import rated_cells, unpivot_ratings
from keyloom.operators.overlap import HALF, overlap_clusters, approx_overlaps
from keyloom.operators.ratings import RATING_KEYS, highest_ratings
from keyloom.operators.skew import lookup_join
from keyloom.operators.sparse_similarity import nearest_items, count_shared_features
from keyloom.operators.windows import top_n_per_group
from keyloom.sources.scratch import materialize


def title_features(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("title").alias("item"), "user_id", "rating")


def sparse_pair_similarity(ratings: DataFrame) -> DataFrame:
    """Return the title pairs with a similarity of at least 1."""
    return count_shared_features(title_features(ratings)).toDF(
        "title_a", "title_b", "similarity"
    )


def top_similar_titles(ratings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most similar titles for each title, breaking ties by title."""
    neighbours = nearest_items(title_features(ratings), count)
    return neighbours.toDF("title", "place", "other_title", "similarity")


def top_similar_users(numbered_lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's ``count`` most similar users by number of identical ratings.

    ``numbered_lines`` is a wide matrix with a ``line_id``.
    """
    user_features = rated_cells(unpivot_ratings(numbered_lines)).select(
        F.col("user_id").alias("item"),
        F.concat_ws(",", "line_id", "rating").alias("mark"),
    )
    neighbours = nearest_items(materialize(user_features, "marks"), count)
    return neighbours.toDF("user_id", "place", "other_user", "similarity")


def find_overlapping_titles(
    ratings: DataFrame, threshold: Fraction = HALF
) -> DataFrame:
    """Find title pairs whose ``(user, rating)`` sets meet the Jaccard similarity threshold.

    The search is approximate and may miss a small fraction of pairs.
    """
    pairs = approx_overlaps(title_features(ratings), threshold)
    return pairs.toDF("title_a", "title_b", "jaccard")


def similar_title_clusters(ratings: DataFrame, threshold: Fraction = HALF) -> DataFrame:
    """Cluster titles into the connected components of pairs that meet the Jaccard threshold.

    Each cluster is labelled with its first title in sort order.
    """
    clusters = overlap_clusters(title_features(ratings), threshold)
    return clusters.toDF("title", "cluster_title", "cluster_size")


def recommend_titles(
    ratings: DataFrame, count: int = 5, num_neighbours: int = 10
) -> DataFrame:
    """Recommend unrated neighbours of each user's top-rated titles, scored by total similarity."""
    top_rated = highest_ratings(ratings, per="user_id").select(*RATING_KEYS)
    scores = (
        lookup_join(
            top_rated,
            top_similar_titles(ratings, num_neighbours),
            ["title"],
            like=ratings,
        )
        .groupBy(F.col("other_title").alias("title"), "user_id")
        .agg(F.sum("similarity").alias("score"))
        .join(ratings, RATING_KEYS, "left_anti")
    )
    recommendations = top_n_per_group(
        scores, ["user_id"], [F.desc("score"), "title"], count
    )
    return recommendations.select("user_id", "place", "title", "score")
