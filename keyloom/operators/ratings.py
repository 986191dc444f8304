"""Operators for long-format ratings derived from a ``(seq, title, user_id, rating)`` changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.changelog import latest_by_key
from keyloom.operators.skew import lookup_join

RATING_KEYS = ["title", "user_id"]


def current_ratings(changelog: DataFrame) -> DataFrame:
    """Return the latest ``(title, user_id, rating, seq)`` per title and user, unless deleted."""
    return latest_by_key(changelog, RATING_KEYS, "rating")


def train_test_split(
    ratings: DataFrame, test_every_n: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into training and test sets by ``seq`` modulo ``test_every_n``."""
    is_held_out = F.col("seq") % test_every_n == 0
    return ratings.filter(~is_held_out), ratings.filter(is_held_out)


def title_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return each title's rating count, mean, lower median, maximum and user count at the maximum.

    All statistics are computed from the title's histogram, which has one row per rating value.
    """
    title_window = Window.partitionBy("title")
    user_count = F.col("users")
    cumulative_count = F.sum(user_count).over(title_window.orderBy("rating"))
    reaches_median = 2 * cumulative_count >= F.sum(user_count).over(title_window)
    return (
        ratings.groupBy("title", "rating")
        .agg(F.count("*").alias("users"))
        .withColumn("reaches_middle", reaches_median)
        .groupBy("title")
        .agg(
            F.sum(user_count).alias("ratings"),
            (F.sum(user_count * F.col("rating")) / F.sum(user_count)).alias(
                "mean_rating"
            ),
            F.min(F.when(F.col("reaches_middle"), F.col("rating"))).alias(
                "median_rating"
            ),
            F.max("rating").alias("max_rating"),
            F.max_by(user_count, "rating").alias("top_raters"),
        )
    )


def highest_ratings(ratings: DataFrame, per: str) -> DataFrame:
    """Return the highest ratings grouped by the ``per`` column (title or user), including ties."""
    max_ratings = ratings.groupBy(per).agg(F.max("rating").alias("rating"))
    return lookup_join(ratings, max_ratings, [per, "rating"], "left_semi").select(
        *ratings.columns
    )
