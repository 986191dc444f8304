"""Queries over the rating changelog in ``rating_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs.ratings import compact_ratings
from keyloom.operators import biases, neighbours, next_titles, ratings, tastes
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load, table_path
from keyloom.streaming.ratings import PairSimilarityStream, TopRatersStream
from keyloom.streaming.replay import TableReplayer


def title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and maximum of each title's current ratings."""
    return ratings.title_rating_stats(_load_current_ratings(spark, data_dir))


def sparse_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with matching ratings for each title pair, omitting pairs with none."""
    return neighbours.sparse_pair_similarity(_load_current_ratings(spark, data_dir))


def top_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles."""
    return neighbours.top_similar_titles(_load_current_ratings(spark, data_dir))


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated titles per user from the neighbours of their top-rated titles."""
    return neighbours.recommend_titles(_load_current_ratings(spark, data_dir))


def similar_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of titles linked by a Jaccard similarity of at least 0.5."""
    return neighbours.similar_title_clusters(_load_current_ratings(spark, data_dir))


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all title pairs with Jaccard similarity >= 0.5 without scoring every pair."""
    return neighbours.find_overlapping_titles(_load_current_ratings(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating adjusted for user bias."""
    return biases.bias_adjusted_ratings(_load_current_ratings(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a held-out seventh of the ratings using matrix factorization trained on the rest."""
    train_df, test_df = ratings.train_test_split(_load_current_ratings(spark, data_dir))
    return tastes.fit_matrix_factorization(train_df).predict(test_df.drop("seq"))


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten titles each user is most likely to rate next, using only the training set."""
    train_df, _ = ratings.train_test_split(_load_current_ratings(spark, data_dir))
    return next_titles.predict_next_titles(train_df)


def stream_top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each title's top raters as ratings are inserted, updated and deleted."""
    with TableReplayer([load(spark, data_dir, "rating_log")], "seq") as replayer:
        return replayer.feed(TopRatersStream.in_scratch(spark))


def stream_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pairwise title similarities as ratings are inserted, updated and deleted."""
    with TableReplayer([load(spark, data_dir, "rating_log")], "seq") as replayer:
        return replayer.feed(PairSimilarityStream.in_scratch(spark))


def _load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    output_path = ScratchDirectory(spark, "ratings").path("current")
    return compact_ratings(spark, table_path(data_dir, "rating_log"), output_path)
