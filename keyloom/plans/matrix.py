"""Queries over the rating matrix in ``rating_lines``, and token counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.jobs import outputs
from keyloom.jobs import ratings as jobs
from keyloom.operators import audiences, matrix, neighbours, tokens
from keyloom.sources.exports import export_lines
from keyloom.sources.matrix import parse_matrix
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load, repartition_small_scan, table_path
from keyloom.streaming.ratings import RatingsPerUserStream
from keyloom.streaming.replay import TableReplayer


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each comma-separated token in the matrix files."""
    return _run_on_files(jobs.token_counts, spark, data_dir)


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the matrix lines into one row per comma-separated token."""
    return tokens.explode_tokens(
        repartition_small_scan(load(spark, data_dir, "rating_lines").select("line"))
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated token in ``documents``."""
    documents = repartition_small_scan(
        load(spark, data_dir, "documents").select("text")
    )
    return tokens.token_counts(tokens.split_lines(documents), sep=" ")


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who gave each title its highest rating across all of its lines."""
    return _with_joined_users(_run_on_files(jobs.top_raters, spark, data_dir))


def top_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and top rater, for titles with too many lines to use an array."""
    return matrix.top_rater_counts(_load_wide_matrix(spark, data_dir))


def row_top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users tied for the highest rating on each line."""
    return _with_joined_users(_run_on_files(jobs.row_top_raters, spark, data_dir))


def total_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells in the matrix."""
    return _run_on_files(jobs.total_ratings, spark, data_dir)


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells per user, including users with none."""
    return _run_on_files(jobs.ratings_per_user, spark, data_dir)


def ratings_per_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells per user, excluding users with none."""
    return _run_on_files(jobs.ratings_per_active_user, spark, data_dir)


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching cells for every pair of titles, summed over their lines."""
    return _run_on_files(jobs.pair_similarity, spark, data_dir)


def row_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching cells for every pair of lines with different titles."""
    return _run_on_files(jobs.row_similarity, spark, data_dir)


def diff_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output lines that differ between the per-line and merged top-rater jobs."""
    scratch = ScratchDirectory(spark, "diff")
    source_path = export_lines(load(spark, data_dir, "rating_lines"), scratch)
    per_line_path = scratch.path("per_line")
    merged_path = scratch.path("merged")
    run_concurrently(
        spark,
        lambda: jobs.row_top_raters(spark, source_path, per_line_path),
        lambda: jobs.top_raters(spark, source_path, merged_path),
    )
    return outputs.diff_outputs(
        spark, per_line_path, merged_path, left_name="per_line", right_name="merged"
    )


def read_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matrix files into a table and report data quality issues per line."""
    scratch = ScratchDirectory(spark, "matrix")
    source_path = export_lines(load(spark, data_dir, "rating_lines"), scratch)
    matrix_df = jobs.load_matrix(
        spark, source_path, scratch.path("table"), quarantine=scratch.path("quarantine")
    )
    return matrix.profile_line_quality(matrix_df)


def unpivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrix to long format, with one row per cell."""
    output_path = ScratchDirectory(spark, "unpivot").path("ratings")
    return jobs.unpivot_matrix(spark, table_path(data_dir, "rating_lines"), output_path)


def rated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrix to long format, keeping only cells with a rating."""
    return matrix.rated_cells(
        matrix.unpivot_ratings(_load_wide_matrix(spark, data_dir).drop("line_id"))
    )


def merge_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lines by title into a clean, rectangular matrix, keeping each cell's latest rating."""
    output_path = ScratchDirectory(spark, "merge").path("matrix")
    return jobs.merge_matrix(spark, table_path(data_dir, "rating_lines"), output_path)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating, peer mean and top-rater count."""
    return matrix.user_rating_profiles(_load_wide_matrix(spark, data_dir))


def top_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most similar users, ranked by number of matching ratings."""
    return neighbours.top_similar_users(_load_wide_matrix(spark, data_dir))


def cluster_title_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the matrix lines into eight segments by audience similarity."""
    return audiences.audience_segments(_load_wide_matrix(spark, data_dir))


def stream_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of non-empty cells per user as matrix files arrive."""
    with TableReplayer(
        [load(spark, data_dir, "rating_lines")], "line_id", as_text=True
    ) as replayer:
        return replayer.feed(RatingsPerUserStream.in_scratch(spark))


def _load_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_matrix(repartition_small_scan(load(spark, data_dir, "rating_lines")))


def _run_on_files(
    job: Callable[[SparkSession, str, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    scratch = ScratchDirectory(spark, "matrix")
    source_path = export_lines(load(spark, data_dir, "rating_lines"), scratch)
    return job(spark, source_path, scratch.path("output"))


def _with_joined_users(raters: DataFrame) -> DataFrame:
    return raters.withColumn(
        "users", F.array_join(F.col("users").cast("array<string>"), ",")
    )
