"""Jobs that process rating matrix files and the rating changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import dense_similarity, matrix, ratings, tokens
from keyloom.settings import PLAIN_PAIR_BYTES, setting
from keyloom.sources import schemas
from keyloom.sources.matrix import parse_and_validate_matrix, read_rating_matrix
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import read_table, repartition_small_scan, write_table
from keyloom.sources.text import (
    read_delimited,
    read_lines,
    write_delimited,
    write_single_file,
)


def token_counts(
    spark: SparkSession, source: str, output: str, *, sep: str = ","
) -> DataFrame:
    """Count the tokens in text files and write one line per token with its count."""
    return _write_delimited(
        tokens.token_counts(read_lines(spark, source), sep), output, sep
    )


def top_raters(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write 'title,user,user,...' with the users who gave each title its highest rating."""
    matrix_df = read_rating_matrix(spark, source, strict=strict)
    return _write_rater_lists(matrix.top_raters(matrix_df), output)


def row_top_raters(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write 'title,user,user,...' with the top raters of each individual matrix row."""
    matrix_df = read_rating_matrix(spark, source, strict=strict)
    return _write_rater_lists(matrix.row_top_raters(matrix_df), output)


def total_ratings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the number of non-empty cells to a single file."""
    total_df = matrix.total_ratings(read_rating_matrix(spark, source))
    write_single_file(total_df, output)
    return read_delimited(spark, output, total_df.schema)


def ratings_per_user(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write 'user,count' for every user, including those with no ratings."""
    return _write_delimited(
        matrix.ratings_per_user(read_rating_matrix(spark, source)), output
    )


def ratings_per_active_user(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write 'user,count' for users with at least one rating."""
    return _write_delimited(
        matrix.ratings_per_active_user(read_rating_matrix(spark, source)), output
    )


def pair_similarity(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write 'title,title,similarity' for every pair of titles."""
    matrix_df = read_rating_matrix(spark, source)
    titles_df = matrix_df.select("title").distinct()
    return _write_pair_lines(
        dense_similarity.pair_similarity(matrix_df), titles_df, output
    )


def row_similarity(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write 'title,title,similarity' for every pair of matrix rows with different titles."""
    matrix_df = read_rating_matrix(spark, source)
    return _write_pair_lines(
        dense_similarity.row_similarity(matrix_df), matrix_df.select("title"), output
    )


def load_matrix(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load matrix files into a table of titles and cell arrays."""
    return write_table(read_rating_matrix(spark, source, quarantine, strict), output)


def unpivot_matrix(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Unpivot a table of numbered matrix lines and write the ratings as (title, user_id, rating).

    Returns all cells, including unrated ones.
    """
    cells_df = matrix.unpivot_ratings(_read_numbered_matrix(spark, source, strict))
    write_table(
        matrix.rated_cells(cells_df).select("title", "user_id", "rating"), output
    )
    return cells_df.select("line_id", "user_id", "title", "rating")


def merge_matrix(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Merge a table of numbered matrix lines into clean matrix files with one line per title."""
    merged_df = materialize(
        matrix.merge_lines(_read_numbered_matrix(spark, source, strict)), "merged"
    )
    write_delimited(merged_df.select("line"), output)
    return merged_df


def compact_ratings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compact a rating changelog into a table with one row per title and user."""
    changelog_df = read_table(spark, source, schemas.RATING_LOG)
    return write_table(ratings.current_ratings(changelog_df), output)


def _read_numbered_matrix(spark: SparkSession, source: str, strict: bool) -> DataFrame:
    return parse_and_validate_matrix(
        repartition_small_scan(read_table(spark, source, schemas.NUMBERED_LINES)),
        strict=strict,
    )


def _write_delimited(
    df: DataFrame, output: str, sep: str = ",", compressed: bool = False
) -> DataFrame:
    """Write the DataFrame as delimited text and read it back."""
    write_delimited(df, output, sep, compressed=compressed)
    return read_delimited(df.sparkSession, output, df.schema, sep)


def _write_pair_lines(
    pairs_df: DataFrame, titles_df: DataFrame, output: str
) -> DataFrame:
    """Write title pairs as text, compressing large outputs because size grows quadratically."""
    should_compress = dense_similarity.pair_text_bytes(titles_df) > setting(
        pairs_df.sparkSession, PLAIN_PAIR_BYTES
    )
    return _write_delimited(pairs_df, output, compressed=should_compress)


def _write_rater_lists(raters_df: DataFrame, output: str) -> DataFrame:
    """Write each title's raters and return the materialized rows, as the text omits the rating."""
    raters_df = materialize(raters_df, "raters")
    write_delimited(raters_df.select("title", "users"), output)
    return raters_df
