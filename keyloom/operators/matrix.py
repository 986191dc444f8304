"""Statistics for a rating matrix in wide format, with one ``(title, cells)`` row per input line.

A *non-empty* cell contains any text. A *rating* is a cell that contains a 32-bit integer. Counts
use non-empty cells; all value comparisons use ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.cells import (
    count_invalid_cells,
    count_non_empty_cells,
    rating_of,
)
from keyloom.operators.skew import repeat_rows
from keyloom.operators.windows import Frame, SlicedWindow, total
from keyloom.sources.scratch import materialize


def explode_cells(wide: DataFrame) -> DataFrame:
    """Explode ``cells`` into one ``(user_id, cell)`` row per cell, including empty cells."""
    other_cols = [name for name in wide.columns if name != "cells"]
    # A plain explode makes the optimizer add a size filter that splits every line twice more.
    return (
        wide.select(*other_cols, F.posexplode_outer("cells").alias("offset", "cell"))
        .filter(F.col("offset").isNotNull())
        .select(*other_cols, (F.col("offset") + 1).alias("user_id"), "cell")
    )


def explode_non_empty_cells(wide: DataFrame) -> DataFrame:
    return explode_cells(wide).filter(F.col("cell") != "")


def unpivot_ratings(wide: DataFrame) -> DataFrame:
    """Unpivot to one ``(user_id, rating)`` row per cell; missing or invalid ratings are null."""
    return (
        explode_cells(wide).withColumn("rating", rating_of(F.col("cell"))).drop("cell")
    )


def rated_cells(long: DataFrame) -> DataFrame:
    return long.filter(F.col("rating").isNotNull())


def total_ratings(wide: DataFrame) -> DataFrame:
    """Return one row with the ``total`` number of non-empty cells, or 0 for an empty matrix."""
    return wide.agg(
        F.coalesce(F.sum(count_non_empty_cells(F.col("cells"))), F.lit(0)).alias(
            "total"
        )
    )


def ratings_per_user(wide: DataFrame) -> DataFrame:
    """Return ``(user_id, ratings)`` for each position in the widest line, including zero counts."""
    non_empty_count = F.count_if(F.col("cell") != "").alias("ratings")
    return explode_cells(wide.select("cells")).groupBy("user_id").agg(non_empty_count)


def ratings_per_active_user(wide: DataFrame) -> DataFrame:
    """Return ``(user_id, ratings)`` for users with at least one non-empty cell."""
    return (
        explode_non_empty_cells(wide.select("cells"))
        .groupBy("user_id")
        .agg(F.count("*").alias("ratings"))
    )


def row_top_raters(wide: DataFrame) -> DataFrame:
    """Return ``(title, max_rating, users)`` for each line with a rating, without a shuffle."""
    max_rating = F.col("max_rating")
    user_ids = F.transform(
        "ratings", lambda rating, idx: F.when(rating == max_rating, idx + 1)
    )
    result = F.struct(max_rating, F.array_compact(user_ids).alias("users"))
    # Let inline drop lines without ratings; a filter would be pushed down and parse them again.
    return (
        wide.select("title", _ratings().alias("ratings"))
        .withColumn("max_rating", F.array_max("ratings"))
        .select("title", F.inline(F.when(max_rating.isNotNull(), F.array(result))))
    )


def top_rater_counts(wide: DataFrame) -> DataFrame:
    """Return ``(title, max_rating, user_id, lines)`` for users who gave a title its highest rating.

    Lines are pre-aggregated to a count per user and rating, so the size of a title's window
    partition is bounded by the matrix width, regardless of how many lines the title has.
    """
    rank = F.rank().over(Window.partitionBy("title").orderBy(F.desc("max_rating")))
    return (
        row_top_raters(wide)
        .select("title", "max_rating", F.explode("users").alias("user_id"))
        .groupBy("title", "max_rating", "user_id")
        .agg(F.count("*").alias("lines"))
        .withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def top_raters(wide: DataFrame) -> DataFrame:
    """Return ``(title, max_rating, users)`` per title, listing a user once per matching line."""
    user_arrays = F.sort_array(
        F.collect_list(F.array_repeat("user_id", F.col("lines").cast("int")))
    )
    users = F.flatten(user_arrays).alias("users")
    return top_rater_counts(wide).groupBy("title", "max_rating").agg(users)


def user_rating_profiles(wide: DataFrame) -> DataFrame:
    """Compute rating statistics for each user.

    Returns the rating count, the mean rating, the average of the means of the lines the user rated,
    and the number of times the user gave a line's highest rating.
    """
    valid_ratings = F.array_compact("ratings")
    line_sum = F.aggregate(
        valid_ratings, F.lit(0).cast("bigint"), lambda acc, rating: acc + rating
    )
    return (
        wide.select(_ratings().alias("ratings"))
        .select(
            "ratings",
            F.try_divide(line_sum, F.size(valid_ratings)).alias("line_mean"),
            F.array_max("ratings").alias("line_max"),
        )
        .select(
            "line_mean",
            "line_max",
            F.posexplode_outer("ratings").alias("offset", "rating"),
        )
        .transform(rated_cells)
        .groupBy((F.col("offset") + 1).alias("user_id"))
        .agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.avg("line_mean").alias("peer_mean"),
            F.count_if(F.col("rating") == F.col("line_max")).alias("times_top"),
        )
    )


def profile_line_quality(wide: DataFrame) -> DataFrame:
    """Compute data quality metrics for each line.

    Returns the width, the rating and invalid cell counts, and flags for an unexpected width and a
    duplicate title. The expected width is the most common one, with ties going to the larger width.
    """
    cells = F.col("cells")
    line_stats = (
        wide.groupBy(
            "title",
            F.size(cells).alias("width"),
            count_non_empty_cells(cells).alias("filled"),
            count_invalid_cells(cells).alias("bad_cells"),
        )
        .agg(F.count("*").alias("lines"))
        .transform(materialize, "line-shapes")
    )
    expected_width = (
        line_stats.groupBy("width")
        .agg(F.sum("lines").alias("lines"))
        .agg(F.max_by("width", F.struct("lines", "width")))
        .scalar()
    )
    window = SlicedWindow.fit(line_stats, ["title"], ["width", "filled", "bad_cells"])
    with_title_counts = window.scan(
        line_stats, {"title_lines": total("lines", Frame.WHOLE)}
    )
    return repeat_rows(with_title_counts, "lines", "copy").select(
        "title",
        "width",
        (F.col("filled") - F.col("bad_cells")).alias("ratings"),
        "bad_cells",
        (F.col("width") != expected_width).alias("odd_width"),
        (F.col("title_lines") > 1).alias("repeated_title"),
    )


def merge_lines(numbered_lines: DataFrame) -> DataFrame:
    """Merge each title's lines into one ``line``, padded to the width of the widest input line.

    ``numbered_lines`` is a wide matrix with a ``line_id``. Each cell takes the title's latest
    rating by ``line_id``; invalid ratings are dropped. ``merged_lines`` counts the source lines.
    """
    max_width = numbered_lines.agg(F.max(F.size("cells"))).scalar()
    # Prepend a sentinel rating at position 0; its count is the number of lines for the title.
    with_sentinel = numbered_lines.withColumn("cells", F.array_prepend("cells", "0"))
    latest_ratings = (
        rated_cells(unpivot_ratings(with_sentinel))
        .groupBy("title", (F.col("user_id") - 1).alias("position"))
        .agg(F.max_by("rating", "line_id").alias("rating"), F.count("*").alias("lines"))
    )
    merged_cells = F.col("kept")

    def format_cell(cell: Column, idx: Column) -> Column:
        num_commas = cell.position - F.get(merged_cells, idx - 1).position
        return F.concat(F.repeat(F.lit(","), num_commas), cell.rating.cast("string"))

    padding = F.repeat(F.lit(","), max_width - F.element_at(merged_cells, -1).position)
    line = F.concat(
        "title", F.array_join(F.transform(merged_cells, format_cell), ""), padding
    )
    return (
        latest_ratings.groupBy("title")
        .agg(
            F.max("lines").alias("merged_lines"),
            F.sort_array(F.collect_list(F.struct("position", "rating"))).alias("kept"),
        )
        .select("title", "merged_lines", line.alias("line"))
    )


def _ratings() -> Column:
    return F.transform("cells", rating_of)
