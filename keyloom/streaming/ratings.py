"""Streaming jobs over matrix files and the rating changelog. Input may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.operators.changelog import get_latest_records
from keyloom.operators.matrix import ratings_per_user
from keyloom.operators.neighbours import title_features
from keyloom.operators.ratings import RATING_KEYS
from keyloom.operators.skew import lookup_join
from keyloom.operators.sparse_similarity import similarity_changes
from keyloom.sources.matrix import parse_matrix
from keyloom.sources.schemas import RATING_LOG
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import BATCH_COLUMN, AppendTable, SumTable, UpsertTable
from keyloom.streaming.job import StatefulJob, StreamJob
from keyloom.streaming.state import GroupedState, KeyedState, distinct_per_batch

_RATING_DELTAS_SCHEMA = "title string, user_id bigint, rating int, sign int"


class RatingsPerUserStream(StreamJob):
    """Maintains each user's count of non-empty rating cells as matrix lines arrive."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = "user_id int, ratings bigint"
        super().__init__(UpsertTable(spark, output, schema, ["user_id"]), state)

    def transform(self, lines: DataFrame) -> DataFrame:
        return ratings_per_user(parse_matrix(lines))


class _TopRatingsStream(StatefulJob):
    """Emits rating deltas, plus each updated title's ``old_top`` and ``top`` with a null user.

    A title's maximum rating is derived from its histogram, which has one bin per distinct rating.
    """

    def __init__(self, spark: SparkSession, state: str):
        output_table = AppendTable(
            spark, f"{state}/log", f"{_RATING_DELTAS_SCHEMA}, old_top int, top int"
        )
        super().__init__(output_table, state)
        self.ratings = KeyedState(spark, f"{state}/ratings", RATING_LOG, RATING_KEYS)
        histogram_schema = (
            "title string, bars array<struct<rating: int, users: bigint>>"
        )
        self.histograms = KeyedState(
            spark, f"{state}/histograms", histogram_schema, ["title"]
        )

    def parts(self, log: DataFrame) -> Sequence[DataFrame]:
        return log, self.ratings.recall(log), self.histograms.recall(log)

    def apply(
        self,
        batch_id: int,
        log: DataFrame,
        previous_ratings: DataFrame,
        histograms: DataFrame,
    ) -> None:
        updates = materialize(_get_rating_updates(log, previous_ratings), "revisions")
        deltas = _to_rating_deltas(updates)
        updated_histograms = materialize(
            _update_histograms(histograms, deltas), "histograms"
        )
        changes = deltas.unionByName(
            updated_histograms.drop("bars"), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(changes, batch_id),
            lambda: self.ratings.update(updates, batch_id),
            lambda: self.histograms.update(updated_histograms, batch_id),
        )


class TopRatersStream(StatefulJob):
    """Maintains the users who gave each title its maximum rating, writing only changed rows.

    Raters are loaded from state only when a title's maximum changes, and only if they gave the old
    or new maximum.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = "title string, user_id bigint, max_rating int"
        output_table = UpsertTable(spark, output, schema, RATING_KEYS)
        super().__init__(output_table, state, _TopRatingsStream(spark, f"{state}/tops"))
        self.raters = GroupedState(
            spark, f"{state}/raters", _RATING_DELTAS_SCHEMA, ["title", "rating"]
        )

    def parts(self, changes: DataFrame) -> Sequence[DataFrame]:
        max_changes = changes.filter(~F.col("old_top").eqNullSafe(F.col("top")))
        lookup_keys = max_changes.select(
            "title", F.explode(F.array("old_top", "top")).alias("rating")
        )
        return changes, self.raters.recall(lookup_keys)

    def apply(self, batch_id: int, changes: DataFrame, raters: DataFrame) -> None:
        max_ratings = changes.filter(F.col("sign").isNull()).groupBy("title")
        max_ratings = max_ratings.agg(
            F.min_by("old_top", BATCH_COLUMN), F.max_by("top", BATCH_COLUMN)
        )
        deltas = changes.filter(F.col("sign").isNotNull())
        ratings = (
            deltas.unionByName(raters.distinct().withColumnRenamed("sign", "had"), True)
            .fillna(0, ["had", "sign"])
            .groupBy(*RATING_KEYS, "rating")
            .agg(F.sum("had").alias("had"), F.sum("sign").alias("sign"))
            .transform(materialize, "ratings")
        )
        was_top, is_top = (
            F.col("rating").eqNullSafe(F.col(name)).cast("int")
            for name in ("old", "new")
        )
        membership_delta = (F.col("had") + F.col("sign")) * is_top - F.col(
            "had"
        ) * was_top
        updates = (
            lookup_join(ratings, max_ratings.toDF("title", "old", "new"), ["title"])
            .filter(membership_delta != 0)
            .groupBy(*RATING_KEYS)
            .agg(
                F.max(F.when(membership_delta > 0, F.col("rating"))).alias("max_rating")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(updates, batch_id),
            lambda: self.raters.add(ratings.filter(F.col("sign") != 0), batch_id),
        )


class PairSimilarityStream(StatefulJob):
    """Maintains pairwise title similarities incrementally.

    Each batch pairs only the changed ratings with other ratings from the same users.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = "title_a string, title_b string, similarity bigint"
        super().__init__(SumTable(spark, output, schema, ["title_a", "title_b"]), state)
        self.ratings = GroupedState(spark, f"{state}/ratings", RATING_LOG, ["user_id"])

    def parts(self, log: DataFrame) -> Sequence[DataFrame]:
        return log, self.ratings.recall(distinct_per_batch(log.select("user_id")))

    def apply(self, batch_id: int, log: DataFrame, history: DataFrame) -> None:
        previous_ratings = materialize(
            get_latest_records(history, RATING_KEYS, "rating"), "ratings"
        )
        updates = materialize(_get_rating_updates(log, previous_ratings), "revisions")
        features = title_features(previous_ratings.filter(F.col("rating").isNotNull()))
        deltas = similarity_changes(
            features, _to_rating_deltas(updates).withColumnRenamed("title", "item")
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(
                deltas.toDF("title_a", "title_b", "similarity"), batch_id
            ),
            lambda: self.ratings.add(updates, batch_id),
        )


def _get_rating_updates(log: DataFrame, previous_ratings: DataFrame) -> DataFrame:
    """Return the latest records newer than ``previous_ratings``, with any prior rating as ``old``."""
    stored = previous_ratings.withColumnsRenamed({"rating": "old", "seq": "old_seq"})
    joined = get_latest_records(log, RATING_KEYS, "rating").join(
        stored, RATING_KEYS, "left"
    )
    return joined.filter(F.coalesce(F.col("seq") > F.col("old_seq"), F.lit(True))).drop(
        "old_seq"
    )


def _update_histograms(histograms: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply rating deltas and return ``(title, bars, old_top, top)`` for the affected titles."""
    rating, users = F.col("rating"), F.col("users")
    return (
        histograms.select("title", F.inline("bars"))
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("title", "rating")
        .agg(
            F.sum(F.coalesce("users", "sign")).alias("users"),
            F.count("users").alias("was_given"),
            F.count("sign").alias("changes"),
        )
        .groupBy("title")
        .agg(
            F.collect_list(F.when(users > 0, F.struct(rating, users))).alias("bars"),
            F.max(F.when(F.col("was_given") > 0, rating)).alias("old_top"),
            F.max(F.when(users > 0, rating)).alias("top"),
            F.sum("changes").alias("changes"),
        )
        .filter(F.col("changes") > 0)
    )


def _to_rating_deltas(updates: DataFrame) -> DataFrame:
    """Convert updates to deltas, with ``sign`` -1 for retracted ratings and +1 for added ones."""

    def build_delta(rating_col: str, sign: int) -> Column:
        return F.struct(F.col(rating_col).alias("rating"), F.lit(sign).alias("sign"))

    deltas = F.inline(F.array(build_delta("old", -1), build_delta("rating", 1)))
    changed = updates.filter(~F.col("rating").eqNullSafe(F.col("old")))
    return changed.select(*RATING_KEYS, deltas).filter(F.col("rating").isNotNull())
