"""State backed by Spark's state store, for logic a streaming aggregation alone cannot express.

A stateful UDF would send all records of a hot key to one task, and every key to Python. Here, the
store only serves the lookups a batch requests. Batch operators do the rest, splitting hot keys,
and write their updates to a changelog. The changelog is a second source of the same query, so the
store ingests each change once, in the next micro-batch and before serving lookups. The cost of a
batch therefore depends on the state it accesses rather than the total state size, and all
processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.integers import ceil_div
from keyloom.settings import MIN_HOT_ROWS, setting
from keyloom.sources.versions import BATCH_COLUMN, AppendTable, UpsertTable


class State:
    """Base class for state whose ``changes`` log is written by one batch and read by the next."""

    changes: AppendTable


class KeyedState(State):
    """State with one row per key. Lookups for a hot key are combined before the shuffle."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.changes = UpsertTable(spark, path, schema, keys)
        self._keys = list(keys)

    def recall(self, requests_df: DataFrame) -> DataFrame:
        """Look up the state from earlier batches for each key in a stream. Requires update mode.

        The result also includes rows changed by the previous batch, even if not requested.
        """
        value_cols = [
            name for name in self.changes.schema.names if name not in self._keys
        ]
        changes_df = self.changes.follow()
        # Each key has one row per batch, so columns can be aggregated separately. This lets
        # numeric columns use hash aggregation instead of sort aggregation.
        return (
            changes_df.unionByName(
                requests_df.select(*self._keys), allowMissingColumns=True
            )
            .transform(_add_optimizer_barrier)
            .groupBy(*self._keys)
            .agg(
                *(F.max_by(name, BATCH_COLUMN).alias(name) for name in value_cols),
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
            )
            .filter(F.col(BATCH_COLUMN).isNotNull())
            .drop(BATCH_COLUMN)
        )

    def update(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows by key and return them as stored."""
        return self.changes.append(df, batch_id)


class GroupedState(State):
    """Append-only state that is looked up by group.

    Each batch splits a group's rows into pages of bounded size. Every page has its own state key,
    which spreads a hot group across tasks. The group key stores only a page index with the
    ``bounds`` of the rows: integer aggregates that lookups can use to prune pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_keys: Sequence[str],
        bounds: Mapping[str, Column] | None = None,
    ):
        self._group = list(group_keys)
        self._bounds = bounds or {}
        self._columns = StructType.fromDDL(schema).names
        metadata_fields = [
            "_page bigint",
            "_is_listing boolean",
            *(f"{name} bigint" for name in self._bounds),
        ]
        self.changes = AppendTable(spark, path, ", ".join([schema, *metadata_fields]))

    def recall(
        self, requests_df: DataFrame, page_filter: Column | str = "true"
    ) -> DataFrame:
        """Look up the rows earlier batches added to each request's group. Requires append mode.

        ``page_filter`` prunes pages by comparing the request's other columns with their ``bounds``.
        ``BATCH_COLUMN`` identifies the batch that added each returned row.
        """
        changes_df = self.changes.follow()
        page_keys = [*self._group, BATCH_COLUMN, "_page"]
        index_df = changes_df.filter("_is_listing").select(*page_keys, *self._bounds)
        # The stream-stream join also matches new pages with old requests. Filter those out using
        # current_timestamp(), which is the micro-batch timestamp in a streaming query.
        pages_df = (
            _add_optimizer_barrier(
                requests_df.withColumn("_asked", F.current_timestamp())
            )
            .join(_add_optimizer_barrier(index_df), self._group)
            .filter(page_filter)
            .filter(F.col("_asked") == F.current_timestamp())
        )
        data_df = _add_optimizer_barrier(
            changes_df.filter(~F.col("_is_listing")).select(
                *self._columns, BATCH_COLUMN, "_page"
            )
        )
        return (
            pages_df.select(*page_keys)
            .join(data_df, page_keys)
            .select(*self._columns, BATCH_COLUMN)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append already materialized rows to their groups."""
        df = df.select(*self._columns).dropna(subset=self._group)
        stats_df = df.groupBy(*self._group).agg(
            ceil_div(F.count("*"), setting(df.sparkSession, MIN_HOT_ROWS)).alias(
                "_pages"
            ),
            *(bound.alias(name) for name, bound in self._bounds.items()),
        )
        # Each hot group spans multiple pages, so there are few. Broadcast them to avoid a shuffle.
        hot_groups_df = stats_df.filter(F.col("_pages") > 1).drop(*self._bounds)
        page_id = F.pmod(F.xxhash64(*self._columns), F.coalesce("_pages", F.lit(1)))
        paged_df = df.join(F.broadcast(hot_groups_df), self._group, "left").withColumns(
            {"_page": page_id, "_is_listing": F.lit(False)}
        )
        all_page_ids = F.explode(F.sequence(F.lit(0), F.col("_pages") - 1))
        index_df = stats_df.withColumns(
            {"_page": all_page_ids, "_is_listing": F.lit(True)}
        )
        self.changes.append(
            paged_df.unionByName(index_df, allowMissingColumns=True), batch_id
        )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not cause skew. In a stream, ``current_timestamp()`` is the batch timestamp.
    """
    return (
        _add_optimizer_barrier(stream)
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, storing only the keys as state. Supports append mode.

    To limit skew, a hot key is first reduced in parallel to one row per input partition.
    """
    salted_df = _add_optimizer_barrier(stream).withColumn(
        "_origin", F.spark_partition_id()
    )
    return (
        salted_df.dropDuplicates([*keys, "_origin"])
        .drop("_origin")
        .dropDuplicates(list(keys))
    )


def distinct_per_batch(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each micro-batch. Supports append mode."""
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return deduplicate_by_key(timestamped_df, timestamped_df.columns).drop(
        "_batch_time"
    )


def _add_optimizer_barrier(stream: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that is opaque to the optimizer.

    Otherwise, the optimizer simplifies the plan of a micro-batch with an empty source. That changes
    column nullability, so a restarted query would fail the state schema compatibility check.
    """
    return stream.select(F.inline_outer(F.array(F.struct("*"))))
