"""Joins and row expansion that keep partitions balanced under key skew.

Hot keys are detected by sampling. The sample affects only partitioning, never the result, so an
expensive DataFrame can be replaced for sampling by any other with a similar key distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keyloom.functions.integers import ceil_div
from keyloom.settings import (
    MIN_HOT_ROWS,
    TILE_ROWS,
    setting,
    task_count,
    task_count_for_rows,
)
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import estimate_size_bytes

# Maximum slices per input, which also bounds the number of hot keys and slice boundaries.
MAX_SLICES = 65_536
# A key is hot once it holds a quarter of the average rows per task. Each slice is a quarter of
# that threshold, small enough for hash partitioning to balance the tasks.
_HOT_KEYS_PER_TASK = 4
_SLICES_PER_HOT_KEY = 4
_SAMPLES_PER_SLICE = 16
_MIN_ROW_BYTES = 8


class Sample(NamedTuple):
    """A uniform sample from ``total`` rows, with hot key and slice thresholds in sampled rows."""

    rows: DataFrame
    hot_above: int
    per_slice: int
    total: int


def sample_for_slicing(
    df: DataFrame, row_cost: int = 1, total: int | None = None
) -> Sample | None:
    """Draw a sample of bounded size, or return None if there are too few rows for a hot key.

    ``row_cost`` is the relative cost of processing a row; higher costs lower the minimum hot key
    size. Pass the row count, or a tight upper bound, as ``total`` to avoid counting ``df``.
    """
    spark = df.sparkSession
    min_hot_rows = math.ceil(setting(spark, MIN_HOT_ROWS) / row_cost)
    if estimate_size_bytes(df) <= min_hot_rows * _MIN_ROW_BYTES:
        return None
    total = df.count() if total is None else total
    num_tasks = max(task_count(spark), task_count_for_rows(spark, total))
    max_hot_keys = min(
        _HOT_KEYS_PER_TASK * num_tasks, MAX_SLICES // _SLICES_PER_HOT_KEY
    )
    hot_key_threshold = max(min_hot_rows, math.ceil(total / max_hot_keys))
    if total <= hot_key_threshold:
        return None
    sample_threshold = min(_SAMPLES_PER_SLICE * _SLICES_PER_HOT_KEY, hot_key_threshold)
    sampled = df.sample(sample_threshold / hot_key_threshold, seed=0)
    return Sample(
        sampled, sample_threshold, min(_SAMPLES_PER_SLICE, sample_threshold), total
    )


@dataclass(frozen=True)
class SaltedJoin:
    """Join a fact table to a lookup table with at most a few rows per key, salting hot keys.

    Adaptive query execution does not split a skewed join whose other side ends in an aggregate,
    which is the usual case here. Fact rows of a hot key are salted with a hash of the whole row,
    and the key's lookup rows are replicated once per salt bucket. Only the hot key hashes are
    broadcast, up to ``MAX_SLICES`` of them.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None

    @classmethod
    def fit(
        cls, like: DataFrame, on: Sequence[str], total: int | None = None
    ) -> SaltedJoin:
        """Detect hot keys by sampling ``like``, a proxy for the fact table's key distribution."""
        sample = sample_for_slicing(like.select(*on), total=total)
        if sample is None:
            return cls(tuple(on), None)
        hot_keys = (
            sample.rows.groupBy(F.xxhash64(*on).alias("_key_hash"))
            .count()
            .filter(F.col("count") > sample.hot_above)
            .select(
                "_key_hash", ceil_div(F.col("count"), sample.per_slice).alias("_pieces")
            )
            .orderBy(F.desc("_pieces"))
            .limit(MAX_SLICES)
            .toArrow()
        )
        return cls(
            tuple(on),
            like.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None,
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self._join(self._salted(facts), lookup, how)

    def clustered(self, facts: DataFrame) -> DataFrame:
        """Repartition ``facts`` by join key, and additionally by salt for hot keys."""
        return self._salted(facts).repartition(
            task_count(facts.sparkSession), *self._join_keys()
        )

    def grouped(
        self, facts: DataFrame, by: Sequence[str], num_rows: int
    ) -> GroupedData:
        """Group roughly ``num_rows`` fact rows into small groups by key and the ``by`` columns.

        Rows are co-located by key, which compresses far better in the shuffle than scattered
        groups. Only hot keys are salted on ``by``; if any exist, the result also has ``_salt``.
        """
        salted = self._with_salt(facts, lambda pieces: F.pmod(F.xxhash64(*by), pieces))
        keys = self._join_keys()
        return salted.repartition(
            task_count_for_rows(facts.sparkSession, num_rows), *keys
        ).groupBy(*keys, *by)

    @contextmanager
    def repeatedly(
        self, facts: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Shuffle and cache ``facts`` once, and yield a function that joins a lookup table to them.

        Caching is only an optimization; lost partitions are recomputed from ``facts``.
        """
        cached_facts = (
            self.clustered(facts).sortWithinPartitions(*self._join_keys()).persist()
        )
        try:
            yield lambda lookup: self._join(cached_facts, lookup, "inner")
        finally:
            cached_facts.unpersist()

    def _join_keys(self) -> list[str]:
        return list(self.keys) if self.hot_keys is None else [*self.keys, "_salt"]

    def _salted(self, facts: DataFrame) -> DataFrame:
        return self._with_salt(facts, lambda pieces: _deterministic_salt(facts, pieces))

    def _join(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
        if any(
            salted.schema[key].dataType != lookup.schema[key].dataType
            for key in self.keys
        ):
            raise TypeError("keys of different types would hash differently")
        replicated_lookup = self._with_salt(lookup, _explode_salts)
        return salted.join(replicated_lookup, self._join_keys(), how).drop("_salt")

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot_keys is None:
            return df
        is_hot = F.xxhash64(*self.keys) == F.col("_key_hash")
        return df.join(F.broadcast(self.hot_keys), is_hot, "left").select(
            *df.columns, salt_fn(F.coalesce("_pieces", F.lit(1))).alias("_salt")
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off ``SaltedJoin``, sampling ``facts`` or the cheaper proxy ``like``."""
    return SaltedJoin.fit(facts if like is None else like, on).join(facts, lookup, how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner equi-join that spreads each hot key's matches across tasks.

    A key that exceeds the tile size is partitioned into a grid: each left row is replicated across
    one grid row and each right row across one grid column, so every match occurs in exactly one
    tile. Both inputs are read more than once and should be materialized.
    """
    spark = left.sparkSession
    join_keys = list(on)
    tile_rows = setting(spark, TILE_ROWS)
    grid_sizes = (
        left.select(*join_keys, F.lit(True).alias("is_left"))
        .unionByName(right.select(*join_keys, F.lit(False).alias("is_left")))
        .groupBy(*join_keys)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_height"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_width"),
        )
        .filter(F.greatest("_height", "_width") > 1)
    )
    if not grid_sizes.isEmpty():
        grid_sizes = materialize(grid_sizes, "grids")
        height, width = (F.greatest(name, F.lit(1)) for name in ("_height", "_width"))
        left = lookup_join(left, grid_sizes, join_keys, "left").select(
            *left.columns,
            _deterministic_salt(left, height).alias("_row"),
            _explode_salts(width).alias("_col"),
        )
        right = lookup_join(right, grid_sizes, join_keys, "left").select(
            *right.columns,
            _explode_salts(height).alias("_row"),
            _deterministic_salt(right, width).alias("_col"),
        )
        join_keys += ["_row", "_col"]
    # Use a fixed partition count: sizing by input bytes would ignore each tile's output size.
    num_partitions = task_count(spark)
    left, right = (df.repartition(num_partitions, *join_keys) for df in (left, right))
    return left.join(right.hint("merge"), join_keys).drop("_row", "_col")


def _deterministic_salt(df: DataFrame, pieces: Column) -> Column:
    """Derive a salt from the row's contents, so task retries assign the same bucket."""
    return F.pmod(F.xxhash64(*df.columns), pieces)


def _explode_salts(pieces: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into ranges and repartitioned before exploding to avoid skew.
    """
    stride = setting(df.sparkSession, MIN_HOT_ROWS)
    count = F.col(count_col).cast("bigint")
    start = F.col("_range") * stride
    return (
        df.filter(count > 0)
        .withColumn("_range", _explode_salts(ceil_div(count, stride)))
        .repartition(task_count(df.sparkSession), *df.columns, "_range")
        .withColumn(
            index_col, F.explode(F.sequence(start, F.least(start + stride, count) - 1))
        )
        .drop("_range")
    )
