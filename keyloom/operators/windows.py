"""Skew-resistant window aggregates that do not need a whole partition in one task.

A standard window sends every row of a key to one task. ``SlicedWindow`` range-partitions hot keys
into slices by sort order, evaluates the window within each slice, and merges in the key's other
slices using one row of partial aggregates per slice. Other keys are neither sliced nor summarized,
and without hot keys the plan is a standard window. The result never depends on the boundaries.

    window = SlicedWindow.fit(log, partition_by=["key"], order_by=["seq"])
    window.scan(
        log, {"balance": total("amount"), "previous": nearest("amount", Frame.BEFORE)}
    )
"""

from __future__ import annotations

import enum
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from keyloom.operators.skew import MAX_SLICES, sample_for_slicing
from keyloom.settings import task_count, task_count_for_rows

_SLICE_COLUMN = "_slice"
_KEY_HASH_COLUMN = "_key_hash"
_UNSLICED = -1
# A string prefix works just as well as a boundary, and limits the size of the boundary list.
_BOUNDARY_CHARS = 256


class Frame(enum.Enum):
    """The rows of a partition that an aggregate covers, relative to the current row."""

    THROUGH = "earlier rows and this one"
    BEFORE = "earlier rows"
    AFTER = "later rows"
    WHOLE = "all rows"


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate over a frame. Ignores nulls and returns null for empty input."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    counts_copies: bool = False

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return a grouped aggregate over a whole slice that supports map-side aggregation."""
        if not self.depends_on_order:
            return self.aggregate(self.value)
        agg_func = F.min_by if self.frame is Frame.AFTER else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


def total(value: Column | str, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    def add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return WindowAggregate(_to_column(value), frame, F.sum, add, counts_copies=True)


def row_count(frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Count the rows in the frame. With the default frame, this is a 64-bit row number."""
    return total(F.lit(1), frame)


def highest(value: Column | str, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    return WindowAggregate(_to_column(value), frame, F.max, F.greatest)


def lowest(value: Column | str, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    return WindowAggregate(_to_column(value), frame, F.min, F.least)


def nearest(value: Column | str, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Select the nearest non-null value. Wrap it in a struct to get plain ``lag`` or ``lead``."""
    if frame is Frame.WHOLE:
        raise ValueError("the nearest value needs a direction")
    return WindowAggregate(
        _to_column(value),
        frame,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        True,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Up to ``MAX_SLICES`` range boundaries, each a hot key's hash and its sort column values."""

    keys: Sequence[str]
    order: Sequence[str]
    hot_hashes: frozenset[int]
    positions: Sequence[str]
    position_type: DataType
    total_rows: int

    @classmethod
    def find(
        cls,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_cost: int = 1,
    ) -> SliceBoundaries | None:
        """Estimate slice boundaries for hot keys from a sample. Return None if none are needed."""
        sample = sample_for_slicing(reference_df.select(*keys, *order_by), row_cost)
        if sample is None:
            return None
        sampled = sample.rows.dropna(subset=list(keys)) if keys else sample.rows
        string_cols = [
            name for name in order_by if sampled.schema[name].dataType == StringType()
        ]
        sampled = sampled.withColumns(
            {name: F.left(name, F.lit(_BOUNDARY_CHARS)) for name in string_cols}
        )
        key_window = Window.partitionBy(_KEY_HASH_COLUMN)
        row_index = F.row_number().over(key_window.orderBy(*order_by)) - 1
        is_hot = F.count("*").over(key_window) > sample.hot_above
        is_boundary = is_hot & (row_index > 0) & (row_index % sample.per_slice == 0)
        boundaries = (
            sampled.withColumn(_KEY_HASH_COLUMN, _key_hash(keys))
            .select(
                F.struct(_KEY_HASH_COLUMN, *order_by).alias("position"),
                is_boundary.alias("is_cut"),
            )
            .filter("is_cut")
            .orderBy("position")
            .limit(MAX_SLICES)
        )
        boundary_rows = boundaries.select(
            F.col("position")[_KEY_HASH_COLUMN], F.to_json("position")
        ).collect()
        if not boundary_rows:
            return None
        hashes, positions = zip(*boundary_rows)
        position_type = boundaries.schema["position"].dataType.toNullable()
        return cls(
            keys, order_by, frozenset(hashes), positions, position_type, sample.total
        )

    def has_hot_position(self) -> bool:
        """Return whether rows tied on the sort key, which cannot be split, exceed one slice."""
        return len(set(self.positions)) < len(self.positions)

    def shuffled(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys``, scaling partitions with the row count to bound task memory.

        By default, Spark never exceeds the session's shuffle partition count, and coalesces those
        partitions by compressed size.
        """
        spark = df.sparkSession
        num_tasks = task_count_for_rows(spark, self.total_rows)
        if num_tasks <= spark.sparkContext.defaultParallelism:
            return df.repartition(*keys)
        return df.repartition(max(num_tasks, task_count(spark)), *keys)

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key a slice id: the number of boundaries at or before it."""
        is_hot = F.expr(
            f"{_KEY_HASH_COLUMN} IN ({', '.join(f'{value}L' for value in self.hot_hashes)})"
        )
        position = F.when(
            is_hot, F.struct(_KEY_HASH_COLUMN, *self.order).cast(self.position_type)
        )
        indexed = df.withColumn(_KEY_HASH_COLUMN, _key_hash(self.keys))
        indexed = indexed.withColumn("_position", position)
        indexed = with_bucket_index(indexed, "_position", self.positions, _SLICE_COLUMN)
        slice_id = F.when(
            F.col("_position").isNotNull(), F.col(_SLICE_COLUMN)
        ).otherwise(_UNSLICED)
        # The generator blocks optimizer pushdown, so the window and the slice summaries share
        # their upstream shuffles, and the binary search is not inlined into filters.
        return indexed.select(
            F.inline(F.array(F.struct(*df.columns, slice_id.alias(_SLICE_COLUMN))))
        )


@dataclass(frozen=True)
class SlicedWindow:
    """A window specification with slice boundaries for its hot keys."""

    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]
    cuts: SliceBoundaries | None

    @classmethod
    def fit(
        cls,
        reference_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        then_by: Sequence[str] = (),
    ) -> SlicedWindow:
        """Choose boundaries by sampling ``reference_df``, which has the input's key distribution.

        Rows are ordered by ``order_by`` and then ``then_by``. Boundaries use only ``order_by``, so
        ``reference_df`` does not need the ``then_by`` columns. An empty ``partition_by`` gives a
        single global order.
        """
        boundaries = SliceBoundaries.find(reference_df, partition_by, order_by)
        return cls(tuple(partition_by), (*order_by, *then_by), boundaries)

    def scan(
        self,
        df: DataFrame,
        *steps: Mapping[str, WindowAggregate],
        distinct: bool = False,
    ) -> DataFrame:
        """Add one column per window aggregate. A step may use the columns of earlier steps.

        All steps share one shuffle of ``df``, which must be deterministic. With ``distinct``, that
        shuffle also deduplicates rows, unless one row has so many duplicates that they must be
        removed beforehand.
        """
        if self.cuts is None:
            df = self._first_copies(df, self.partition_by) if distinct else df
            for step in steps:
                df = self._fold(df, step, self.partition_by)
            return df
        output_cols = [*df.columns, *(name for step in steps for name in step)]
        slice_keys = [_SLICE_COLUMN, *self.partition_by]
        if distinct and self.cuts.has_hot_position():
            df, distinct = df.distinct(), False
        # A high-cardinality leading column speeds up sorting, so unsliced keys get a negative hash.
        negative_hash = _key_hash(self.partition_by).bitwiseOR(F.lit(-(2**63)))
        slice_id = F.when(F.col(_SLICE_COLUMN) == _UNSLICED, negative_hash).otherwise(
            F.col(_SLICE_COLUMN)
        )
        df = summary_input = self.cuts.number_slices(df).withColumn(
            _SLICE_COLUMN, slice_id
        )
        if distinct and any(agg.counts_copies for agg in steps[0].values()):
            df = summary_input = self.cuts.shuffled(df, slice_keys).distinct()
        elif distinct:
            # Duplicates affect only sums, so other aggregates are summarized from unshuffled rows.
            df = self._first_copies(df, slice_keys)
        for step in steps:
            carry_cols = {name: f"_carried_{name}" for name in step}
            df = summary_input = (
                self._fold(df, step, slice_keys)
                .join(self._carry(summary_input, step, carry_cols), slice_keys, "left")
                .withColumns(
                    {
                        name: step[name].combine(F.col(name), F.col(carry_cols[name]))
                        for name in step
                    }
                )
                .drop(*carry_cols.values())
            )
        return df.select(*output_cols)

    def _first_copies(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate rows, leaving them partitioned and sorted for a window over ``keys``."""
        other_cols = [
            name for name in df.columns if name not in (*keys, *self.order_by)
        ]
        row = F.struct(*self.order_by, *other_cols)
        previous_row = F.lag(row).over(
            Window.partitionBy(*keys).orderBy(*self.order_by, *other_cols)
        )
        flagged = df.withColumn("_is_first", ~row.eqNullSafe(previous_row))
        return flagged.filter("_is_first").drop("_is_first")

    def _fold(
        self, df: DataFrame, step: Mapping[str, WindowAggregate], keys: Sequence[str]
    ) -> DataFrame:
        return df.withColumns(
            {
                name: _over_window(
                    agg.aggregate(agg.value), keys, self.order_by, agg.frame
                )
                for name, agg in step.items()
            }
        )

    def _carry(
        self,
        df: DataFrame,
        step: Mapping[str, WindowAggregate],
        carry_cols: Mapping[str, str],
    ) -> DataFrame:
        """For each slice of a hot key, aggregate the key's other slices within the frame."""
        keys = self.partition_by

        def aggregate_other_slices(name: str, agg: WindowAggregate) -> Column:
            before, after = (
                _over_window(agg.aggregate(F.col(name)), keys, [_SLICE_COLUMN], frame)
                for frame in (Frame.BEFORE, Frame.AFTER)
            )
            if agg.frame is Frame.WHOLE:
                return agg.combine(before, after)
            return after if agg.frame is Frame.AFTER else before

        return (
            df.filter(F.col(_SLICE_COLUMN) >= 0)
            .groupBy(_SLICE_COLUMN, *keys)
            .agg(
                *(agg.summary(self.order_by).alias(name) for name, agg in step.items())
            )
            .select(
                *keys,
                _SLICE_COLUMN,
                *(
                    aggregate_other_slices(name, agg).alias(carry_cols[name])
                    for name, agg in step.items()
                ),
            )
        )


def with_bucket_index(
    df: DataFrame, input_col: str, bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of ``bounds`` (JSON values in ascending order) at or below ``input_col``.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    bounds_type = ArrayType(df.schema[input_col].dataType)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        midpoints = bounds[2**power - 1 :: 2 ** (power + 1)]
        midpoint_array = F.from_json(F.lit(f"[{','.join(midpoints)}]"), bounds_type)
        next_bit = F.when(
            F.col(input_col) >= F.get(midpoint_array, output_col), 1
        ).otherwise(0)
        df = df.withColumn(output_col, 2 * F.col(output_col) + next_bit)
    return df


def run_detection_steps(
    value: Column, mark: Column
) -> tuple[dict[str, WindowAggregate], ...]:
    """Build steps that detect maximal runs of the same ``value``. Nulls extend the preceding run.

    The steps add ``run`` and ``next_run``: the ``mark`` of the first row of the current run and of
    the next run, respectively.
    """
    run_start = F.when(value.isNotNull() & ~value.eqNullSafe(F.col("_previous")), mark)
    return (
        {"_previous": nearest(value, Frame.BEFORE)},
        {"run": nearest(run_start), "next_run": nearest(run_start, Frame.AFTER)},
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit before and after the shuffle, so skewed groups are reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _over_window(
    aggregate: Column, keys: Sequence[str], order_by: Sequence[str], frame: Frame
) -> Column:
    window = Window.partitionBy(*keys)
    if frame is Frame.WHOLE:
        return aggregate.over(window)
    # Spark rescans an unbounded following frame for every row, so reverse the sort order instead.
    direction = F.desc if frame is Frame.AFTER else F.asc
    frame_end = Window.currentRow if frame is Frame.THROUGH else -1
    window = window.orderBy(*map(direction, order_by))
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, frame_end))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
