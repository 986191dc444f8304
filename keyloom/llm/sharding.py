"""Hilbert curve sharding over several metadata columns, using only built-in Spark functions.

Each column is quantised into equal-frequency cells. Rows are sorted by the Hilbert index of their
cells and split into contiguous ranges. Each range covers a compact region, so a filter on any of
the columns can skip most files using their min/max statistics.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.llm import corpus
from keyloom.operators.windows import (
    Frame,
    SlicedWindow,
    with_bucket_index,
    row_count,
    total,
)
from keyloom.sources.files import Folder, replacing
from keyloom.sources.scratch import materialize

MAX_CELL_BITS = 12
_MAX_INDEX_BITS = 62


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    cell_bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (gapless 0-based index in the shard).

    Shard row counts differ by at most one. If a ``weight`` is given, such as size in bytes, total
    weights are balanced instead, to within one row's weight; a null weight or one below 1 counts as
    1. Nulls sort first in each dimension. Ties on the curve are broken by ``doc_id``, and a shard
    boundary may fall between tied rows, so a hot value or a group of duplicate texts can span
    several shards. Existing columns with the same names as the new ones are replaced.
    """
    if shards < 1 or not 1 <= cell_bits <= MAX_CELL_BITS:
        raise ValueError(
            f"shards must be positive, and cell_bits from 1 to {MAX_CELL_BITS}"
        )
    if not 1 <= len(dimensions) * cell_bits <= _MAX_INDEX_BITS:
        raise ValueError(f"all dimensions together need 1 to {_MAX_INDEX_BITS} bits")
    axes = [f"axis{i}" for i in range(len(dimensions))]
    points = df.select(
        corpus.pack_row(),
        corpus.doc_id(),
        F.greatest(F.lit(1), F.lit(1) if weight is None else weight)
        .cast("bigint")
        .alias("weight"),
        *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    bound_tasks = (
        functools.partial(_compute_cell_lower_bounds, points, axis, 2**cell_bits)
        for axis in axes
    )
    for axis, lower_bounds in zip(
        axes, run_concurrently(df.sparkSession, *bound_tasks)
    ):
        points = _quantise_axis(points, axis, lower_bounds)
    indexed = materialize(
        with_hilbert_index(points, axes, cell_bits).drop(*axes), "curve"
    )

    total_weight = indexed.agg(F.sum("weight")).first()[0] or 1
    curve_window = SlicedWindow.fit(indexed, [], ["curve_index", "doc_id"])
    sharded = curve_window.scan(indexed, {"end": total("weight")}).withColumn(
        "shard",
        F.expr(f"int(cast(end - weight as decimal(20)) * {shards} div {total_weight})"),
    )
    if weight is None:
        shard_start = F.expr(
            f"(cast(shard as decimal(10)) * {total_weight} + {shards - 1}) div {shards}"
        )
        slot = F.col("end") - 1 - shard_start
    else:
        sharded = materialize(sharded, "shards")
        sharded = SlicedWindow.fit(sharded, ["shard"], ["end"]).scan(
            sharded, {"number": row_count()}
        )
        slot = F.col("number") - 1
    new_columns = {
        "curve_index": F.col("curve_index"),
        "shard": F.col("shard"),
        "slot": slot,
    }
    return corpus.unpack_row(sharded, new_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard, in curve order.

    For empty input, an empty ``shard=0`` partition is written so that the schema stays readable.
    """
    with replacing(sharded.sparkSession, path) as target:
        partitioned = sharded.repartitionByRange("shard", "slot")
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(target)
        if not (
            first_shard := Folder(sharded.sparkSession, target) / "shard=0"
        ).exists():
            sharded.drop("shard").limit(0).write.parquet(first_shard.path)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add the ``curve_index`` of integer coordinates below ``2**bits``, overwriting ``axes``.

    Implements the transform from Skilling, "Programming the Hilbert Curve" (2004), with one
    projection per step so that it stays within Spark's code generation.
    """
    first_axis = axes[0]
    # Stop Spark from inlining constant coordinates at every step, which would make the expression
    # grow exponentially.
    cells = cells.select(F.inline(F.array(F.struct("*"))))
    for level in range(bits - 1, 0, -1):
        bit, low_mask = 2**level, 2**level - 1
        for axis in axes:
            is_set = f"({axis} & {bit}) != 0"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: F.expr(f"{axis} ^ if({is_set}, 0, {swap_mask})")}
            updates[first_axis] = F.expr(
                f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
            )
            cells = cells.withColumns(updates)
    interleaved = " | ".join(
        f"shiftleft(bigint(bit_get({axis}, {level})), {level * len(axes) + offset})"
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    cells = cells.withColumn("curve_index", F.expr(interleaved))
    # The interleaved bits are the Gray code of the index.
    for power in range((bits * len(axes) - 1).bit_length()):
        decoded = F.expr(f"curve_index ^ shiftright(curve_index, {2**power})")
        cells = cells.withColumn("curve_index", decoded)
    return cells


def _compute_cell_lower_bounds(points: DataFrame, axis: str, cells: int) -> list[str]:
    """Return the JSON-encoded lower bound of every cell except the first, without sampling.

    A cell's lower bound is the minimum value in that cell or any higher one.
    """
    value_counts = materialize(points.groupBy(axis).count(), "value-counts")
    ranked = SlicedWindow.fit(value_counts, [], [axis]).scan(
        value_counts, {"end": total("count"), "rows": total("count", Frame.WHOLE)}
    )
    midpoint_cell = F.floor((F.col("end") - F.col("count") / 2) / F.col("rows") * cells)
    by_cell = ranked.filter(F.col(axis).isNotNull()).groupBy(midpoint_cell)
    min_by_cell = dict(by_cell.agg(F.to_json(F.array(F.min(axis)))).collect())
    lower_bounds = ["null"]
    for cell in range(cells - 1, 0, -1):
        lower_bounds.append(
            min_by_cell[cell][1:-1] if cell in min_by_cell else lower_bounds[-1]
        )
    return lower_bounds[:0:-1]


def _quantise_axis(points: DataFrame, axis: str, lower_bounds: list[str]) -> DataFrame:
    """Replace each value in the ``axis`` column with its cell index."""
    bucketed = with_bucket_index(points, axis, lower_bounds, "cell")
    return bucketed.drop(axis).withColumnRenamed("cell", axis)
