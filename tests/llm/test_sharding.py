from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    in_order,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import frame, rows


def shard_sizes(assignments: list[tuple]) -> list[int]:
    """Count ``(shard, slot, curve_index)`` rows per shard, asserting contiguous slots in curve order."""
    assignments = sorted(assignments)
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in sizes for slot in range(sizes[n])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    return list(sizes.values())


@pytest.mark.parametrize(("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid = list(itertools.product(range(2**bits), repeat=len(axes)))
    cells_df = frame(spark, grid, ", ".join(f"{axis} int" for axis in axes))
    indexes = [
        row.curve_index
        for row in with_hilbert_index(cells_df, list(axes), bits).collect()
    ]
    assert sorted(indexes) == list(range(len(grid)))
    path = [cell for _, cell in sorted(zip(indexes, grid))]
    assert {
        sum(abs(a - b) for a, b in zip(*step)) for step in itertools.pairwise(path)
    } == {1}


def test_query_distributes_rows_evenly_across_shards(spark, tmp_path, small_dir):
    records = read_records(small_dir, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    sharded_rows = rows(queries.hilbert_shards(spark, write_corpus(tmp_path, records)))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    assert [row[:4] for row in sharded_rows] == in_order(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in encoded
    )
    sizes = shard_sizes(
        [(shard, slot, index) for *_, shard, slot, _, index in sharded_rows]
    )
    assert len(sizes) == 24 and max(sizes) - min(sizes) == 1


def test_shard_weights_are_balanced_despite_skew_and_nulls(spark, split_everything):
    records = [
        (n, *(("hot", 5) if n % 2 else (f"s{n % 9}", n % 20))) for n in range(400)
    ]
    records += [(None, None, None), (7, "hot", 5)] * 3
    input_df = with_conflicting_columns(
        frame(spark, records, "doc_id bigint, source string, bytes int")
    )
    sharded_rows = rows(
        assign_shards(input_df, ["source", "bytes"], 6, F.col("bytes"), cell_bits=3)
    )
    assert [row[:-3] for row in sharded_rows] == in_order(
        (*record, *CONFLICTING_COLUMNS) for record in records
    )
    assert (
        len(
            shard_sizes(
                [(shard, slot, index) for *_, index, shard, slot in sharded_rows]
            )
        )
        == 6
    )
    weights = [
        sum(row[2] or 1 for row in sharded_rows if row[-2] == shard)
        for shard in range(6)
    ]
    assert all(abs(weight - sum(weights) / 6) < 20 for weight in weights)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    records = [(n, rng.randrange(1000), rng.randrange(1000) ** 2) for n in range(4000)]
    points_df = frame(spark, records, "doc_id bigint, x int, y int")
    write_shards(
        assign_shards(points_df, ["x", "y"], 64, cell_bits=5), str(tmp_path / "out")
    )
    row_groups = {
        path: pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("out/*/*.parquet")
    }
    assert sum(group.num_rows for group in row_groups.values()) == len(records)
    for column, value in ((1, 310), (2, 690**2)):
        stats_by_path = {
            path: group.column(column).statistics for path, group in row_groups.items()
        }
        assert (
            len(
                {
                    path.parent
                    for path, stats in stats_by_path.items()
                    if stats.min <= value <= stats.max
                }
            )
            <= 16
        )


def reference_hilbert_index(x: int, y: int, side: int) -> int:
    """Compute the 2D Hilbert index as the quadrant offset plus the index within the rotated quadrant."""
    if side == 1:
        return 0
    half = side // 2
    is_right = x >= half
    is_upper = y >= half
    x = x % half
    y = y % half
    if not is_upper:
        x, y = (half - 1 - y, half - 1 - x) if is_right else (y, x)
    return (3 * is_right ^ is_upper) * half**2 + reference_hilbert_index(x, y, half)


def test_shards_match_reference_quantise_sort_and_split(spark):
    rng = random.Random(0)
    records = [(n, rng.choice("aaaabcdefgh"), rng.randrange(50)) for n in range(128)]

    def quantise(record, axis):
        count_below = sum(other[axis] < record[axis] for other in records)
        count_at_or_below = sum(other[axis] <= record[axis] for other in records)
        return (count_below + count_at_or_below) * 8 // (2 * len(records))

    curve = sorted(
        (reference_hilbert_index(quantise(r, 1), quantise(r, 2), 8), r[0])
        for r in records
    )
    shards = [rank * 5 // len(records) for rank in range(len(records))]
    input_df = frame(spark, records, "doc_id bigint, lang string, size int")
    sharded_df = assign_shards(input_df, ["lang", "size"], 5, cell_bits=3)
    assert rows(sharded_df.select("curve_index", "doc_id", "shard", "slot")) == [
        (*point, shard, rank - shards.index(shard))
        for rank, (point, shard) in enumerate(zip(curve, shards))
    ]


def test_empty_sharded_output_is_readable(spark, tmp_path):
    sharded_df = assign_shards(frame(spark, [], "doc_id bigint, size int"), ["size"], 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (stored_df.count(), set(stored_df.columns)) == (0, set(sharded_df.columns))
