"""Top-k search by intersection size, where each ``profile`` is a set of column indices.

Candidates are split into blocks, longest profiles first, and searched in progressively larger
batches of blocks, called *waves*. The overlap of two profiles is bounded by the length of the
shorter one. So once a query has k matches, it is compared only with blocks that could still beat
its k-th match (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015). Results are exact. Pruning is most effective when lengths vary widely, and saves
nothing when all profiles are long and have little overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import ceil_div, truncating_div
from keyloom.functions.tiles import best_in_tile
from keyloom.operators.windows import SlicedWindow, top_n_per_group, row_count
from keyloom.settings import TILE_ROWS, setting, task_count
from keyloom.sources.scratch import materialize

# A tile that returns only top-k matches can be this many times wider than an all-pairs tile.
_TOP_TILE_SCALE = 16
# Each wave has this many times as many blocks as all previous waves combined.
_WAVE_GROWTH = 7
# Cap the wave size, because one row per block in a wave is broadcast.
_MAX_WAVE_BLOCKS = 4096


def top_matches_per_profile(
    queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each profile's top ``count`` matches as ``(profile, other, similarity, place)``.

    Ties are broken by ``other``, and candidates with no overlap are excluded.

    ``queries`` has one row per ``profile``. ``candidates`` has one row per ``other``, with its
    ``profile``. Both are read several times and should be materialized.
    """
    spark = candidates.sparkSession
    num_candidates = candidates.count()
    tile_rows = setting(spark, TILE_ROWS)
    width = _TOP_TILE_SCALE * tile_rows
    height = min(width, max(tile_rows, math.ceil(num_candidates / task_count(spark))))
    block = F.col("block")
    candidates = (
        _assign_blocks(candidates, width)
        if num_candidates > width
        else candidates.withColumn("block", F.lit(0))
    )

    def take_top_k(scores: DataFrame) -> DataFrame:
        return top_n_per_group(
            scores, ["profile"], [F.desc("similarity"), "other"], count
        )

    probes = queries.withColumn("block", F.lit(0))
    matches = take_top_k(
        _score_tiles(probes, candidates.filter(block == 0), count, height)
    )
    for wave in _iter_remaining_waves(math.ceil(num_candidates / width)):
        matches = materialize(matches, "best-so-far")
        blocks = candidates.filter(block.between(wave[0], wave[-1]))
        probes = promising_blocks(
            queries, matches.filter(F.col("place") == count), blocks
        )
        matches = take_top_k(
            matches.drop("place").unionByName(
                _score_tiles(probes, blocks, count, height)
            )
        )
    return matches


def promising_blocks(
    queries: DataFrame, kth_matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``(profile, block)`` for each block in a wave that could improve a profile's top k.

    ``kth_matches`` holds the ``other`` and ``similarity`` of each profile's k-th match, if any.
    """
    bounds = candidates.groupBy("block").agg(
        F.max(F.array_size("profile")).alias("longest"), F.min("other").alias("first")
    )
    bounds = materialize(bounds, "block-bounds")
    block_ids = F.sequence(
        *map(F.lit, bounds.agg(F.min("block"), F.max("block")).first())
    )
    upper_bound = F.least(F.array_size("profile"), "longest")
    cutoff = F.coalesce("similarity", F.lit(0))
    return (
        queries.join(kth_matches, "profile", "left")
        .withColumn("block", F.explode(block_ids))
        .join(F.broadcast(bounds), "block")
        .filter(
            (upper_bound > cutoff)
            | ((upper_bound == cutoff) & (F.col("first") < F.col("other")))
        )
        .select("profile", "block")
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Assign each candidate a ``block``, ordering by descending profile length, then ``other``."""
    df = candidates.withColumn("shortness", -F.array_size("profile"))
    ranked = SlicedWindow.fit(df, [], ["shortness", "other"]).scan(
        df, {"number": row_count()}
    )
    block = truncating_div(F.col("number") - 1, block_size).alias("block")
    return materialize(ranked.select("profile", "other", block), "blocks")


def _iter_remaining_waves(num_blocks: int) -> Iterator[range]:
    start = 1
    while start < num_blocks:
        stop = min(num_blocks, start + min(_WAVE_GROWTH * start, _MAX_WAVE_BLOCKS))
        yield range(start, stop)
        start = stop


def _score_tiles(
    probes: DataFrame, candidates: DataFrame, count: int, height: int
) -> DataFrame:
    """Return each probe's top matches in its block, replicating it once per ``height`` probes."""
    replica_counts = probes.groupBy("block").agg(
        ceil_div(F.count("*"), height).alias("copies")
    )
    replica_counts = F.broadcast(replica_counts)
    salted_probes = probes.join(replica_counts, "block").select(
        "block", F.pmod(F.xxhash64("profile"), "copies").alias("copy"), "profile"
    )
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
    replicated = (
        candidates.join(replica_counts, "block")
        .withColumn("copy", salts)
        .drop("copies")
    )
    id_type = candidates.schema["other"].dataType.simpleString()
    return (
        salted_probes.unionByName(replicated, allowMissingColumns=True)
        .repartition(task_count(candidates.sparkSession), "block", "copy")
        .groupBy("block", "copy")
        .applyInArrow(
            lambda tile: best_in_tile(tile, count),
            f"profile array<int>, other {id_type}, similarity bigint",
        )
    )
