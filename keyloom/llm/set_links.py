"""Exact connected components of sets, linked by a Jaccard threshold within each neighbourhood.

Sets are compared in tiles of bounded size, and a tile emits at most one edge per set rather than
all matching pairs. Nearly every neighbourhood fits in one tile. In larger ones, each set is encoded
as its *diff*: its symmetric difference from the *template*, the shingles found in most of the sets.
Two sets have the same symmetric difference as their diffs, and near-duplicates have small diffs.
The sets are hash-partitioned into blocks and linked in three steps:

1. Sets whose diffs are small enough to guarantee a match are linked without any comparison.
2. Each block is compared together with the most central neighbours of its sets.
3. A set is sent to the tile that its block shares with another only if a prefix filter on the
   diffs finds a candidate match there that is not yet in its component. The filter has no false
   negatives (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Among many copies of a template, the few that share an edit are scattered across different blocks.
The last step repartitions such a group (a ``circle``) into dedicated blocks, so a set is shuffled
once per edit rather than once per copy that shares the edit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.chunk_graphs import compute_component_labels
from keyloom.operators.components import connected_components
from keyloom.operators.skew import SaltedJoin, lookup_join, tiled_join
from keyloom.settings import CHUNK_ROWS, TILE_ROWS, setting
from keyloom.sources.scratch import materialize

_SHINGLES_PER_PRODUCT = 4096


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` ID and the block count ``blocks`` to ``(vertex, size, neighbourhood)``."""
    num_blocks = _blocks_needed(members.sparkSession).alias("blocks")
    block_counts = members.groupBy("neighbourhood").agg(num_blocks)
    block = _block_id("neighbourhood", "blocks")
    return lookup_join(members, block_counts, ["neighbourhood"]).withColumn(
        "block", block
    )


def find_linked_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(vertex, component)``, linking sets with Jaccard similarity of at least ``percent``.

    ``sets`` must be materialized rows from ``assign_blocks`` with their distinct ``shingles``. A
    component's ID is its smallest vertex. A vertex missing from the result is its own component ID.
    """
    single_block_sets = sets.filter(F.col("blocks") == 1).withColumnRenamed(
        "block", "tile"
    )
    labels = _tile_links(single_block_sets, percent).toDF("vertex", "component")
    multi_block_sets = sets.filter(F.col("blocks") > 1)
    if not multi_block_sets.isEmpty():
        labels = labels.union(_link_large_neighbourhoods(multi_block_sets, percent))
    return materialize(labels, "linked-sets")


def _blocks_needed(spark: SparkSession) -> Column:
    """Return an aggregate for the number of blocks required, based on set count and ``size``."""
    size_fraction = F.col("size") / setting(spark, CHUNK_ROWS)
    return F.ceil(
        F.sum(F.greatest(size_fraction, F.lit(1 / setting(spark, TILE_ROWS))))
    )


def _block_id(group_col: str, num_blocks_col: str, offset: int = 0) -> Column:
    """Return the ID of a set's block within its group, shifted cyclically by ``offset`` blocks."""
    return F.xxhash64(
        group_col,
        (F.pmod(F.xxhash64("vertex"), num_blocks_col) + offset) % F.col(num_blocks_col),
    )


def _group_fingerprint() -> Column:
    """Return an order-independent aggregate hash of a group of distinct vertices."""
    return F.bit_xor(F.xxhash64("vertex"))


def _link_large_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    def compute_edges(tile_assignments: DataFrame) -> DataFrame:
        tile_sets = lookup_join(
            tile_assignments, sets.select("vertex", "shingles"), ["vertex"]
        )
        return materialize(_tile_links(tile_sets, percent), "links")

    diffs = materialize(_diff_against_templates(sets, percent), "differences")
    entries = materialize(_build_prefix_index(diffs, percent), "prefixes")
    by_token = SaltedJoin.fit(entries, ["token"])
    centre_edges = compute_edges(
        materialize(_with_centres(entries, by_token), "visits")
    )
    labels = connected_components(
        centre_edges.union(_find_guaranteed_links(diffs.drop("shingles")))
    )
    labelled = entries.join(labels, "vertex", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "vertex"))
    tile_assignments = materialize(_open_tiles(labelled, by_token), "visits")
    if tile_assignments.isEmpty():
        return labels
    return connected_components(compute_edges(tile_assignments).union(labels))


def _diff_against_templates(sets: DataFrame, percent: int) -> DataFrame:
    """Replace each set's ``shingles`` with its diff from the template, and add ``need``.

    ``need`` is the set's scaled contribution to the required overlap: two sets match if and only if
    their ``need`` values sum to at most ``2 * (100 + percent)`` times the overlap of their diffs. A
    template is smaller than twice the average set, and the total size of the diffs never exceeds
    that of the sets.
    """
    member_counts = sets.groupBy("neighbourhood").agg(F.count("*").alias("members"))
    occurrences = sets.select("neighbourhood", F.explode("shingles").alias("shingle"))
    shingle_counts = (
        occurrences.groupBy("neighbourhood", "shingle")
        .count()
        .filter(F.col("count") > 1)
    )
    templates = (
        lookup_join(shingle_counts, member_counts, ["neighbourhood"], like=sets)
        .filter(2 * F.col("count") > F.col("members"))
        .groupBy("neighbourhood")
        .agg(F.collect_list("shingle").alias("template"))
    )
    with_templates = lookup_join(
        sets, materialize(templates, "templates"), ["neighbourhood"], "left"
    )
    template = F.coalesce("template", F.array())
    diff = F.concat(
        F.array_except("shingles", template), F.array_except(template, "shingles")
    )
    required_overlap = (100 + percent) * F.size("shingles").cast("bigint") - (
        100 - percent
    ) * F.col("size")
    return (
        with_templates.withColumn("shingles", diff)
        .withColumn("need", required_overlap)
        .drop("template")
    )


def _find_guaranteed_links(sets: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` edges that hold regardless of how much the diffs overlap.

    Each edge points to the set with the lowest ``need`` in the neighbourhood. Any two sets that
    match despite having disjoint diffs both get such an edge.
    """
    min_need = F.min(F.struct("need", "vertex")).alias("least")
    return (
        lookup_join(
            sets, sets.groupBy("neighbourhood").agg(min_need), ["neighbourhood"]
        )
        .filter(F.col("need") + F.col("least.need") <= 0)
        .select(F.col("vertex").alias("src"), F.col("least.vertex").alias("dst"))
    )


def _build_prefix_index(diffs: DataFrame, percent: int) -> DataFrame:
    """Return a row per set and diff ``token`` that could be the rarest one shared with a match.

    A token represents all shingles that occur in exactly the same diffs, such as those of one edit.
    If it is the rarest shared token, the overlap is bounded by the number of shingles from that
    token onward, in ascending frequency order. ``reach`` is the largest ``need`` that another set
    can have and still match with that overlap.
    """
    occurrences = diffs.select("*", F.explode("shingles").alias("shingle")).select(
        F.xxhash64("neighbourhood", "shingle").alias("shingle"), "vertex"
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("*").alias("sets"), _group_fingerprint().alias("token")
    )
    frequency_window = Window.partitionBy("vertex").orderBy(F.desc("sets"), "token")
    distance = F.size("shingles").alias("distance")
    return (
        lookup_join(occurrences, shingle_stats.filter(F.col("sets") > 1), ["shingle"])
        .groupBy("vertex", "token", "sets")
        .count()
        .withColumn("overlap", F.sum("count").over(frequency_window))
        .join(
            diffs.select("vertex", "block", "blocks", "size", "need", distance),
            "vertex",
        )
        .filter(
            percent * (F.col("distance") - F.col("overlap"))
            <= (100 - percent) * F.col("size")
        )
        .withColumn("reach", 2 * (100 + percent) * F.col("overlap") - F.col("need"))
        .drop("sets", "count", "overlap", "distance")
    )


def _with_centres(entries: DataFrame, by_token: SaltedJoin) -> DataFrame:
    """Return ``(tile, vertex)`` rows that assign each block's sets and their centres to one tile.

    A set's centre is the set with the highest ``reach / size`` for its most frequent token.
    """
    centrality = F.struct(F.col("reach") / F.col("size"), "vertex")
    centres = entries.groupBy("token").agg(
        F.max_by("vertex", centrality).alias("centre"), F.count("*").alias("sets")
    )
    return (
        by_token.join(entries, centres)
        .groupBy("vertex", F.col("block").alias("tile"))
        .agg(F.max_by("centre", F.struct("sets", "token")).alias("centre"))
        .select("tile", F.explode(F.array("vertex", "centre")).alias("vertex"))
        .distinct()
    )


def _open_tiles(entries: DataFrame, by_token: SaltedJoin) -> DataFrame:
    """Return ``(tile, vertex)`` for each set and block whose comparison could merge components.

    Entries in a token's largest component are never matched with one another, only with the rest.
    """
    largest_components = (
        entries.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    # Each side joins its negation: the largest component (1) with the rest (-1), and the rest with
    # itself (0).
    sides = F.when(F.col("component") == F.col("largest"), F.lit([1])).otherwise(
        F.lit([-1, 0])
    )
    probes = by_token.join(entries, largest_components).select(
        *entries.columns, F.explode(sides).alias("side")
    )
    probes = materialize(probes, "seekers")

    def aggregate_match_bounds(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("token", (-F.col("side")).alias("side"), *keys).agg(
            F.min("need").alias("least_need"),
            F.max("reach").alias("most_reach"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            ),
        )

    is_candidate = (
        (F.col("least_need") <= F.col("reach"))
        & (F.col("need") <= F.col("most_reach"))
        & ~F.col("only").eqNullSafe(F.col("component"))
    )
    candidates = lookup_join(
        probes, aggregate_match_bounds(probes), ["token", "side"]
    ).filter(is_candidate)
    candidates = materialize(candidates.select(*probes.columns), "seekers")
    if candidates.isEmpty():
        return candidates.select(F.col("block").alias("tile"), "vertex")
    candidates = materialize(_regroup_by_token(candidates), "seekers")
    block_bounds = materialize(
        aggregate_match_bounds(candidates.withColumnRenamed("block", "other"), "other"),
        "blocks",
    )
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    # Sets in the same block have already been compared, unless regrouping created the block. In
    # that case they are compared in the tile it shares with the next block.
    other_block = F.coalesce(F.nullif("other", "block"), "next_block")
    comparisons = tiled_join(candidates, block_bounds, ["token", "side"]).filter(
        is_candidate
    )
    comparisons = comparisons.withColumn("other", other_block).dropna(subset="other")
    return comparisons.select(tile.alias("tile"), "vertex").distinct()


def _regroup_by_token(candidates: DataFrame) -> DataFrame:
    """Reassign materialized entries to blocks dedicated to their token, where that is cheaper.

    Tokens that occur in exactly the same sets form one group, identified by ``circle``. Each set
    accepts its groups, smallest first, while their cumulative block count stays below that of its
    neighbourhood. A group is reassigned only if all its sets accept it, so it always uses a single
    partitioning scheme and any two of its sets can be compared. ``next_block`` is null for entries
    that are not reassigned.
    """
    members = candidates.select("token", "vertex", "size").distinct()
    num_blocks = _blocks_needed(candidates.sparkSession).alias("parts")
    token_groups = members.groupBy("token").agg(
        _group_fingerprint().alias("circle"), num_blocks
    )
    with_groups = materialize(
        lookup_join(candidates, token_groups, ["token"]), "circles"
    )
    cumulative_blocks = F.sum("parts").over(
        Window.partitionBy("vertex").orderBy("parts", "circle")
    )
    regroup_flags = (
        with_groups.select("vertex", "blocks", "circle", "parts")
        .distinct()
        .withColumn("affordable", cumulative_blocks < F.col("blocks"))
        .groupBy("circle")
        .agg(F.bool_and("affordable").alias("regrouped"))
    )
    new_block, next_block = (
        F.when(F.col("regrouped"), _block_id("circle", "parts", offset))
        for offset in (0, 1)
    )
    reassigned = lookup_join(with_groups, regroup_flags, ["circle"]).withColumn(
        "block", F.coalesce(new_block, "block")
    )
    return reassigned.select(*candidates.columns, next_block.alias("next_block"))


def _tile_links(visitors: DataFrame, percent: int) -> DataFrame:
    """Return ``(src, dst)`` edges from each set to its component's smallest vertex, per tile."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        vertices = tile["vertex"].to_numpy()
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        overlaps = _compute_intersection_sizes(sets.flatten().to_numpy(), sizes)
        adjacency = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
        roots = vertices[
            compute_component_labels(
                len(sizes), np.array(np.nonzero(np.triu(adjacency, 1)))
            )
        ]
        is_non_root = roots != vertices
        return pa.table({"src": vertices[is_non_root], "dst": roots[is_non_root]})

    tiles = visitors.select("tile", "vertex", "shingles").groupBy("tile")
    return tiles.applyInArrow(compute_tile_edges, "src bigint, dst bigint")


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    shingle_indices = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    split_points = np.flatnonzero(np.diff(shingle_indices // _SHINGLES_PER_PRODUCT)) + 1
    for rows, columns in zip(
        np.split(set_indices, split_points),
        np.split(shingle_indices % _SHINGLES_PER_PRODUCT, split_points),
    ):
        incidence = np.zeros((len(sizes), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
