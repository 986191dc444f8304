"""Find bridges: edges whose removal would split a connected component.

Only spanning forest edges can be bridges. Each non-tree edge gets a 128-bit hash, which is XORed
into both endpoints. The XOR over a subtree is then zero exactly when no non-tree edge leaves it,
with a false positive probability of 2**-128 (Pritchard and Thurimella, "Fast Computation of Small
Cuts via Cycle Space Sampling", 2011). A subtree is a contiguous range of its tree's Euler tour.
Suffix sums along the tours use list contraction (Miller and Reif, "Parallel Tree Contraction and
Its Application", 1985), whose work is linear in the number of arcs regardless of tree depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.chunk_graphs import tour_sums
from keyloom.operators.components import connected_components, deduplicate_edges
from keyloom.operators.forest import spanning_forest
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, lowest, nearest
from keyloom.settings import max_rows_per_task
from keyloom.sources.scratch import ScratchDirectory, materialize

_ENDPOINT_COLUMNS = ["src", "dst"]
_HALVES = ("high", "low")


def bridge_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, cut_off)`` per bridge; ``cut_off`` is its smaller side's vertex count.

    ``edges`` has ``line_id``, ``src`` and ``dst``. Duplicate and reversed rows count as one edge.
    """
    forest = spanning_forest(edges).select(*_ENDPOINT_COLUMNS)
    component_labels = connected_components(forest)
    non_tree_edges = (
        deduplicate_edges(edges)
        .select(*_ENDPOINT_COLUMNS)
        .join(forest, _ENDPOINT_COLUMNS, "left_anti")
    )
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(half), *_ENDPOINT_COLUMNS)).alias(half)
        for half in _HALVES
    )
    vertex_hashes = (
        non_tree_edges.withColumn("vertex", F.explode(F.array(*_ENDPOINT_COLUMNS)))
        .groupBy("vertex")
        .agg(*hash_aggs)
    )
    vertices = component_labels.join(vertex_hashes, "vertex", "left").fillna(0)
    component_sizes = component_labels.groupBy("component").count()
    with ScratchDirectory(edges.sparkSession, "tours") as scratch:
        subtrees = (
            _compute_suffix_sums(
                scratch.store(_build_euler_tours(forest, vertices)), scratch
            )
            .groupBy(
                F.least(*_ENDPOINT_COLUMNS).alias("src"),
                F.greatest(*_ENDPOINT_COLUMNS).alias("dst"),
            )
            .agg(
                (F.max("vertices") - F.min("vertices")).alias("below"),
                *(F.bit_xor(half).alias(half) for half in _HALVES),
            )
        )
        bridges = subtrees.filter("high = 0 AND low = 0").join(
            component_labels, F.col("src") == F.col("vertex")
        )
        smaller_side_size = F.least("below", F.col("count") - F.col("below")).alias(
            "cut_off"
        )
        bridges_with_sizes = lookup_join(
            bridges, component_sizes, ["component"], like=component_labels
        )
        return materialize(
            bridges_with_sizes.select(*_ENDPOINT_COLUMNS, smaller_side_size), "bridges"
        )


def _build_euler_tours(forest: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return both arcs of each edge with the ``next`` arc in a tour ending at the smallest vertex.

    Each vertex's count and hashes are assigned to the arc that enters it from its last neighbour.
    The final arc points to a self-loop, which no forest contains, so ``next`` values are unique.
    """
    arcs = forest.union(forest.select("dst", "src"))
    adjacency_df = SlicedWindow.fit(arcs, ["dst"], ["src"]).scan(
        arcs,
        {"onward": nearest("src", Frame.AFTER), "first": lowest("src", Frame.WHOLE)},
    )
    adjacency_df = lookup_join(
        adjacency_df, vertices.withColumnRenamed("vertex", "dst"), ["dst"], like=arcs
    )
    is_last_neighbour = F.col("onward").isNull()
    wraparound_dst = F.when(F.col("dst") != F.col("component"), F.col("first"))
    next_arc = F.struct(
        F.col("dst").alias("src"),
        F.coalesce("onward", wraparound_dst, "dst").alias("dst"),
    )
    return adjacency_df.select(
        "component",
        *_ENDPOINT_COLUMNS,
        next_arc.alias("next"),
        is_last_neighbour.cast("bigint").alias("vertices"),
        *(
            F.when(is_last_neighbour, F.col(half)).otherwise(0).alias(half)
            for half in _HALVES
        ),
    )


def _compute_suffix_sums(arcs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Compute suffix sums of vertex counts and suffix XORs of hashes along each tour.

    While any tour is too long for one task, about a quarter of the arcs, no two adjacent, are merged
    into their predecessors. They are restored in reverse order once the remaining arcs are summed.
    """
    rows_per_task = max_rows_per_task(arcs.sparkSession, arcs.count())
    removed_by_round = []
    while True:
        tour_stats = (
            arcs.groupBy("component").count().agg(F.sum("count"), F.max("count"))
        )
        total_arcs, max_tour_length = tour_stats.fillna(0).first()
        if max_tour_length <= rows_per_task:
            break
        seed = len(removed_by_round)
        should_remove = _deterministic_coin_flip(
            F.struct(*_ENDPOINT_COLUMNS), seed
        ) & ~_deterministic_coin_flip(F.col("next"), seed)
        removed_by_round.append(arcs.filter(should_remove))
        arcs = scratch.store(
            _jump_pointers(arcs.filter(~should_remove), over=removed_by_round[-1])
        )

    tour_buckets = arcs.groupBy(
        F.pmod(F.xxhash64("component"), 4 * total_arcs // rows_per_task + 1)
    )
    suffix_sums = scratch.store(tour_buckets.applyInArrow(tour_sums, arcs.schema))
    for removed_arcs in reversed(removed_by_round):
        suffix_sums = suffix_sums.union(
            scratch.store(_jump_pointers(removed_arcs, over=suffix_sums))
        )
    return suffix_sums


def _deterministic_coin_flip(arc: Column, seed: int) -> Column:
    """Hash the arc and seed to a pseudorandom boolean, so task retries give the same result."""
    return F.xxhash64(F.lit(seed), arc.src, arc.dst) < 0


def _jump_pointers(arcs: DataFrame, over: DataFrame) -> DataFrame:
    """For arcs with a successor in ``over``, accumulate its values and copy its ``next`` pointer."""
    successor = F.col("ahead")
    successor_values = {
        name: F.coalesce(successor[name], F.lit(0)) for name in ("vertices", *_HALVES)
    }
    updated_columns = {
        "next": F.coalesce(successor.next, "next"),
        "vertices": F.col("vertices") + successor_values["vertices"],
        **{half: F.col(half).bitwiseXOR(successor_values[half]) for half in _HALVES},
    }
    successor_lookup = over.select(
        F.struct(*_ENDPOINT_COLUMNS).alias("next"), F.struct("*").alias("ahead")
    )
    return (
        arcs.join(successor_lookup, "next", "left")
        .withColumns(updated_columns)
        .select(*arcs.columns)
    )
