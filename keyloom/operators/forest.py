"""Find the edges in an edge list that first connected two components.

These form the minimum spanning forest weighted by ``line_id``, computed with Borůvka's algorithm:
each vertex selects its earliest edge, the resulting trees are contracted, and the vertex count at
least halves. Before each pass, tasks drop edges that close a cycle within their own chunk (Lattanzi
et al., "Filtering: a Method for Solving Graph Problems in MapReduce", 2011).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import ConvergenceError
from keyloom.functions.chunk_graphs import local_forest
from keyloom.operators.components import (
    MAX_PASSES,
    connected_components,
    contract_edges,
)
from keyloom.settings import CHUNK_ROWS, setting, max_rows_per_task
from keyloom.sources.scratch import ScratchDirectory, materialize


def spanning_forest(edges: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Return ``(line_id, src, dst)`` for the minimum spanning forest weighted by ``line_id``.

    Raises ``ConvergenceError`` if the forest has not converged after ``max_passes``.
    """
    spark = edges.sparkSession
    drop_cycles = functools.partial(local_forest, chunk_rows=setting(spark, CHUNK_ROWS))
    with ScratchDirectory(spark, "forest") as scratch:
        graph = original_graph = scratch.store(_deduplicate_edges(edges))
        forest_parts = []
        max_local_edges = min(
            max_rows_per_task(spark, original_graph.count()), setting(spark, CHUNK_ROWS)
        )
        for _ in range(max_passes):
            graph = scratch.store(graph.mapInArrow(drop_cycles, original_graph.schema))
            if forest_parts and graph.count() <= max_local_edges:
                # The remaining edges fit in one chunk, so its local spanning forest is exact.
                forest_parts.append(
                    graph.coalesce(1).mapInArrow(drop_cycles, original_graph.schema)
                )
                break
            forest_parts.append(scratch.store(_earliest_edge_of_each_vertex(graph)))
            graph = _deduplicate_edges(
                contract_edges(graph, connected_components(forest_parts[-1]))
            )
        else:
            raise ConvergenceError(f"trees are still merging after {max_passes} passes")
        line_ids = functools.reduce(
            DataFrame.union, (part.select("line_id") for part in forest_parts)
        )
        return materialize(
            original_graph.join(line_ids, "line_id", "left_semi"), "forest-edges"
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.min("line_id").alias("line_id"))
    )


def _earliest_edge_of_each_vertex(graph: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (
        graph.select(
            "line_id", F.inline(F.array(F.struct("src", "dst"), reversed_edge))
        )
        .groupBy("src")
        .agg(F.min_by("dst", "line_id").alias("dst"), F.min("line_id").alias("line_id"))
    )
