"""Connected components of an undirected graph given as ``(src, dst)`` edges.

The graph is contracted in passes (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018). Each pass ranks the vertices by a reseeded hash and merges each one
into its lowest-ranked neighbour, or an even lower-ranked vertex reachable within a chunk of edges.
This shrinks even a sorted path by a constant factor, so the number of passes is logarithmic in the
size of the largest component regardless of its diameter, and each pass runs on a smaller graph.
Adjacency lists are never collected, so a high-degree vertex is just an aggregation key.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import ConvergenceError
from keyloom.functions.chunk_graphs import local_leaders
from keyloom.operators.labelings import canonical_labels
from keyloom.operators.skew import SaltedJoin, lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, lowest
from keyloom.settings import CHUNK_ROWS, setting, max_rows_per_task
from keyloom.sources.scratch import ScratchDirectory, materialize

MAX_PASSES = 100


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return one row per undirected edge, with ``src <= dst`` and its row count in ``copies``."""
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return edges.groupBy(*endpoints).agg(F.count("*").alias("copies"))


def connected_components(edges: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Return ``(vertex, component)`` per endpoint, labeling each component by its smallest vertex.

    Raises ``ConvergenceError`` if the labels have not converged after ``max_passes``.
    """
    spark = edges.sparkSession
    with ScratchDirectory(spark, "contraction") as scratch:
        stars = scratch.store(_build_local_stars(edges, seed=0))
        label_mappings, max_edges = [], stars.count()
        rows_per_task = max_rows_per_task(spark, max_edges)
        for pass_number in range(1, max_passes + 1):
            leaders = stars.groupBy("vertex").agg(
                F.min_by("leader", "rank").alias("component")
            )
            label_mappings.append(scratch.store(leaders))
            star_edges = (
                stars.filter("vertex != leader")
                .select("vertex", "leader")
                .toDF("src", "dst")
            )
            contracted = deduplicate_edges(
                contract_edges(star_edges, label_mappings[-1], at_most=max_edges)
            )
            contracted = scratch.store(contracted.drop("copies"))
            if not (edge_count := contracted.count()):
                break
            # Coalesce as the graph shrinks: local contraction is only effective on large chunks.
            stars = scratch.store(
                _build_local_stars(
                    contracted.coalesce(edge_count // rows_per_task + 1),
                    seed=pass_number,
                )
            )
            if pass_number < max_passes and edge_count < min(
                rows_per_task, setting(spark, CHUNK_ROWS)
            ):
                # The remaining edges fit in one chunk, so each star is a complete component.
                label_mappings.append(
                    stars.select("vertex", F.col("leader").alias("component"))
                )
                break
            max_edges = 2 * edge_count
        else:
            raise ConvergenceError(
                f"components are still merging after {max_passes} passes"
            )

        # Compose the mappings in reverse, smallest first, so that each is joined only once.
        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            labels = scratch.store(relabel(mapping, "component", labels))
        with_min_vertex = SlicedWindow.fit(labels, ["component"], ["vertex"]).scan(
            labels, {"smallest": lowest("vertex", Frame.WHOLE)}
        )
        return materialize(
            with_min_vertex.select("vertex", F.col("smallest").alias("component")),
            "labels",
        )


def relabel(
    df: DataFrame, vertex_col: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Map each vertex in ``vertex_col`` to its component, leaving unlabeled vertices unchanged."""
    return _relabel(
        df, SaltedJoin.fit(df if like is None else like, [vertex_col]), labels
    )


def contract_edges(
    edges: DataFrame, labels: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Replace each endpoint with its component and drop the resulting self-loops.

    A single sample detects hot keys for both endpoints. Pass ``at_most``, an upper bound on the
    number of edges, to avoid counting them.
    """
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    hot_keys = SaltedJoin.fit(
        endpoints, ["vertex"], None if at_most is None else 2 * at_most
    ).hot_keys
    # Keep the original src so rows stay distinct and the second join can salt a hot key's edges.
    src_relabeled = _relabel(
        edges.withColumn("_origin", F.col("src")),
        SaltedJoin(("src",), hot_keys),
        labels,
    )
    relabeled = _relabel(src_relabeled, SaltedJoin(("dst",), hot_keys), labels)
    return relabeled.filter(F.col("src") != F.col("dst")).drop("_origin")


def get_vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def label_new_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the unlabeled endpoints, each assigned to a singleton component."""
    new_vertices = get_vertices(edges).join(labels, "vertex", "left_anti")
    return new_vertices.withColumn("component", F.col("vertex"))


def incremental_components(
    labels: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Merge new edges into an existing labeling and return ``(vertex, component, is_new)``.

    The original edges are not needed. Labels may be arbitrary, and a vertex with two labels merges
    both components. Existing components are contracted to single vertices, so the graph to solve
    is no larger than the set of new edges.
    """
    edges = materialize(deduplicate_edges(edges).drop("copies"), "new-edges")
    memberships = materialize(canonical_labels(labels).drop("old_label"), "memberships")
    existing_labels = materialize(
        memberships.groupBy("vertex").agg(
            F.min("component").alias("component"), F.count("*").alias("groups")
        ),
        "known",
    )
    shared_vertices = existing_labels.filter(F.col("groups") > 1).select(
        "vertex", F.col("component").alias("src")
    )
    overlap_edges = lookup_join(memberships, shared_vertices, ["vertex"]).select(
        "src", F.col("component").alias("dst")
    )
    component_edges = contract_edges(edges, existing_labels).unionByName(overlap_edges)
    merged_labels = connected_components(component_edges, max_passes)
    vertices = existing_labels.select(
        "vertex", "component", F.lit(False).alias("is_new")
    ).unionByName(
        label_new_vertices(edges, existing_labels).withColumn("is_new", F.lit(True))
    )
    return relabel(vertices, "component", merged_labels, like=existing_labels)


def component_summary(edges: DataFrame) -> DataFrame:
    """Count vertices, distinct edges and independent cycles per component, and find its hub.

    The ``hub`` is the vertex with the highest degree.
    """
    graph = materialize(deduplicate_edges(edges), "edges")
    degrees = (
        graph.filter(F.col("src") != F.col("dst"))
        .select(F.explode(F.array("src", "dst")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count("*").alias("degree"))
    )
    edge_count = F.shiftright(F.sum("degree"), 1)
    return (
        connected_components(graph)
        .join(degrees, "vertex", "left")
        .fillna({"degree": 0})
        .groupBy("component")
        .agg(
            F.count("*").alias("vertices"),
            edge_count.alias("edges"),
            (edge_count - F.count("*") + 1).alias("cycles"),
            F.max("degree").alias("max_degree"),
            F.min_by("vertex", F.struct(-F.col("degree"), "vertex")).alias("hub"),
        )
    )


def _relabel(df: DataFrame, salted_join: SaltedJoin, labels: DataFrame) -> DataFrame:
    (join_key,) = salted_join.keys
    label_lookup = labels.select(
        F.col("vertex").alias(join_key), F.col("component").alias("_label")
    )
    return (
        salted_join.join(df, label_lookup, "left")
        .withColumn(join_key, F.coalesce("_label", join_key))
        .select(*df.columns)
    )


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each chunk of edges with an edge from every vertex to its lowest-ranked ``leader``."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    find_leaders = functools.partial(
        local_leaders, chunk_rows=setting(edges.sparkSession, CHUNK_ROWS)
    )
    return (
        edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
        .withColumns(ranks)
        .mapInArrow(find_leaders, "vertex bigint, leader bigint, rank bigint")
    )
