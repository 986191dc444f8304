"""Incremental connected components over a stream of edge files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.components import (
    connected_components,
    contract_edges,
    deduplicate_edges,
    relabel,
    label_new_vertices,
)
from keyloom.sources.graphs import parse_edges
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable
from keyloom.streaming.job import StatefulJob
from keyloom.streaming.state import GroupedState, KeyedState

_LABELS_SCHEMA = "vertex bigint, component bigint"


class _ComponentMergeStream(StatefulJob):
    """Publishes labels for new vertices and for components that were merged into another.

    Vertex lookups use the ``labels`` table written by the downstream query, so each batch waits
    for that query to catch up.
    """

    def __init__(self, spark: SparkSession, labels: str, state_dir: str):
        super().__init__(
            AppendTable(spark, f"{state_dir}/log", f"{_LABELS_SCHEMA}, is_new boolean"),
            state_dir,
        )
        self.labels = KeyedState(spark, labels, _LABELS_SCHEMA, ["vertex"])

    def parts(self, lines: DataFrame) -> Sequence[DataFrame]:
        edges = parse_edges(lines)
        endpoints = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
        return edges, self.labels.recall(endpoints)

    def apply(
        self, batch_id: int, edges: DataFrame, existing_labels: DataFrame
    ) -> None:
        edges = materialize(deduplicate_edges(edges).drop("copies"), "new-edges")
        merged_components = connected_components(
            contract_edges(edges, existing_labels)
        ).filter("vertex != component")
        new_vertices = label_new_vertices(edges, existing_labels).select(
            "vertex", F.lit(True).alias("is_new")
        )
        merges = new_vertices.join(merged_components, "vertex", "full").fillna(
            {"is_new": False}
        )
        merges = merges.withColumn("component", F.coalesce("component", "vertex"))
        self.output.append(merges, batch_id)
        self.wait_for_downstream()


class ComponentsStream(StatefulJob):
    """Maintains each vertex's component label without retaining edges, writing only changes."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        merge_job = _ComponentMergeStream(spark, output, f"{state_dir}/merges")
        super().__init__(merge_job.labels.changes, state_dir, merge_job)
        self.members = GroupedState(
            spark, f"{state_dir}/members", _LABELS_SCHEMA, ["component"]
        )

    def parts(self, merges: DataFrame) -> Sequence[DataFrame]:
        # Replaced component labels are never reused, so the lookup matches only current rows.
        merged_components = merges.filter(~F.col("is_new")).select(
            F.col("vertex").alias("component")
        )
        return merges, self.members.recall(merged_components)

    def apply(self, batch_id: int, merges: DataFrame, members: DataFrame) -> None:
        relabeled_members = relabel(
            members, "component", merges.filter(~F.col("is_new"))
        )
        changed_labels = relabeled_members.unionByName(
            merges.filter("is_new").drop("is_new")
        )
        self.members.add(self.output.append(changed_labels, batch_id), batch_id)
