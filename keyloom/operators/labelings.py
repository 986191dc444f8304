"""Vertex labelings: ``(vertex, component)`` rows in which a label is an arbitrary group id.

``within`` lists the columns that distinguish multiple labelings in one DataFrame. A vertex with
multiple labels belongs to each of those groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import ceil_div, truncating_div
from keyloom.operators.windows import Frame, SlicedWindow, lowest, row_count
from keyloom.sources.scratch import materialize


def canonical_labels(labels: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Relabel each group with its smallest vertex, keeping the original label as ``old_label``."""
    members = labels.select(*within, "vertex", F.col("component").alias("old_label"))
    group_window = SlicedWindow.fit(members, [*within, "old_label"], ["vertex"])
    return group_window.scan(
        members, {"component": lowest("vertex", Frame.WHOLE)}, distinct=True
    )


def component_members(
    labels: DataFrame, within: Sequence[str] = (), page_size: int = 1_000
) -> DataFrame:
    """Return each group's sorted ``members``, paginated to bound the row size for large groups."""
    group_cols = [*within, "component"]
    members = labels.select(*group_cols, "vertex")
    page_no = ceil_div(F.col("place"), page_size).cast("int")
    return (
        SlicedWindow.fit(members, group_cols, ["vertex"])
        .scan(
            members,
            {"place": row_count(), "group_size": row_count(Frame.WHOLE)},
            distinct=True,
        )
        .groupBy(*group_cols, page_no.alias("page_no"), "group_size")
        .agg(F.sort_array(F.collect_list("vertex")).alias("members"))
    )


def compare_partitions(labels: DataFrame, runs: DataFrame, baseline: str) -> DataFrame:
    """Check whether each run groups the vertices the same way as the baseline, up to relabeling.

    Both DataFrames have a ``run_name``. A vertex matches if it has one label in each labeling and
    both groups have the same smallest vertex; any other vertex in either labeling is a mismatch.
    """
    unique_component = F.when(F.count("*") == 1, F.min("component"))
    vertices = materialize(
        canonical_labels(labels, ["run_name"])
        .groupBy("run_name", "vertex")
        .agg(unique_component.alias("component")),
        "vertices",
    )
    expected = _get_baseline_labels(vertices, baseline).withColumn(
        "in_baseline", F.lit(True)
    )
    counts = (
        vertices.filter(F.col("run_name") != baseline)
        .join(expected, "vertex", "left")
        .groupBy("run_name")
        .agg(
            F.count_if(F.col("in_baseline").isNull()).alias("extra"),
            F.count_if(F.col("component") == F.col("expected")).alias("matches"),
        )
    )
    union_size = F.col("extra") + expected.count()
    return _fill_missing_runs(runs, baseline, counts).select(
        "run_name",
        union_size.alias("vertices"),
        (union_size - F.col("matches")).alias("mismatches"),
        (union_size == F.col("matches")).alias("equivalent"),
    )


def partition_agreement(labels: DataFrame, runs: DataFrame, baseline: str) -> DataFrame:
    """Count the vertex pairs each run shares with the baseline and the groups it splits or merges.

    Only vertices with exactly one label in both labelings are included. Pairs are never enumerated;
    their counts are derived from the sizes of the groups and their intersections.
    """
    single_label_vertices = (
        labels.groupBy("run_name", "vertex")
        .agg(F.min("component").alias("component"), F.max("component").alias("highest"))
        .filter(F.col("component") == F.col("highest"))
    )
    intersections = materialize(
        single_label_vertices.filter(F.col("run_name") != baseline)
        .join(_get_baseline_labels(single_label_vertices, baseline), "vertex")
        .groupBy("run_name", "expected", "component")
        .agg(F.count("*").alias("size")),
        "intersections",
    )

    def summarize_groups(
        label_col: str, pair_count_col: str, split_count_col: str
    ) -> DataFrame:
        return (
            intersections.groupBy("run_name", label_col)
            .agg(F.sum("size").alias("size"), F.count("*").alias("parts"))
            .groupBy("run_name")
            .agg(
                _count_pairs().alias(pair_count_col),
                F.count_if(F.col("parts") > 1).alias(split_count_col),
            )
        )

    counts = (
        intersections.groupBy("run_name")
        .agg(_count_pairs().alias("shared_pairs"))
        .join(
            summarize_groups("expected", "baseline_pairs", "split_groups"), "run_name"
        )
        .join(summarize_groups("component", "run_pairs", "merged_groups"), "run_name")
    )
    return _fill_missing_runs(runs, baseline, counts).select(
        "run_name",
        "baseline_pairs",
        "run_pairs",
        "shared_pairs",
        "split_groups",
        "merged_groups",
    )


def _get_baseline_labels(vertices: DataFrame, baseline: str) -> DataFrame:
    return vertices.filter(F.col("run_name") == baseline).select(
        "vertex", F.col("component").alias("expected")
    )


def _fill_missing_runs(runs: DataFrame, baseline: str, counts: DataFrame) -> DataFrame:
    """Return ``counts`` for every non-baseline run, filling missing runs with zeros."""
    other_runs = (
        runs.select("run_name").filter(F.col("run_name") != baseline).distinct()
    )
    return other_runs.join(counts, "run_name", "left").fillna(0)


def _count_pairs() -> Column:
    size = F.col("size").cast("decimal(18, 0)")
    return truncating_div(F.sum(size * (size - 1)), 2)
