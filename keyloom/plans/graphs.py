"""Queries over the edge list in ``edge_lines`` and the labelings in ``label_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs import graphs as jobs
from keyloom.jobs.outputs import write_sorted_runs
from keyloom.operators import bridges, components, forest, labelings
from keyloom.sources.exports import export_lines, export_runs
from keyloom.sources.graphs import validate_pair_lines, parse_edges, parse_labels
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import load
from keyloom.sources.text import read_grouped_lines
from keyloom.streaming.graphs import ComponentsStream
from keyloom.streaming.replay import TableReplayer

# The run in ``label_lines`` that all other runs are compared against.
BASELINE_RUN = "baseline"


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct undirected edges from the edge files, with their occurrence counts."""
    scratch = ScratchDirectory(spark, "edges")
    input_path = export_lines(load(spark, data_dir, "edge_lines"), scratch)
    return jobs.load_edges(
        spark, input_path, scratch.path("table"), quarantine=scratch.path("quarantine")
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex in the edge files with the smallest vertex in its connected component."""
    scratch = ScratchDirectory(spark, "components")
    input_path = export_lines(load(spark, data_dir, "edge_lines"), scratch)
    return jobs.connected_components(
        spark, input_path, scratch.path("labels"), quarantine=scratch.path("quarantine")
    )


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's vertex, edge and cycle counts and its highest-degree vertex."""
    return components.component_summary(
        parse_edges(load(spark, data_dir, "edge_lines"))
    )


def spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning forest from the edges that first connected two components."""
    return forest.spanning_forest(parse_edges(load(spark, data_dir, "edge_lines")))


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges whose removal splits a component, with the number of vertices disconnected."""
    return bridges.bridge_edges(parse_edges(load(spark, data_dir, "edge_lines")))


def incremental_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edges into the baseline labeling and return the updated labels."""
    scratch = ScratchDirectory(spark, "labels")
    baseline = load(spark, data_dir, "label_lines").filter(
        F.col("run_name") == BASELINE_RUN
    )
    jobs.load_labels(
        spark, export_lines(baseline, scratch, "baseline"), scratch.path("table")
    )
    edges_path = export_lines(load(spark, data_dir, "edge_lines"), scratch, "edges")
    return jobs.merge_edges(spark, edges_path, scratch.path("table"))


def stream_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update component labels incrementally as edge files arrive."""
    with TableReplayer(
        [load(spark, data_dir, "edge_lines")], "line_id", as_text=True
    ) as replayer:
        return replayer.feed(ComponentsStream.in_scratch(spark))


def read_component_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vertex and label from every valid line in each run's label files."""
    return parse_labels(_load_label_files(spark, data_dir))


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel every group in each run with its smallest vertex."""
    labels = parse_labels(load(spark, data_dir, "label_lines"))
    return labelings.canonical_labels(labels, within=["run_name"])


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every labeled group in pages of 1,000."""
    labels = parse_labels(load(spark, data_dir, "label_lines"))
    pages = labelings.component_members(labels, within=["run_name"])
    return pages.withColumn(
        "members", F.array_join(F.col("members").cast("array<string>"), ",")
    )


def compare_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's label files match the baseline's, up to relabeling."""
    lines = _load_label_files(spark, data_dir)
    return labelings.compare_partitions(parse_labels(lines), lines, BASELINE_RUN)


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the baseline by counting vertex pairs and split and merged groups."""
    lines = load(spark, data_dir, "label_lines")
    return labelings.partition_agreement(parse_labels(lines), lines, BASELINE_RUN)


def sorted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each run's lines globally so that runs can be compared line by line."""
    output_path = ScratchDirectory(spark, "sorted").path("runs")
    return write_sorted_runs(load(spark, data_dir, "label_lines"), output_path)


def _load_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = ScratchDirectory(spark, "labelings")
    input_path = export_runs(load(spark, data_dir, "label_lines"), scratch)
    return validate_pair_lines(
        read_grouped_lines(spark, input_path, "run_name"), scratch.path("quarantine")
    )
