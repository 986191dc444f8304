"""Jobs that process edge lists and connected component labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import components
from keyloom.operators.labelings import compare_partitions
from keyloom.sources.catalog import label_table
from keyloom.sources.graphs import read_component_labels, read_edge_list
from keyloom.sources.tables import write_table
from keyloom.sources.text import write_delimited


def load_edges(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load edge-list files into a table of deduplicated undirected edges."""
    edges_df = read_edge_list(spark, source, quarantine, strict)
    return write_table(components.deduplicate_edges(edges_df), output)


def connected_components(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute connected components from edge-list files and write 'vertex component' lines."""
    labels_df = components.connected_components(
        read_edge_list(spark, source, quarantine, strict)
    )
    write_delimited(labels_df, output, sep=" ")
    return labels_df


def labelings_match(
    spark: SparkSession,
    left: str,
    right: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> bool:
    """Check whether two sets of label files define the same components, up to relabeling."""

    def read_run_labels(run_name: str, path: str) -> DataFrame:
        labels_df = read_component_labels(
            spark, path, quarantine and f"{quarantine}/{run_name}", strict
        )
        return labels_df.withColumn("run_name", F.lit(run_name))

    runs_df = spark.range(1).select(F.lit("right").alias("run_name"))
    combined_df = read_run_labels("left", left).unionByName(
        read_run_labels("right", right)
    )
    return compare_partitions(combined_df, runs_df, baseline="left").first().equivalent


def load_labels(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load label files as the next version of a label table."""
    labels_df = read_component_labels(spark, source, quarantine, strict).distinct()
    return label_table(spark, table).publish(labels_df)


def merge_edges(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge edge-list files into a label table and publish the next version."""
    target_table = label_table(spark, table)
    edges_df = read_edge_list(spark, source, quarantine, strict)
    return target_table.publish(
        components.incremental_components(target_table.read(), edges_df)
    )
