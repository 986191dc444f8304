"""Jobs that sort and compare the text outputs of other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import UnknownOutputError
from keyloom.operators.outputs import diff_results, sorted_output
from keyloom.sources.catalog import stream_output_table
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import write_table
from keyloom.sources.text import read_raw_lines, write_delimited, write_grouped_lines
from keyloom.sources.versions import ChangeTable


def diff_outputs(
    spark: SparkSession,
    left: str,
    right: str,
    *,
    output: str | None = None,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """List lines whose counts differ between two output directories, regardless of file or order."""
    side_names = (left_name, right_name)
    diff_df = diff_results(
        read_raw_lines(spark, left), read_raw_lines(spark, right), side_names
    )
    return write_table(diff_df, output) if output else diff_df


def outputs_match(
    spark: SparkSession, left: str, right: str, *, output: str | None = None
) -> bool:
    """Check whether two output directories contain the same lines, optionally writing the diff."""
    return diff_outputs(spark, left, right, output=output).isEmpty()


def sort_output(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Globally sort a directory of text files; the output is sorted when read in filename order."""
    numbered_df = materialize(
        sorted_output(read_raw_lines(spark, source), ["line"]), "sorted"
    )
    write_delimited(numbered_df.orderBy("line_no").select("line"), output)
    return numbered_df


def write_sorted_runs(lines_df: DataFrame, output: str) -> DataFrame:
    """Sort ``(run_name, line)`` rows like ``sort_output``, writing one directory per run."""
    numbered_df = materialize(
        sorted_output(lines_df, ["line"], within=["run_name"]), "sorted"
    )
    write_grouped_lines(
        numbered_df.repartitionByRange("run_name", "line_no"), output, "run_name"
    )
    return numbered_df


def export_output(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the current state of any stream's output as a plain table, with changes merged."""
    return write_table(stream_output_table(spark, source).read(), output)


def snapshot_output(spark: SparkSession, source: str) -> None:
    """Compact the changes in a stream's output into a snapshot that later reads start from."""
    table = stream_output_table(spark, source)
    if not isinstance(table, ChangeTable):
        raise UnknownOutputError(f"{source} only grows, and has no changes to merge")
    table.snapshot()
