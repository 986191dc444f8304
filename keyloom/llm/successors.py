"""Pair each document with its successor without sorting the corpus in a single partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.operators.windows import SliceBoundaries
from keyloom.settings import task_count
from keyloom.sources.scratch import materialize

# Processing one document costs about as much as this many rows in an ordinary window.
_DOCUMENT_COST = 500


def with_successors(docs: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``derived`` columns and a ``next`` struct for each row.

    ``next`` holds the following row's text and derived columns. Rows are ordered by ID and then by
    text, with null IDs first and null texts treated as empty. The last row wraps around to the
    first. The derived columns are computed once per row.
    """
    slice_window = Window.partitionBy("_slice").orderBy("is_guest", "doc_id", "text")
    return (
        _partition_with_overlap(corpus.select_texts(docs))
        .withColumns(dict(derived))
        .withColumn("next", F.lead(F.struct("text", *derived)).over(slice_window))
        .filter(~F.col("is_guest"))
        .drop("_slice", "is_guest")
    )


def _partition_with_overlap(texts: DataFrame) -> DataFrame:
    """Partition by ``doc_id`` range, adding the next range's first row, flagged ``is_guest``."""
    boundaries = SliceBoundaries.find(texts, [], ["doc_id"], _DOCUMENT_COST)
    sliced = (
        boundaries.number_slices(texts)
        if boundaries
        else texts.withColumn("_slice", F.lit(0))
    )
    first_row = F.min(F.struct("doc_id", "text"))
    first_rows = materialize(
        sliced.groupBy("_slice").agg(first_row.alias("row")), "first-rows"
    )
    # Unpartitioned windows are safe here because there are at most ``MAX_SLICES`` ranges. The last
    # range wraps around to the first.
    previous_slice = F.coalesce(
        F.lag("_slice").over(Window.orderBy("_slice")),
        F.max("_slice").over(Window.partitionBy()),
    )
    overlap_rows = first_rows.join(
        first_rows.select("_slice", previous_slice.alias("host")), "_slice"
    )
    return (
        sliced.withColumn("is_guest", F.lit(False))
        .union(overlap_rows.select("row.*", "host", F.lit(True)))
        .repartition(task_count(texts.sparkSession), "_slice")
    )
