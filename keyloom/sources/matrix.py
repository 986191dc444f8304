"""Read rating matrix files: lines of ``title,r1,...,rN`` with no header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.cells import count_invalid_cells, extract_cells, extract_title
from keyloom.sources.tables import quarantine_rejected
from keyloom.sources.text import read_lines


def parse_matrix(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``title`` and a ``cells`` array, preserving other columns."""
    line = F.col("line")
    return lines.withColumns(
        {"title": extract_title(line), "cells": extract_cells(line)}
    ).drop("line")


def parse_and_validate_matrix(
    lines: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse every line. Lines with invalid ratings are also copied to ``quarantine_path``."""
    invalid_lines = lines.filter(count_invalid_cells(extract_cells(F.col("line"))) > 0)
    quarantine_rejected(
        invalid_lines, "cells that are not ratings", quarantine_path, strict
    )
    return parse_matrix(lines)


def read_rating_matrix(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read each line of the matrix files as ``(title, cells)``, regardless of its cell count."""
    return parse_and_validate_matrix(read_lines(spark, path), quarantine_path, strict)
