"""Read edge lists and component labels from text files with two numbers per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parsing import (
    is_malformed_pair,
    is_number_pair,
    parse_number_pair,
)
from keyloom.sources.tables import quarantine_rejected
from keyloom.sources.text import read_lines


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src`` and ``dst`` with ``src <= dst``, dropping invalid lines."""
    edges = _parse_pairs(lines, "src", "dst")
    return edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``vertex`` and ``component``, dropping invalid lines."""
    return _parse_pairs(lines, "vertex", "component")


def read_edge_list(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``(src, dst)`` edges. Malformed non-blank lines go to ``quarantine_path``, if set."""
    return parse_edges(
        validate_pair_lines(read_lines(spark, path), quarantine_path, strict)
    )


def read_component_labels(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``(vertex, component)`` labels with the same validation as ``read_edge_list``."""
    return parse_labels(
        validate_pair_lines(read_lines(spark, path), quarantine_path, strict)
    )


def validate_pair_lines(
    lines: DataFrame, quarantine_path: str | None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines and return ``lines`` unchanged for parsing."""
    malformed = lines.filter(is_malformed_pair(F.col("line")))
    quarantine_rejected(
        malformed, "lines that are not two numbers", quarantine_path, strict
    )
    return lines


def _parse_pairs(lines: DataFrame, first_col: str, second_col: str) -> DataFrame:
    line = F.col("line")
    parsed_cols = dict(zip((first_col, second_col), parse_number_pair(line)))
    return lines.filter(is_number_pair(line)).withColumns(parsed_cols).drop("line")
