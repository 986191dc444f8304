"""Parse rating matrix lines ``title,r1,...,rN``, where a cell's position is the user id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.parsing import parse_integer

_MAX_SLICE_LENGTH = 2**31 - 2


def extract_title(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def extract_cells(line: Column) -> Column:
    """Return all cells, including trailing empty ones, or an empty array if there is no comma."""
    return F.slice(F.split(line, ",", -1), 2, _MAX_SLICE_LENGTH)


def rating_of(cell: Column) -> Column:
    """Parse the cell as a 32-bit integer, returning null if it is empty or invalid."""
    return parse_integer(cell, "int")


def count_non_empty_cells(cells: Column) -> Column:
    return F.size(F.array_remove(cells, ""))


def count_invalid_cells(cells: Column) -> Column:
    """Count the non-empty cells that cannot be parsed as a rating."""
    return F.size(
        F.filter(F.array_remove(cells, ""), lambda cell: rating_of(cell).isNull())
    )
