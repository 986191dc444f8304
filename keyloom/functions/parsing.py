"""Strict text parsing. Spark's built-in casts trim whitespace, which these formats do not allow."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
# Two unsigned integers, limited to 18 digits so that each fits in a 64-bit integer.
NUMBER_PAIR_PATTERN = r"\A[ \t\r]*+([0-9]{1,18})[ \t\r]++([0-9]{1,18})[ \t\r]*+\z"
BLANK_LINE_PATTERN = r"\A[ \t\r]*+\z"


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow."""
    return F.when(
        (text != "") & text.rlike(INTEGER_PATTERN), text.try_cast(integer_type)
    )


def is_number_pair(line: Column) -> Column:
    return line.rlike(NUMBER_PAIR_PATTERN)


def is_malformed_pair(line: Column) -> Column:
    """Return true if the line is neither a number pair nor blank."""
    return ~is_number_pair(line) & ~line.rlike(BLANK_LINE_PATTERN)


def parse_number_pair(line: Column) -> tuple[Column, Column]:
    """Parse both numbers from a line that satisfies ``is_number_pair``."""
    for whitespace in "\t\r":
        line = F.replace(line, F.lit(whitespace), F.lit(" "))
    first, second = (F.substring_index(F.trim(line), " ", count) for count in (1, -1))
    return first.try_cast("bigint"), second.try_cast("bigint")


def tokens(line: Column, sep: str) -> Column:
    """Split the line on ``sep`` and drop trailing empty tokens.

    An empty line yields one empty token; a line containing only separators yields none.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    trimmed = F.rtrim(line, F.lit(sep))
    return F.when(
        (trimmed != "") | (line == ""), F.split(trimmed, re.escape(sep), -1)
    ).otherwise(F.array().cast("array<string>"))
