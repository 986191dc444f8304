"""Exact 64-bit integer arithmetic. Spark's ``/`` casts to double, which has 53-bit precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for negative and positive infinity in timestamps and sequence numbers.
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide, rounding toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive constant, rounding toward negative infinity."""
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("int")


def ceil_div(count: Column, divisor: int) -> Column:
    """Divide a non-negative count by a positive constant, rounding up."""
    return truncating_div(count + (divisor - 1), divisor)
