"""UTC time bucketing that uses integer arithmetic to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.integers import floor_div

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US


def epoch_hour(ts: Column) -> Column:
    return floor_div(F.unix_micros(ts), HOUR_US)


def hour_start(hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return F.timestamp_micros(hour.cast("bigint") * HOUR_US)


def epoch_day(ts: Column) -> Column:
    return floor_div(F.unix_micros(ts), DAY_US).cast("int")
