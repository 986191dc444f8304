"""Batch jobs that process student and room capacity changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import changelog, rooms
from keyloom.sources.schemas import CAPACITY_LOG, STUDENT_LOG
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import read_table, quarantine_rejected, write_table


def type_capacities(
    spark: SparkSession,
    capacities: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse a capacity changelog's values as integers and write the valid records.

    Returns every distinct record with its validation status.
    """
    parsed_df = materialize(
        _read_capacity_changelog(spark, capacities).distinct(), "capacities"
    )
    _quarantine_rejected(parsed_df, quarantine, strict)
    write_table(changelog.accepted(parsed_df), output)
    return parsed_df.select("seq", "room", "capacity", "status")


def current_rooms(spark: SparkSession, students: str, output: str) -> DataFrame:
    """Write each student's current room to a table."""
    return write_table(
        rooms.current_rooms(read_table(spark, students, STUDENT_LOG)), output
    )


def capacity_alerts(
    spark: SparkSession,
    students: str,
    capacities: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill the full history of over-capacity alerts into a table."""
    parsed_df = _read_capacity_changelog(spark, capacities)
    _quarantine_rejected(parsed_df, quarantine, strict)
    student_log_df = read_table(spark, students, STUDENT_LOG)
    alerts_df = rooms.capacity_alerts(student_log_df, changelog.accepted(parsed_df))
    return write_table(alerts_df, output)


def _read_capacity_changelog(spark: SparkSession, path: str) -> DataFrame:
    return changelog.parse_changelog(
        read_table(spark, path, CAPACITY_LOG), "room", "capacity"
    )


def _quarantine_rejected(
    parsed_df: DataFrame, quarantine: str | None, strict: bool
) -> None:
    """Quarantine records with no room or an invalid capacity; only the latter fail strict mode."""
    is_fatal = F.col("status") == "invalid"
    description = "capacities that are not whole numbers"
    quarantine_rejected(
        changelog.rejected(parsed_df).distinct(),
        description,
        quarantine,
        strict,
        is_fatal,
    )
