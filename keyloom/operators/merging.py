"""Merge the student and capacity changelogs into one log, with ``log_name`` marking the source."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.windows import SlicedWindow, row_count, total
from keyloom.sources.schemas import CAPACITY, LOGS, STUDENT


def union_keyed_logs(students: DataFrame, capacities: DataFrame) -> DataFrame:
    """Union the keyed records of both logs. Supports streaming DataFrames."""
    combined = union_with_log_name(students, capacities)
    return combined.select(
        "log_name", "seq", "ts", "key", F.col("value").cast("string")
    )


def union_with_log_name(students: DataFrame, capacities: DataFrame) -> DataFrame:
    return students.withColumn("log_name", F.lit(STUDENT)).unionByName(
        capacities.withColumn("log_name", F.lit(CAPACITY)), allowMissingColumns=True
    )


def assign_merge_order(records: DataFrame) -> DataFrame:
    """Deduplicate records and add a 1-based ``place`` by ``seq``, student records first on ties."""
    with_tiebreaker = records.withColumn("_yields", F.col("log_name") != STUDENT)
    window = SlicedWindow.fit(with_tiebreaker, [], ["seq"], then_by=["_yields"])
    return window.scan(with_tiebreaker, {"place": row_count()}, distinct=True).drop(
        "_yields"
    )


def get_release_watermark(
    latest_seqs: Mapping[str, int], closed_logs: Collection[str]
) -> int | None:
    """Return the highest ``seq`` that no future record from an open log can precede.

    ``latest_seqs`` maps each log to the ``seq`` it has reached.
    """
    open_seqs = [latest_seqs.get(log) for log in LOGS if log not in closed_logs]
    if not open_seqs:
        return max(latest_seqs.values(), default=None)
    return None if None in open_seqs else min(open_seqs)


def is_record_line() -> Column:
    return F.col("line").contains(",")


def number_lines(lines: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Parse ``key,value`` lines from both logs into sequentially numbered records.

    ``offsets`` maps each log to its number of existing records, from which numbering continues.

    Each line is split at its first comma and is not trimmed or unquoted. Lines are ordered by
    ``file`` name, with the capacity file first on ties, and then by ``position``. ``seq`` numbers
    them across both logs and ``place`` within each log.
    """
    aggs = {log: total((F.col("log_name") == log).cast("int")) for log in LOGS}
    with_counts = SlicedWindow.fit(lines, [], ["file", "log_name", "position"]).scan(
        lines, aggs
    )
    student_count, capacity_count = (offsets[log] + F.col(log) for log in LOGS)
    fields = F.split("line", ",", 2)
    return with_counts.select(
        "log_name",
        (student_count + capacity_count).alias("seq"),
        "ts",
        fields[0].alias("key"),
        fields[1].alias("value"),
        F.when(F.col("log_name") == STUDENT, student_count)
        .otherwise(capacity_count)
        .alias("place"),
    )
