"""Sort and compare job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import repeat_rows
from keyloom.operators.windows import SlicedWindow, total


def sorted_output(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Assign a 1-based ``line_no`` in sort order, either globally or per ``within`` group.

    Duplicate rows are counted before the sort and expanded after it, so neither a large group nor a
    heavily duplicated row is processed by a single task.
    """
    columns = [*within, *order_by]
    counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    cumulative = SlicedWindow.fit(df, within, order_by).scan(
        counts, {"_last": total("_copies")}
    )
    line_no = (F.col("_last") - F.col("_copy")).alias("line_no")
    return repeat_rows(cumulative, "_copies", "_copy").select(
        *within, line_no, *order_by
    )


def diff_results(
    left: DataFrame, right: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Compare two results as multisets using a single aggregation.

    Returns each row whose counts differ, with the ``side`` that has more occurrences and the count
    difference as ``surplus``.
    """
    columns = left.columns
    count_diff = F.col("_balance")
    return (
        left.withColumn("_balance", F.lit(1))
        .unionByName(right.withColumn("_balance", F.lit(-1)))
        .groupBy(*columns)
        .agg(F.sum(count_diff).alias("_balance"))
        .filter(count_diff != 0)
        .select(
            *columns,
            F.when(count_diff > 0, labels[0]).otherwise(labels[1]).alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )
