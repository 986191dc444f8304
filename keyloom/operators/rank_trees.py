"""Radix trees that count the values above a threshold in a growing set without a full scan.

Each ``owner`` has a tree with one level per byte of a 64-bit integer. A node covers the values
that start with its ``prefix`` and stores their counts by next byte. An insert or a rank query
touches only the eight nodes on the value's path. Input values are ``(owner, number)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import INT64_MIN

NODE_KEYS = ["owner", "level", "prefix"]
NODE_SCHEMA = "owner bigint, level int, prefix bigint, counts array<struct<byte: int, count: bigint>>"


def paths(numbers: DataFrame) -> DataFrame:
    """Return the ``NODE_KEYS`` and next ``byte`` along each number's path. Supports streaming."""
    # Flip the sign bit so that unsigned byte order matches signed numeric order.
    sortable_bits = F.col("number").bitwiseXOR(INT64_MIN)
    bits_by_level = F.array(
        *(F.shiftrightunsigned(sortable_bits, 8 * level) for level in range(8))
    )
    return (
        numbers.toDF("owner", "number")
        .select("owner", F.posexplode(bits_by_level).alias("level", "bits"))
        .withColumn("prefix", F.shiftrightunsigned("bits", 8))
        .select(*NODE_KEYS, F.col("bits").bitwiseAND(255).cast("int").alias("byte"))
    )


def get_updated_nodes(nodes: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return the nodes created or updated by inserting ``numbers``.

    ``nodes`` must include every existing node on the paths of those numbers.
    """
    increments = paths(numbers).withColumns({"count": F.lit(1), "is_new": F.lit(True)})
    return (
        nodes.select(*NODE_KEYS, F.inline("counts"))
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*NODE_KEYS, "byte")
        .agg(F.sum("count").alias("count"), F.bool_or("is_new").alias("is_new"))
        .groupBy(*NODE_KEYS)
        .agg(F.collect_list(F.struct("byte", "count")), F.bool_or("is_new"))
        .toDF(*NODE_KEYS, "counts", "is_new")
        .filter("is_new")
        .drop("is_new")
    )


def count_above(nodes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return ``(owner, count)`` with the number of values above each owner's threshold.

    Expects one threshold per owner. Owners with no greater values are omitted.
    """
    query_paths = paths(thresholds).withColumnRenamed("byte", "own")
    byte_counts = query_paths.join(nodes, NODE_KEYS).select(
        "owner", "own", F.inline("counts")
    )
    return (
        byte_counts.filter("byte > own")
        .groupBy("owner")
        .agg(F.sum("count").alias("count"))
    )
