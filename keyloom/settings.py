"""Session settings for tuning partitioning and storage. None of them affects results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Hot key threshold: a key with fewer rows than this is never split.
MIN_HOT_ROWS = "spark.keyloom.minHotRows"
# Rows per side of each tile in a many-to-many join or matrix multiplication.
TILE_ROWS = "spark.keyloom.tileRows"
# Maximum number of edges or matrix entries that a task holds in memory at once.
CHUNK_ROWS = "spark.keyloom.chunkRows"
# Approximate maximum rows per task for a shuffle whose size is known in advance.
TASK_ROWS = "spark.keyloom.taskRows"
# All-pairs output is compressed if its plain text would exceed this many bytes.
PLAIN_PAIR_BYTES = "spark.keyloom.plainPairBytes"

_DEFAULTS = {
    MIN_HOT_ROWS: 50_000,
    TILE_ROWS: 512,
    CHUNK_ROWS: 1_000_000,
    TASK_ROWS: 500_000,
    PLAIN_PAIR_BYTES: 256 * 2**20,
}


def setting(spark: SparkSession, name: str) -> int:
    value = int(spark.conf.get(name, str(_DEFAULTS[name])))
    if value < 1:
        raise ValueError(f"{name} must be positive")
    return value


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that respects ``TASK_ROWS`` and is a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * setting(spark, TASK_ROWS))))


def max_rows_per_task(spark: SparkSession, initial_row_count: int) -> int:
    """Return the per-task row limit for a shrinking table, given its initial row count.

    The limit is the initial rows per core, capped at ``CHUNK_ROWS`` but at least ``MIN_HOT_ROWS``.
    """
    rows_per_core = initial_row_count // spark.sparkContext.defaultParallelism
    return max(
        setting(spark, MIN_HOT_ROWS), min(rows_per_core, setting(spark, CHUNK_ROWS))
    )
