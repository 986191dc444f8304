"""Key-value store workload estimates that avoid shuffling every distinct key."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.clock import epoch_day

# Expected sample count for a key exactly at the share threshold. Keys with at least half this
# count become candidates, so the probability of missing a hot key is below exp(-30).
_EXPECTED_IN_SAMPLE = 256


def hot_keys(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``(kv_key, calls)`` for keys that account for at least ``share`` of the rows.

    A fixed-size sample selects at most ``4 / share`` candidate keys, and a second pass counts only
    those. Reported counts are therefore exact.
    """
    keys = log.select("kv_key")
    total_calls = max(keys.count(), 1)
    fraction = min(1.0, _EXPECTED_IN_SAMPLE / (total_calls * share))
    candidates = (
        keys.sample(fraction, seed=0)
        .groupBy("kv_key")
        .count()
        .filter(F.col("count") >= total_calls * share * fraction / 2)
        .orderBy(F.desc("count"))
        .limit(math.ceil(4 / share))
    )
    return (
        keys.join(F.broadcast(candidates), "kv_key", "left_semi")
        .groupBy("kv_key")
        .agg(F.count("*").alias("calls"))
        .filter(F.col("calls") / total_calls >= share)
    )


def working_set(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct key counts for each UTC day.

    Keys are aggregated into one HyperLogLog sketch of ``2 ** precision`` registers per day, with a
    standard error of 0.8% by default. The windows process only one row per calendar day.
    """
    day_window = Window.orderBy("day")

    def estimate_distinct_keys(frame_start: int) -> Column:
        window = day_window.rangeBetween(frame_start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    # Hash the keys because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("kv_key"), precision)
    return (
        log.groupBy(epoch_day(F.col("ts")).alias("day"))
        .agg(sketch.alias("sketch"))
        .select(
            F.date_from_unix_date("day").alias("log_date"),
            F.hll_sketch_estimate("sketch").alias("day_keys"),
            estimate_distinct_keys(-6).alias("week_keys"),
            estimate_distinct_keys(Window.unboundedPreceding).alias("total_keys"),
        )
    )
