"""Operations that apply to any keyed log whose records are ordered by ``seq``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.parsing import parse_integer
from keyloom.operators.windows import Frame, SlicedWindow, highest, nearest, row_count

# A record first removes its key from the old value's group, then adds it to the new value's group.
REMOVAL_STEP, ADDITION_STEP = 0, 1


def get_latest_records(
    log: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest value and ``seq`` per key, including tombstones. Supports streaming."""
    return log.groupBy(*keys).agg(
        F.max_by(value_col, "seq").alias(value_col), F.max("seq").alias("seq")
    )


def latest_by_key(log: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compact a log to the latest record per key, dropping keys whose latest value is null."""
    return get_latest_records(log, keys, value_col).filter(F.col(value_col).isNotNull())


def with_previous(log: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Deduplicate records and add each key's ``previous`` value, which is null after a deletion."""
    records = log.select("seq", *keys, value_col)
    return (
        SlicedWindow.fit(records, keys, ["seq"])
        .scan(
            records,
            {"previous": nearest(F.struct(value_col), Frame.BEFORE)},
            distinct=True,
        )
        .withColumn("previous", F.col("previous")[value_col])
    )


def with_previous_incremental(
    state: DataFrame, batch: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Apply ``with_previous`` to a batch, continuing from the latest record per key in ``state``.

    A record at or below its key's stored ``seq`` is a duplicate or a late arrival, and is
    flagged ``is_old``. All columns of the batch are preserved.
    """
    records = state.select(
        "seq", *keys, value_col, F.lit(True).alias("is_stored")
    ).unionByName(batch.withColumn("is_stored", F.lit(False)), allowMissingColumns=True)
    window_aggs = {
        "previous": nearest(F.struct(value_col), Frame.BEFORE),
        "stored_seq": highest(F.when(F.col("is_stored"), F.col("seq")), Frame.WHOLE),
    }
    is_old = F.coalesce(F.col("seq") <= F.col("stored_seq"), F.lit(False))
    return (
        SlicedWindow.fit(batch, keys, ["seq"], then_by=["is_stored"])
        .scan(records, window_aggs, distinct=True)
        .filter(~F.col("is_stored"))
        .select(
            *batch.columns,
            F.col("previous")[value_col].alias("previous"),
            is_old.alias("is_old"),
        )
    )


def is_strictly_newer(
    batch: DataFrame, state: DataFrame, watermark_col: str = "seq"
) -> bool:
    """Return whether every ``seq`` in the batch exceeds every high-water mark in ``state``."""
    combined = batch.select("seq").unionByName(
        state.select(F.col(watermark_col).alias("mark")), True
    )
    return not combined.agg(F.min("seq") <= F.max("mark")).first()[0]


def assign_sequence_numbers(
    records: DataFrame, arrival_col: str, after: int
) -> DataFrame:
    """Assign a global ``seq`` above ``after`` to each record with a non-null ``arrival_col``.

    Records are ordered by timestamp, topic, partition and offset. The running maximum timestamp
    of each partition is used, so out-of-order timestamps never reorder records within a partition.
    """
    position_cols = ["topic", "partition", "offset"]
    arrivals = records.filter(F.col(arrival_col).isNotNull()).select(
        "*", f"{arrival_col}.*"
    )
    timestamped = SlicedWindow.fit(arrivals, position_cols[:2], position_cols[2:]).scan(
        arrivals, {"time": highest("timestamp")}
    )
    ranked = SlicedWindow.fit(timestamped, [], ["time", *position_cols]).scan(
        timestamped, {"number": row_count()}
    )
    sequenced = ranked.withColumn("seq", after + F.col("number")).select(
        *records.columns
    )
    return records.filter(F.col(arrival_col).isNull()).union(sequenced)


def rekey_changes(records: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Re-key records by value, with a ``delta`` of -1 for ``previous`` and +1 for the new value.

    Both steps are emitted even when the value is unchanged.
    """

    def build_change(step: int, group: Column, delta: int) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            group.alias(value_col),
            F.lit(delta).alias("delta"),
        )

    steps = F.array(
        build_change(REMOVAL_STEP, F.col("previous"), -1),
        build_change(ADDITION_STEP, F.col(value_col), 1),
    )
    return (
        records.select("seq", key_col, F.inline(steps))
        .filter(F.col(value_col).isNotNull())
        .select("seq", "step", value_col, key_col, "delta")
    )


def parse_changelog(
    log: DataFrame, key_col: str, value_col: str, integer_type: str = "bigint"
) -> DataFrame:
    """Parse ``value_col`` as an integer, keep the raw value as ``text``, and add a ``status``.

    The status is ``no_key``, ``deleted`` for a null value, ``set``, or ``invalid`` for text that is
    not an integer. The parsed value is null unless the status is ``set``.
    """
    raw_value = F.col(value_col)
    parsed_value = parse_integer(raw_value, integer_type)
    status = (
        F.when(F.col(key_col).isNull(), "no_key")
        .when(raw_value.isNull(), "deleted")
        .when(parsed_value.isNotNull(), "set")
        .otherwise("invalid")
    )
    valid_value = F.when(F.col(key_col).isNotNull(), parsed_value)
    return log.withColumns(
        {value_col: valid_value, "status": status, "text": raw_value}
    )


def accepted(parsed_log: DataFrame) -> DataFrame:
    """Return the records of a parsed changelog that set or delete a value."""
    return parsed_log.filter(F.col("status").isin("set", "deleted")).drop(
        "status", "text"
    )


def rejected(parsed_log: DataFrame) -> DataFrame:
    """Return the records of a parsed changelog with a null key or an invalid value."""
    return parsed_log.filter(F.col("status").isin("no_key", "invalid"))
