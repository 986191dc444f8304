"""Consume the keyed records published by another stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.windows import Frame, SlicedWindow, total
from keyloom.sources.versions import AppendTextTable, AppendTable
from keyloom.streaming.job import StatefulJob


class SubscriberStream(StatefulJob):
    """Export each ``read_output_stream`` record once, with its per-key row number as ``place``.

    The export directory contains a Parquet ``table`` and ``lines`` of ``key,value`` text. Reading
    the text files in filename order yields each key's records in order. Lines are not quoted, and
    a deletion has an empty value.
    """

    has_open_sources = True

    def __init__(self, spark: SparkSession, export_dir: str, state_dir: str):
        schema = "key string, place bigint, value string"
        super().__init__(
            AppendTable(spark, f"{export_dir}/table", schema, ["key"], ["place"]),
            state_dir,
        )
        self.lines = AppendTextTable(spark, f"{export_dir}/lines")

    def parts(self, published_df: DataFrame) -> Sequence[DataFrame]:
        return published_df, published_df.groupBy("key").agg(
            F.count("*").alias("received")
        )

    def apply(self, batch_id: int, records_df: DataFrame, counts_df: DataFrame) -> None:
        # Each key's count includes this batch, so subtract its records to get the starting offset.
        is_record = F.col("received").isNull()
        window_aggs = {
            "earlier": total(F.coalesce("received", F.lit(-1)), Frame.WHOLE),
            "number": total(is_record.cast("int")),
        }
        combined_df = records_df.unionByName(counts_df, allowMissingColumns=True)
        numbered_df = (
            SlicedWindow.fit(records_df, ["key"], ["turn"])
            .scan(combined_df, window_aggs)
            .filter(is_record)
        )
        numbered_df = numbered_df.withColumn(
            "place", F.col("earlier") + F.col("number")
        )
        exported_df = self.output.append(numbered_df, batch_id)
        line = F.concat_ws(",", "key", F.coalesce("value", F.lit(""))).alias("line")
        self.lines.append(exported_df.orderBy("key", "place").select(line), batch_id)
