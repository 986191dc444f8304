"""Read and write changelogs of keyed string records, ``(seq, ts, key, value)``.

A location is a Parquet directory path, ``json:`` followed by a JSON Lines directory path, or
``kafka://servers/topic``. Kafka requires the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyloom.errors import UnknownOutputError
from keyloom.sources.descriptor import OutputDescriptor
from keyloom.sources.files import Folder
from keyloom.sources.numbered_batches import NumberedBatchDataSource
from keyloom.sources.schemas import KEYED_RECORDS, LOGS, MERGED_RECORDS
from keyloom.sources.tables import create_file_stream_reader, stream_table
from keyloom.sources.versions import BATCH_COLUMN

_KAFKA, _JSON = "kafka://", "json:"
_SEQ_HEADER = "seq"
# Column with the timestamp, topic, partition and offset of a Kafka message that has no seq header.
ARRIVAL = "arrival"


def to_keyed_records(log_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Convert a log to keyed string records using the given key and value columns."""
    return log_df.select(
        "seq",
        "ts",
        F.col(key_col).alias("key"),
        F.col(value_col).cast("string").alias("value"),
    )


def read_changelog(
    spark: SparkSession, location: str, batch_bytes: int = 0
) -> DataFrame:
    """Stream a changelog from the beginning. A directory may be another stream's output.

    ``batch_bytes`` limits the micro-batch size for directories; see ``create_file_stream_reader``.
    A JSON record that is malformed or has no ``seq`` fails the query.
    """
    if location.startswith(_JSON):
        reader = create_file_stream_reader(spark, batch_bytes).schema(KEYED_RECORDS)
        seq = F.coalesce("seq", F.raise_error("a JSON record has no seq"))
        return reader.json(location.removeprefix(_JSON), mode="FAILFAST").withColumn(
            "seq", seq
        )
    if not location.startswith(_KAFKA):
        return stream_table(spark, location, KEYED_RECORDS, batch_bytes)
    reader = spark.readStream.format("kafka").options(
        **kafka_options(location, "subscribe")
    )
    return from_kafka(
        reader.options(startingOffsets="earliest", includeHeaders="true").load()
    )


def read_merged_log(spark: SparkSession, path: str) -> list[DataFrame]:
    """Split one ordered log into student and capacity streams that advance together."""
    log_df = stream_table(spark, path, MERGED_RECORDS)
    return [log_df.filter(F.col("log_name") == name).drop("log_name") for name in LOGS]


def read_changelogs(
    spark: SparkSession, student_uri: str, capacity_uri: str
) -> list[DataFrame]:
    """Stream both changelogs. If they share a location, read it as a merged log."""
    if student_uri == capacity_uri:
        return read_merged_log(spark, student_uri)
    return [read_changelog(spark, location) for location in (student_uri, capacity_uri)]


def read_output_stream(
    spark: SparkSession, path: str, from_batch: int | None = None
) -> DataFrame:
    """Read any stream's output as string records ``(key, value, turn)``; ``turn`` is the sort key.

    The output descriptor specifies the source columns. Multiple key or value columns are joined
    with commas, with nulls as empty fields; the result is null if all are null. An output with no
    key raises ``UnknownOutputError``. If ``from_batch`` is set, read from that batch onward using
    ``NumberedBatchDataSource``.
    """
    desc = OutputDescriptor.load(Folder(spark, path))
    if not desc.keys:
        raise UnknownOutputError(f"the rows of {path} have no key")
    return _read_published_rows(
        spark, path, f"{desc.schema}, {BATCH_COLUMN} bigint", from_batch
    ).select(
        _concat_columns(desc.keys).alias("key"),
        _concat_columns(desc.values).alias("value"),
        F.struct(BATCH_COLUMN, *desc.order).alias("turn"),
    )


def write_changelog(
    records: DataFrame, location: str, checkpoint_path: str
) -> DataStreamWriter:
    """Return an append-mode writer for keyed records. The caller sets a trigger and starts it."""
    if location.startswith(_KAFKA):
        writer = to_kafka(records).writeStream.format("kafka")
        writer = writer.options(**kafka_options(location, "topic"))
    else:
        schema = ", ".join(" ".join(column) for column in records.dtypes)
        order_cols = [name for name in ("seq", "step") if name in records.columns]
        desc = OutputDescriptor("append", schema, ["key"], order_cols, ["value"])
        desc.store(Folder(records.sparkSession, location))
        writer = records.writeStream.format("parquet").option("path", location)
    return writer.outputMode("append").option("checkpointLocation", checkpoint_path)


def send_to_kafka(records: DataFrame, location: str) -> None:
    """Publish one batch of keyed records with at-least-once delivery and per-key ordering."""
    messages = to_kafka(partition_and_sort_by_key(records))
    messages.write.format("kafka").options(**kafka_options(location, "topic")).save()


def partition_and_sort_by_key(records: DataFrame) -> DataFrame:
    """Repartition by key and sort each partition, as per-key ordering needs a single producer."""
    order_cols = [name for name in ("key", "seq", "step") if name in records.columns]
    return records.repartition("key").sortWithinPartitions(*order_cols)


def kafka_options(location: str, topic_option: str) -> dict[str, str]:
    servers, _, topic = location.removeprefix(_KAFKA).partition("/")
    if not (location.startswith(_KAFKA) and servers and topic):
        raise ValueError(f"expected kafka://servers/topic, not {location!r}")
    return {"kafka.bootstrap.servers": servers, topic_option: topic}


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to keyed records.

    ``seq`` comes from the ``seq`` header and falls back to the offset, which preserves per-key
    order but gives no ordering across partitions or topics. Records without the header also get an
    ``arrival`` struct, which jobs use as the sort key when merging topics.
    """
    seq_header = F.get(
        F.filter("headers", lambda header: header.key == _SEQ_HEADER), 0
    ).value
    return messages.select(
        F.coalesce(seq_header.cast("string").cast("bigint"), "offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.when(
            seq_header.isNull(), F.struct("timestamp", "topic", "partition", "offset")
        ).alias(ARRIVAL),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert keyed records to Kafka messages, with ``seq`` and ``step`` as headers if present."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in (_SEQ_HEADER, "step")
        if name in records.columns
    ]
    return records.select("key", "value", F.array(headers).alias("headers"))


def _read_published_rows(
    spark: SparkSession, path: str, schema: str, from_batch: int | None
) -> DataFrame:
    if from_batch is None:
        return stream_table(spark, path, schema)
    folder = Folder(spark, path)
    if any(name.startswith("part-") for name in folder.names()):
        raise UnknownOutputError(
            f"{path} is a plain copy, whose batches have no numbers"
        )
    spark.dataSource.register(NumberedBatchDataSource)
    return spark.readStream.load(
        folder.uri(), NumberedBatchDataSource.name(), schema, first=from_batch
    )


def _concat_columns(col_names: Sequence[str]) -> Column:
    string_cols = [F.col(name).cast("string") for name in col_names]
    return F.when(
        F.coalesce(*string_cols).isNotNull(),
        F.array_join(F.array(string_cols), ",", ""),
    )
