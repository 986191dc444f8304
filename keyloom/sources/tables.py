"""Read and write plain Parquet tables, and quarantine rejected input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from keyloom.errors import MalformedInputError
from keyloom.sources import schemas
from keyloom.sources.files import replacing

_MIN_SPLIT_BYTES = 4 * 2**20
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data directory."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate (file size for a scan) without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to yield one input split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = 0
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of modification time.

    Each micro-batch reads all new files, or about ``batch_bytes`` if set, deferring the rest.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_table(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int = 0
) -> DataFrame:
    return create_file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to ``path``, replacing any existing output, and return a scan of the result."""
    spark = df.sparkSession
    with replacing(spark, path) as write_path:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(write_path)
    return spark.read.schema(df.schema).parquet(path)


def quarantine_rejected(
    rejected_df: DataFrame,
    description: str,
    quarantine_path: str | None,
    strict: bool,
    is_fatal: Column | str = "true",
) -> None:
    """Write rejected rows to ``quarantine_path``, if set. In strict mode, raise on fatal rows."""
    if quarantine_path:
        rejected_df = write_table(rejected_df, quarantine_path)
    if strict and not rejected_df.filter(is_fatal).isEmpty():
        path_hint = f"; see {quarantine_path}" if quarantine_path else ""
        raise MalformedInputError(f"the input holds {description}{path_hint}")
