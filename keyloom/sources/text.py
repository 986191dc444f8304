"""Read and write line-oriented text files without quoting, escaping or trimming.

A leading U+FEFF is treated as the UTF-8 byte order mark (BOM), not as file content. Content that
starts with that character is therefore written with an extra BOM in front of it.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keyloom.concurrency import run_concurrently
from keyloom.sources.files import Folder, replacing
from keyloom.sources.tables import create_file_stream_reader, read_table

_BOM = "\ufeff"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33
_GROUP_NAMES_PATH = "_groups/names"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,47}\z"
# Hadoop's Zstandard codec requires a native library. Parquet's codec is bundled with Spark.
_ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into a ``line`` column, splitting on LF only."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_raw_lines``, accepting LF or CRLF. The final line ending is optional."""
    return _strip_trailing_cr(read_raw_lines(spark, path))


def stream_lines(spark: SparkSession, path: str, max_batch_bytes: int = 0) -> DataFrame:
    """Stream lines from files arriving in a directory or its subdirectories."""
    return _strip_trailing_cr(
        create_file_stream_reader(spark, max_batch_bytes)
        .text(path, lineSep="\n")
        .toDF("line")
    )


def stream_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream each ``line`` with its relative ``file`` path and file modification time ``ts``."""
    depth = urlparse(Folder(spark, path).uri()).path.rstrip("/").count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return _strip_trailing_cr(
        create_file_stream_reader(spark)
        .text(path, lineSep="\n")
        .select(
            F.col("value").alias("line"),
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "file"
            ),
            F.col("_metadata.file_modification_time").alias("ts"),
            F.col("_metadata.file_block_start").alias("block"),
        )
    )


def with_line_positions(batch_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases within each file of a ``stream_file_lines`` batch.

    The batch must be unshuffled: large files are split into blocks, each read in order by one task.
    """
    position = F.struct("block", F.monotonically_increasing_id().alias("row"))
    return batch_df.withColumn("position", position).drop("block")


def read_grouped_lines(spark: SparkSession, path: str, group_col: str) -> DataFrame:
    """Read ``(group_col, line)`` rows from the partitioned output of ``write_grouped_lines``."""
    if not any(
        name.startswith(f"{group_col}=") for name in Folder(spark, path).names()
    ):
        return read_lines(spark, path).select(F.lit("").alias(group_col), "line")
    raw_df = spark.read.schema(f"value string, {group_col} string").text(
        path, lineSep="\n"
    )
    lines = _strip_trailing_cr(raw_df.toDF("line", "folder"))
    group_names = read_table(
        spark, f"{path}/{_GROUP_NAMES_PATH}", "folder string, name string"
    )
    return lines.join(group_names, "folder").select(
        F.col("name").alias(group_col), "line"
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Parse delimited lines using ``schema``. The last field holds the remainder of the line."""
    fields = F.split("line", re.escape(sep), len(schema))
    return (
        read_raw_lines(spark, path)
        .select(fields.alias("fields"))
        .select(
            *(
                F.get("fields", index).cast(field.dataType).alias(field.name)
                for index, field in enumerate(schema)
            )
        )
    )


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    line_sep: str = "\n",
    compressed: bool = False,
) -> None:
    """Write rows as lines delimited by ``sep``, overwriting any existing output.

    Arrays are flattened and nulls become empty fields. If ``compressed`` is set, the files use
    Zstandard, which Spark decompresses transparently on read.
    """
    fields = [_format_field(df[field.name], field.dataType, sep) for field in df.schema]
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = df.select(
        F.concat_ws(sep, *fields).alias("line"), is_first_row.alias("opens_file")
    )
    line = F.col("line")
    line_with_bom = F.when(
        F.col("opens_file") & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    )
    writer = lines.select(_validate_single_line(line_with_bom.otherwise(line))).write
    with replacing(df.sparkSession, path) as target:
        writer.text(
            target, compression=_ZSTD_CODEC if compressed else None, lineSep=line_sep
        )
        if compressed:
            _rename_zstd_files(Folder(df.sparkSession, target))


def write_single_file(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a small result, such as a total, as one data file."""
    write_delimited(df.repartition(1), path, sep)


def write_grouped_lines(
    lines: DataFrame, path: str, group_col: str, line_sep: str = "\n"
) -> None:
    """Write the ``line`` column partitioned by ``group_col`` and sorted within each file.

    Short, path-safe values name their partition directory directly; others use their SHA-256 hash.
    A hidden lookup table maps directory names back to the original values.
    """
    dir_name = F.when(
        F.col(group_col).rlike(_SAFE_NAME_PATTERN), F.col(group_col)
    ).otherwise(F.sha2(group_col, 256))
    group_names = (
        lines.select(group_col)
        .distinct()
        .select(dir_name, group_col)
        .toDF("folder", "name")
    )
    output_lines = lines.select(dir_name, _validate_single_line(F.col("line"))).toDF(
        group_col, "line"
    )
    starts_with_bom = F.col("line").startswith(_BOM)
    plain_lines = output_lines.where(
        ~starts_with_bom.eqNullSafe(True)
    ).sortWithinPartitions(group_col, "line")
    bom_lines = output_lines.where(starts_with_bom)
    with replacing(lines.sparkSession, path) as target:

        def write_partitioned(df: DataFrame) -> None:
            df.write.mode("append").partitionBy(group_col).text(
                target, lineSep=line_sep
            )

        *_, no_bom_lines = run_concurrently(
            lines.sparkSession,
            lambda: group_names.write.parquet(f"{target}/{_GROUP_NAMES_PATH}"),
            lambda: write_partitioned(plain_lines),
            bom_lines.isEmpty,
        )
        if not no_bom_lines:
            write_partitioned(_sort_and_prepend_bom(bom_lines, group_col))


def _rename_zstd_files(output_dir: Folder) -> None:
    """Rename the codec's ``.zstd`` files to ``.zst`` so Spark does not try to split them."""
    for name in output_dir.names():
        if name.endswith(".zstd"):
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.zstd')}.zst"
            )


def _sort_and_prepend_bom(lines: DataFrame, group_col: str) -> DataFrame:
    """Within each partition, sort the lines and prepend a BOM to the first line of each group."""

    def prepend_bom(batches):
        previous_group = None
        for pdf in batches:
            is_first_row = pdf[group_col] != pdf[group_col].shift(
                fill_value=previous_group
            )
            previous_group = pdf[group_col].iloc[-1]
            yield pdf.assign(signed=pdf["line"].mask(is_first_row, _BOM + pdf["line"]))

    schema = StructType(lines.schema.fields[:]).add("signed", "string")
    lines_with_bom = lines.sortWithinPartitions(group_col, "line").mapInPandas(
        prepend_bom, schema
    )
    # Sort again: Spark loses track of the ordering after mapInPandas, and the writer's own sort
    # would use only the partition column.
    return lines_with_bom.sortWithinPartitions(
        group_col, "line", F.length("signed").desc()
    ).drop("line")


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.withColumn(
        "line",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def _validate_single_line(text: Column) -> Column:
    """Return ``text`` unchanged, or fail the query if it contains a line feed."""
    error = F.raise_error(
        "a value that holds a line feed cannot be written as one line"
    )
    return F.when(text.contains("\n"), error).otherwise(text)


def _format_field(value: Column, data_type: object, sep: str) -> Column:
    if isinstance(data_type, ArrayType):
        value = F.array_join(value.cast("array<string>"), sep, "")
    return F.coalesce(value.cast("string"), F.lit(""))
