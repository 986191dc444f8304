"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*records)) or [[] for _ in fields]
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype])
        for (_, dtype), values in zip(fields, columns)
    ]
    return pa.table(arrays, [name for name, _ in fields])


def frame(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(records, schema))


def kafka_messages(spark: SparkSession, messages: Iterable[tuple]) -> DataFrame:
    """Build mock Kafka source rows from ``(key, value, milliseconds, topic, partition, offset)``."""
    schema = "key string, value string, time bigint, topic string, partition int, offset bigint"
    return frame(spark, messages, schema).withColumns(
        {
            "timestamp": F.timestamp_millis(F.col("time") + 4_000_000_000_000),
            "headers": F.lit(None).cast("array<struct<key: string, value: binary>>"),
        }
    )


def write_parquet(path: Path, records: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(records, schema), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every standard table to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def text_lines(folder: Path | str) -> list[str]:
    """Return the lines of a text output directory, reading part files in name order."""
    content = b"".join(
        part.read_bytes() for part in sorted(Path(folder).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first and timestamps in microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    expected_approx = [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows(expected)
    ]
    assert rows(actual) == expected_approx


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]
