"""A streaming source that reads another stream's output, using committed batch IDs as offsets.

Unlike Spark's file source, it can start at any batch and tracks a single offset rather than a
list of all files seen. It reads through PyArrow, which must be able to access the directory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMIT_LOG = "_spark_metadata"
BATCH_DIR_PREFIX = "commit="


def batch_folder(number: int) -> str:
    return f"{BATCH_DIR_PREFIX}{number:012d}"


class NumberedBatchDataSource(DataSource):
    """Requires a schema and the options ``path`` (directory URI) and ``first`` (first batch ID)."""

    @classmethod
    def name(cls) -> str:
        return "keyloom_batches"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _BatchReader(self.options["path"], int(self.options["first"]), schema)


class _BatchReader(DataSourceStreamReader):
    def __init__(self, uri: str, first: int, schema: StructType):
        self._system, self._root = fs.FileSystem.from_uri(uri)
        self._first = first
        self._schema = to_arrow_schema(schema)

    def initialOffset(self) -> dict:
        return {"next_batch": self._first}

    def latestOffset(self) -> dict:
        entries = (name.removesuffix(".compact") for name in self._names(COMMIT_LOG))
        return {
            "next_batch": max(
                [self._first, *(int(n) + 1 for n in entries if n.isdigit())]
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(f"{self._root}/{folder}/{name}")
            for folder in map(
                batch_folder, range(start["next_batch"], end["next_batch"])
            )
            for name in self._names(folder)
            if name.startswith("part-")
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with self._system.open_input_file(partition.value) as file:
            parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for batch in parquet_file.iter_batches(columns=self._schema.names):
                yield batch.cast(self._schema)

    def _names(self, folder: str) -> list[str]:
        selector = fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        return [file.base_name for file in self._system.get_file_info(selector)]
