"""Parquet tables with atomic commits, so readers never see a partial write.

Every write is staged in a hidden subdirectory. Data is never overwritten, and each table supports
one writer at a time.

An appended batch is committed atomically by an empty marker file named after the completed write.
The remaining steps only make the batch visible, and a retry completes them if they are interrupted:
the files are moved to a directory named by batch ID, then recorded in Spark's file sink metadata
log. Spark's batch and streaming readers use that log, so they see only complete, committed batches
on any storage system. Other readers get the same guarantee where directory renames are atomic.
"""

from __future__ import annotations

import abc
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.errors import MissingBatchError
from keyloom.operators.skew import SaltedJoin
from keyloom.sources.descriptor import OutputDescriptor
from keyloom.sources.files import FileSinkLog, Folder, ManagedFolder
from keyloom.sources.numbered_batches import BATCH_DIR_PREFIX, batch_folder
from keyloom.sources.tables import stream_table

BATCH_COLUMN = "_batch"
_COMMIT_MARKER = "_COMMITTED"
_ATTEMPTS_DIR = "_attempts"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        self._folder = Folder(spark, path)

    def _attempt(self, df: DataFrame, parent: Folder, label: str) -> ManagedFolder:
        staging_dir = ManagedFolder(self.spark, parent.path, label)
        try:
            self._write(df, staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").parquet(path)

    def _scan(
        self, subdirs: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not subdirs:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = (f"{self.path}/{subdir}" for subdir in subdirs)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class VersionedTable(_Table):
    """A table that is fully replaced on each write. Earlier versions remain readable."""

    def versions(self) -> dict[int, str]:
        """Return a mapping from each committed version to its subdirectory."""
        version_dirs = [name for name in self._folder.names() if name[0].isdigit()]
        committed_dirs = [
            name
            for name in version_dirs
            if (self._folder / f"{name}/{_COMMIT_MARKER}").exists()
        ]
        return {int(name.partition("-")[0]): name for name in committed_dirs}

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the given or next version. It may be derived from the current version.

        Columns outside the table schema, such as each row's merge action, are stored in the
        version's files and included in the returned DataFrame, but are not part of the table.
        """
        version = max(self.versions(), default=0) + 1 if version is None else version
        df = df.select(
            *self._columns,
            *(name for name in df.columns if name not in self.schema.names),
        )
        version_dir = self._attempt(df, self._folder / _ATTEMPTS_DIR, f"{version:012d}")
        version_dir.move_to(self._folder / version_dir.name)
        (self._folder / version_dir.name).touch(_COMMIT_MARKER)
        return self._scan([version_dir.name], df.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, optionally as of ``version``. Return no rows if none exists."""
        versions = sorted(self.versions().items())
        return self._scan(
            [name for n, name in versions if version is None or n <= version][-1:]
        )


class AppendTable(_Table):
    """An append-only table of batches with increasing IDs, each committed at most once.

    ``keys``, ``order_cols`` and ``value_cols`` are recorded in its ``OutputDescriptor``.
    ``value_cols`` defaults to all remaining columns. If set, ``rows_per_file`` limits the number
    of rows in each file.
    """

    kind = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order_cols: Sequence[str] = (),
        value_cols: Sequence[str] = (),
        rows_per_file: int = 0,
    ):
        super().__init__(spark, path, schema)
        value_cols = value_cols or [
            name for name in self.schema.names if name not in (*keys, *order_cols)
        ]
        self.descriptor = OutputDescriptor(
            self.kind, schema, list(keys), list(order_cols), list(value_cols)
        )
        self._rows_per_file = rows_per_file
        self._log = FileSinkLog(spark, path)
        self._numbered = StructType(self.schema.fields[:]).add(BATCH_COLUMN, "long")

    def create(self) -> None:
        """Initialize the table metadata so streaming readers can start before the first batch."""
        self._log.create()
        self.descriptor.store(self._folder)

    def last(self) -> int:
        """Return the latest visible batch ID, or -1 if there is none."""
        return self._log.last()

    def commits(self) -> list[int]:
        """Return the visible batch IDs in ascending order."""
        last_batch_id = self.last()
        batch_dirs = (
            name for name in self._folder.names() if name.startswith(BATCH_DIR_PREFIX)
        )
        return [
            n
            for name in batch_dirs
            if (n := int(name.removeprefix(BATCH_DIR_PREFIX))) <= last_batch_id
        ]

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch is committed, even if it is not yet visible to readers."""
        return any(
            name.endswith(_COMMIT_MARKER) for name in self._attempts(batch_id).names()
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return the stored batch."""
        if batch_id > self.last():
            self.create()
            attempts_dir = self._attempts(batch_id)
            if not self.is_committed(batch_id):
                df = df.select(
                    *self._columns, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
                )
                attempts_dir.touch(
                    self._attempt(df, attempts_dir, "rows").name + _COMMIT_MARKER
                )
            (marker,) = (
                name for name in attempts_dir.names() if name.endswith(_COMMIT_MARKER)
            )
            batch_dir = self._folder / batch_folder(batch_id)
            (attempts_dir / marker.removesuffix(_COMMIT_MARKER)).finish_move_to(
                batch_dir
            )
            self._log.add(batch_id, batch_dir)
        return self._scan([batch_folder(batch_id)])

    def batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches. Raise ``MissingBatchError`` if any is missing."""
        last_batch_id = self.last()
        for batch_id in batch_ids:
            if (
                batch_id > last_batch_id
                or not (self._folder / batch_folder(batch_id)).exists()
            ):
                raise MissingBatchError(f"{self.path} has no batch {batch_id}")
        return self._scan([batch_folder(batch_id) for batch_id in batch_ids])

    def read(self) -> DataFrame:
        return self._scan([batch_folder(batch_id) for batch_id in self.commits()])

    def follow(self, spark: SparkSession | None = None) -> DataFrame:
        """Stream complete, committed batches, with each row's batch ID in ``BATCH_COLUMN``."""
        self.create()
        return stream_table(spark or self.spark, self.path, self._numbered)

    def _attempts(self, batch_id: int) -> Folder:
        return self._folder / f"{_ATTEMPTS_DIR}/{batch_id}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").option(
            "maxRecordsPerFile", self._rows_per_file
        ).parquet(path)


class AppendTextTable(AppendTable):
    """Stores batches of a ``line`` column as text files whose paths sort in write order."""

    kind = "lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "line string")

    def _write(self, df: DataFrame, path: str) -> None:
        df.select("line").write.mode("append").text(path)

    def _scan(
        self, subdirs: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        return self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).toDF(
            "line"
        )


class PartitionedTable(AppendTable):
    """Partitions batches by a required ``part`` column so each partition can be read separately."""

    kind = "parts"

    def part(self, batch_id: int, partition_id: int) -> DataFrame:
        return self._scan([f"{batch_folder(batch_id)}/part={partition_id}"]).drop(
            "part"
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").partitionBy("part").parquet(path)


class ChangeTable(AppendTable, abc.ABC):
    """A merge-on-read table of change batches, each with at most one row per key."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged rows, optionally using only batches with IDs below ``before``."""
        before = self.last() + 1 if before is None else before
        snapshots = self._snapshots()
        snapshot_version = max(
            (version for version in snapshots.versions() if version < before),
            default=-1,
        )
        change_dirs = [
            batch_folder(batch_id)
            for batch_id in self.commits()
            if snapshot_version < batch_id < before
        ]
        snapshot_df = snapshots.read(snapshot_version).withColumn(
            BATCH_COLUMN, F.lit(snapshot_version)
        )
        combined_df = self._scan(change_dirs, self._numbered).unionByName(snapshot_df)
        merged_df = self._merge(self._by_key(combined_df))
        return merged_df.filter(self._is_live()).select(*self.schema.names)

    def snapshot(self) -> None:
        """Write a snapshot of the merged rows so later reads only apply subsequent batches."""
        last_batch_id = self.last()
        if last_batch_id >= 0 and last_batch_id not in self._snapshots().versions():
            self._snapshots().publish(self.read(last_batch_id + 1), last_batch_id)

    def _snapshots(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/_snapshots", self.descriptor.schema
        )

    def _by_key(self, df: DataFrame) -> GroupedData:
        return df.groupBy(*self.descriptor.keys)

    def _is_live(self) -> Column:
        conditions = (self._counts(F.col(name)) for name in self.descriptor.values)
        return functools.reduce(operator.or_, conditions)

    @abc.abstractmethod
    def _merge(self, grouped: GroupedData) -> DataFrame:
        """Merge rows from multiple batches into one row per key."""

    @abc.abstractmethod
    def _counts(self, value: Column) -> Column:
        """Return a predicate that is true if a row with this merged value should be retained."""


class UpsertTable(ChangeTable):
    """Keeps the latest row per key. A row whose values are all null deletes the key."""

    kind = "upsert"

    def _merge(self, grouped: GroupedData) -> DataFrame:
        keys = self.descriptor.keys
        payload = F.struct(*(name for name in self.schema.names if name not in keys))
        return grouped.agg(F.max_by(payload, BATCH_COLUMN).alias("newest")).select(
            *keys, "newest.*"
        )

    def _counts(self, value: Column) -> Column:
        return value.isNotNull()


class SumTable(ChangeTable):
    """Sums per-key deltas across batches, omitting keys whose sums are all zero.

    Rows that share a key prefix are colocated, which greatly reduces storage and shuffle size.
    """

    kind = "sum"

    def _write(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions(*self.descriptor.keys)
        sorted_df.write.mode("append").option(
            "maxRecordsPerFile", self._rows_per_file
        ).parquet(path, compression="zstd")

    def _by_key(self, df: DataFrame) -> GroupedData:
        key_prefix = self.descriptor.keys[:1]
        remaining_keys = self.descriptor.keys[1:]
        if not remaining_keys:
            return super()._by_key(df)
        row_count = df.count()
        return SaltedJoin.fit(df, key_prefix, row_count).grouped(
            df, remaining_keys, row_count
        )

    def _merge(self, grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            *(F.sum(name).alias(name) for name in self.descriptor.values)
        )

    def _counts(self, value: Column) -> Column:
        return value != 0
