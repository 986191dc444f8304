"""Catalog of the tables that jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError, UnknownOutputError
from keyloom.sources.descriptor import OutputDescriptor
from keyloom.sources.files import Folder
from keyloom.sources.schemas import REPLICA_FEED
from keyloom.sources.versions import AppendTable, SumTable, UpsertTable, VersionedTable

# Maximum number of rows per file in a bulk copy.
BULK_FILE_ROWS = 300_000

_REPLICA_SCHEMA = "kv_key string, kv_value string, write_version bigint"


def label_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that maps each vertex to its connected component."""
    return VersionedTable(spark, path, "vertex bigint, component bigint")


def snapshot_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the key-value snapshot table, with the ``seq`` of each value's source record."""
    return VersionedTable(spark, path, "kv_key string, kv_value string, seq bigint")


def replica_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the replica table, which holds each key's value and write version."""
    return VersionedTable(spark, path, _REPLICA_SCHEMA)


def live_replica_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the replica table that is maintained by streaming upserts."""
    return UpsertTable(spark, path, _REPLICA_SCHEMA, ["kv_key"])


def replica_feed(spark: SparkSession, path: str) -> AppendTable:
    """Return the feed of bulk-copy rows and updates that a stream publishes for a replica."""
    return AppendTable(
        spark, path, REPLICA_FEED, ["kv_key"], ["seq"], ["kv_value"], BULK_FILE_ROWS
    )


def stream_output_table(spark: SparkSession, path: str) -> AppendTable:
    """Open any stream's output table using its descriptor."""
    desc = OutputDescriptor.load(Folder(spark, path))
    for table_cls in (AppendTable, UpsertTable, SumTable):
        if table_cls.kind == desc.kind:
            return table_cls(
                spark, path, desc.schema, desc.keys, desc.order, desc.values
            )
    raise UnknownOutputError(f"{path} holds {desc.kind}, not rows")


def read_stored_values(spark: SparkSession, path: str) -> DataFrame:
    """Read one complete version of the snapshot, replica or live replica at ``path``.

    ``write_version`` is null for a snapshot.
    """
    if not Folder(spark, path).exists():
        raise KeyloomError(f"there is no store at {path}")
    table = replica_table(spark, path)
    return table.read() if table.versions() else live_replica_table(spark, path).read()


def password_hash_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that maps each account to its password hash."""
    return VersionedTable(spark, path, "account_id bigint, pw_hash string")
