"""Table writes are atomic: readers see only committed data."""

from __future__ import annotations

import contextlib
import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom.errors import MissingBatchError, UnsafeOutputError
from keyloom.sources.catalog import stream_output_table
from keyloom.sources.changelog import read_output_stream
from keyloom.sources.files import FileSinkLog, Folder
from keyloom.sources.versions import (
    BATCH_COLUMN,
    AppendTable,
    SumTable,
    UpsertTable,
    VersionedTable,
)
from tests.support import frame, rows, write_parquet

SCHEMA = "key string, amount bigint"


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    table.publish(frame(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="interrupted"):
        table.publish(table.read().withColumn("amount", F.raise_error("interrupted")))
    assert rows(table.read()) == [("a", 1)]

    table.publish(table.read().withColumn("amount", F.col("amount") + 1))
    assert rows(table.read()) == [("a", 2)]
    assert rows(table.read(version=1)) == [("a", 1)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(frame(spark, [("a", 1)], SCHEMA), 0)
    assert rows(table.append(frame(spark, [("retried", 2)], SCHEMA), 0)) == [("a", 1)]
    table.append(frame(spark, [("a", 1)], SCHEMA), 1)
    assert rows(table.read()) == [("a", 1), ("a", 1)]


def test_parquet_reader_sees_only_committed_batches(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(
        frame(spark, [("a", 1)], SCHEMA), 0
    )
    write_parquet(
        tmp_path / "_attempts" / "killed" / "part-0.parquet", [("lost", 2)], SCHEMA
    )
    assert rows(spark.read.parquet(str(tmp_path)).select("key", "amount")) == [("a", 1)]


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing cleanup in ``except Exception`` handlers."""


def inject_crash(patch, crash_point):
    """Crash at the given point before or after a file operation. Move directories file by file."""
    point_counter = itertools.count()
    original_move = Folder.move_to

    def move_non_atomically(source, target):
        if not os.path.isdir(source.path):
            return original_move(source, target)
        for name in source.names():
            (source / name).move_to(target / name)

    def with_crash_points(operation):
        def wrapper(*args):
            if next(point_counter) == crash_point:
                raise SimulatedCrash
            operation(*args)
            if next(point_counter) == crash_point:
                raise SimulatedCrash

        return wrapper

    patch.setattr(Folder, "move_to", with_crash_points(move_non_atomically))
    for cls, name in [(AppendTable, "_write"), (Folder, "touch"), (FileSinkLog, "add")]:
        patch.setattr(cls, name, with_crash_points(getattr(cls, name)))


def test_readers_receive_batch_exactly_once_after_crash_at_any_step(spark, tmp_path):
    path = str(tmp_path / "table")
    file_rows = []
    changelog_rows = []
    table = AppendTable(spark, path, SCHEMA, ["key"])

    def start_query(stream_df, sink, checkpoint_name):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: sink.extend(rows(batch_df))
        )
        return writer.option(
            "checkpointLocation", str(tmp_path / checkpoint_name)
        ).start()

    def append_batch(batch_id, amount):
        table.append(
            frame(spark, [(f"{batch_id}{n}", amount) for n in "ab"], SCHEMA), batch_id
        )

    def verify_and_count_rows():
        for query in queries:
            query.processAllAvailable()
        assert sorted(file_rows) == sorted(
            (key, int(value)) for key, value in changelog_rows
        )
        assert sorted(file_rows) == rows(
            spark.read.schema(SCHEMA).parquet(path).drop("commit")
        )
        return len(file_rows)

    queries = [
        start_query(table.follow().drop(BATCH_COLUMN), file_rows, "files"),
        start_query(
            read_output_stream(spark, path, from_batch=0).drop("turn"),
            changelog_rows,
            "numbers",
        ),
    ]
    try:
        for step in itertools.count():
            with pytest.MonkeyPatch.context() as patch, contextlib.suppress(
                SimulatedCrash
            ):
                inject_crash(patch, step)
                append_batch(step, 1)
                break
            assert verify_and_count_rows() in (2 * step, 2 * step + 2)
            append_batch(step, 2)
        assert (
            step >= 12
            and verify_and_count_rows() == len(dict(file_rows)) == 2 * step + 2
        )
    finally:
        for query in queries:
            query.stop()
    assert rows(table.read()) == sorted(file_rows)
    assert rows(pq.read_table(path, columns=["key", "amount"])) == sorted(file_rows)


def test_upserts_update_delete_and_reinsert_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    batches = [
        {"a": 1, "b": 1},
        {"a": None},
        {"c": 3},
        {"b": 4},
        {"a": 5},
        {},
        {"c": None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        previous_rows = sorted(expected.items())
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        table.append(frame(spark, batch.items(), SCHEMA), batch_id)
        if batch_id % 2:
            table.snapshot()
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=batch_id)) == previous_rows
    assert rows(stream_output_table(spark, str(tmp_path)).batch(1)) == [("a", None)]


def test_sums_accumulate_across_snapshot_and_batch_id_gaps(spark, tmp_path):
    table = SumTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.append(frame(spark, [("a", 2), ("b", 1)], SCHEMA), 0)
    table.snapshot()
    for batch_id in (2, 25):
        table.append(frame(spark, [("a", -1), ("b", 1)], SCHEMA), batch_id)
    assert rows(stream_output_table(spark, str(tmp_path)).read()) == [("b", 3)]
    assert spark.read.parquet(str(tmp_path)).count() == 6
    with pytest.raises(MissingBatchError):
        table.batch(1)


def test_append_rejects_output_of_different_table_type(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]).create()
    with pytest.raises(UnsafeOutputError):
        SumTable(spark, str(tmp_path), SCHEMA, ["key"]).append(
            frame(spark, [], SCHEMA), 0
        )
