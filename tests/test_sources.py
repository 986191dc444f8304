"""Tests for text I/O, output replacement, temporary tables and changelog records."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError, MalformedInputError, UnsafeOutputError
from keyloom.operators.changelog import assign_sequence_numbers
from keyloom.sources import changelog, text
from keyloom.sources.graphs import read_component_labels, read_edge_list
from keyloom.sources.matrix import read_rating_matrix
from keyloom.sources.schemas import KEYED_RECORDS
from keyloom.sources.scratch import materialize, get_checkpoint_root, temporary_tables
from keyloom.sources.tables import read_table, write_table
from tests.support import (
    frame,
    kafka_messages,
    rows,
    text_lines,
    write_parquet,
    write_text,
)


def test_read_lines_splits_on_lf_crlf_and_eof(spark, tmp_path):
    source = write_text(tmp_path / "in.txt", "a\r\n\nb\rc\n last")
    assert rows(text.read_lines(spark, source)) == [
        ("",),
        (" last",),
        ("a",),
        ("b\rc",),
    ]


def test_delimited_output_is_unquoted_and_flattens_arrays(spark, tmp_path):
    records = [('a "b" ', ["1", "2"]), (None, ["3"])]
    df = frame(spark, records, "title string, users array<string>")
    text.write_delimited(df, str(tmp_path / "out"))
    assert sorted(text_lines(tmp_path / "out")) == [",3", 'a "b" ,1,2']


def test_delimited_output_preserves_leading_bom_character(spark, tmp_path):
    lines = [("\ufeffa",), ("\ufeffb",)]
    text.write_delimited(
        frame(spark, lines, "line string").coalesce(1), str(tmp_path / "out")
    )
    assert rows(text.read_lines(spark, str(tmp_path / "out"))) == lines


def test_write_delimited_rejects_values_with_line_feeds(spark, tmp_path):
    with pytest.raises(Exception, match="line feed"):
        text.write_delimited(
            frame(spark, [("a\nb",)], "line string"), str(tmp_path / "out")
        )


def test_grouped_lines_round_trip_with_arbitrary_group_names(spark, tmp_path):
    lines = [
        ("", "x"),
        ("007", "y\r"),
        ("a/b é%", ""),
        ("a/b é%", "z"),
        ("名" * 300, "x"),
    ]
    output = str(tmp_path / "runs")
    text.write_grouped_lines(
        frame(spark, lines, "run string, line string"), output, "run", "\r\n"
    )
    assert rows(text.read_grouped_lines(spark, output, "run")) == lines


def test_write_table_replaces_output_only_on_success_and_keeps_a_backup(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    original_df = write_table(spark.range(3), output)
    with pytest.raises(Exception, match="interrupted"):
        write_table(
            spark.range(3).select(F.raise_error("interrupted").cast("bigint")), output
        )
    assert rows(original_df) == [(0,), (1,), (2,)]

    assert rows(write_table(original_df.filter("id > 1"), output)) == [(2,)]
    (backup_dir,) = tmp_path.glob("_out.replaced-*")
    assert list(backup_dir.glob("part-*"))


@pytest.mark.parametrize("target", ["notes", "notes/todo.txt"])
def test_path_with_unrelated_content_is_not_overwritten(spark, tmp_path, target):
    existing_file = Path(write_text(tmp_path / "notes" / "todo.txt", "keep me"))
    with pytest.raises(UnsafeOutputError):
        text.write_delimited(spark.range(1), str(tmp_path / target))
    assert existing_file.read_text() == "keep me"


def test_matrix_reader_keeps_trailing_cells_and_quarantines_malformed_lines(
    spark, tmp_path
):
    source = write_text(tmp_path / "in.txt", "A,5,,\nB\nC, 5,+1\n")
    quarantine_path = str(tmp_path / "bad")
    wide_df = read_rating_matrix(spark, source, quarantine_path)
    assert rows(wide_df) == [("A", ["5", "", ""]), ("B", []), ("C", [" 5", "+1"])]
    assert rows(spark.read.parquet(quarantine_path)) == [("C, 5,+1",)]
    with pytest.raises(MalformedInputError):
        read_rating_matrix(spark, source, strict=True)


def test_graph_readers_skip_blank_lines_and_quarantine_malformed_lines(spark, tmp_path):
    source = write_text(tmp_path / "in.txt", "9 08\r\n\n \t\n1 2 3\n-1 2\n\t3\t3")
    quarantine_path = str(tmp_path / "bad")
    assert rows(read_edge_list(spark, source, quarantine_path)) == [(3, 3), (8, 9)]
    assert rows(read_component_labels(spark, source)) == [(3, 3), (9, 8)]
    assert rows(spark.read.parquet(quarantine_path)) == [("-1 2",), ("1 2 3",)]
    with pytest.raises(MalformedInputError):
        read_edge_list(spark, source, strict=True)
    valid_source = write_text(tmp_path / "clean.txt", "1 2\n\n")
    assert rows(read_edge_list(spark, valid_source, strict=True)) == [(1, 2)]


def test_temporary_tables_use_checkpoint_root_and_are_deleted_on_context_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with temporary_tables():
        scoped_path = get_file_path(materialize(spark.range(1), "brief"))
        assert scoped_path.exists()
    unscoped_path = get_file_path(materialize(spark.range(1), "lasting"))
    assert not scoped_path.exists()
    assert unscoped_path.exists() and unscoped_path.is_relative_to(
        urlparse(get_checkpoint_root(spark)).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(KeyloomError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_changelog_round_trips_through_file_source_and_sink(spark, tmp_path):
    now = datetime(2024, 3, 4, tzinfo=UTC)
    records = [(1, now, "s1", "a,b"), (2, now, "s1", None), (3, now, None, "")]
    source = write_parquet(tmp_path / "in" / "0.parquet", records, KEYED_RECORDS)
    stream_df = changelog.read_changelog(spark, str(tmp_path / "in"))
    writer = changelog.write_changelog(
        stream_df, str(tmp_path / "out"), str(tmp_path / "state")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    output_df = read_table(spark, str(tmp_path / "out"), KEYED_RECORDS)
    assert rows(output_df) == rows(read_table(spark, source, KEYED_RECORDS))


def test_kafka_messages_carry_seq_in_a_header_or_fall_back_to_the_offset(spark):
    records_df = frame(spark, [(7, "é", None)], "seq bigint, key string, value string")
    messages_df = changelog.to_kafka(records_df).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        "headers",
        F.lit("rooms").alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(42).alias("offset"),
        F.timestamp_micros(F.lit(5)).alias("timestamp"),
    )
    assert rows(changelog.from_kafka(messages_df)) == [(7, 5, "é", None, None)]
    no_headers_df = messages_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert rows(changelog.from_kafka(no_headers_df).drop(changelog.ARRIVAL)) == [
        (42, 5, "é", None)
    ]


def test_merged_topics_are_ordered_by_timestamp_and_preserve_offset_order(spark):
    messages = [
        ("s1", 0, "students", 0, 2**21 - 1),
        ("s2", 0, "students", 0, 2**21),
        ("s3", 0, "students", 1, 2**21),
        ("A", 1, "capacities", 0, 3),
        ("s4", 2, "students", 0, 2**40),
        ("lagging", -500, "students", 0, 2**40 + 1),
        ("s5", 3, "students", 1, 2**21 + 1),
    ]
    records_df = changelog.from_kafka(
        kafka_messages(spark, [(key, "1", *metadata) for key, *metadata in messages])
    )
    sequenced_df = assign_sequence_numbers(
        records_df.repartition(3), changelog.ARRIVAL, after=10
    )
    assert rows(sequenced_df.select("seq", "key")) == list(
        enumerate((row[0] for row in messages), 11)
    )


def test_records_for_each_key_are_sorted_within_one_partition(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, string(id % 30), 'hot') AS key",
        "-id div 2 AS seq",
        "id % 2 AS step",
    )
    result = (
        changelog.partition_and_sort_by_key(df)
        .withColumn("sender", F.spark_partition_id())
        .collect()
    )
    for key in {row.key for row in result}:
        key_rows = [row for row in result if row.key == key]
        assert (
            key_rows == sorted(key_rows) and len({row.sender for row in key_rows}) == 1
        )


def test_kafka_options_parses_uri_and_requires_topic():
    assert changelog.kafka_options("kafka://one:9092,two:9092/rooms", "subscribe") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "rooms",
    }
    with pytest.raises(ValueError):
        changelog.kafka_options("kafka://one:9092", "topic")


@pytest.mark.parametrize("tasks", [1, 3])
def test_grouped_lines_preserve_leading_bom_character(spark, tmp_path, settings, tasks):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    lines = ["\ufeff", "\ufeff1 2", "\ufeff1 2", "\ufeff3 4", "\ufeff\ufeff5 6"]
    records = [(run, line) for run in ("first", "second") for line in lines] + [
        ("first", "7 8")
    ]
    df = frame(spark, records, "run string, line string").repartition(tasks)
    text.write_grouped_lines(df, str(tmp_path / "runs"), "run")
    assert rows(
        text.read_grouped_lines(spark, str(tmp_path / "runs"), "run")
    ) == sorted(records)
