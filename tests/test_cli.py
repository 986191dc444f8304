"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from keyloom import jobs
from keyloom.cli import build_parser, main, discover_public_functions
from keyloom.operators.keyvalue import snapshot
from keyloom.sources.schemas import KV_HISTORY, KV_LOG
from keyloom.sources.tables import load, table_path
from keyloom.streaming.keyvalue import ReplicaStream
from tests.support import rows, text_lines, write_parquet, write_text

JOBS = discover_public_functions(jobs)

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_passed_to_job(tmp_path):
    input_path = write_text(tmp_path / "in.txt", "a b,c a\n")
    assert main(["token-counts", input_path, str(tmp_path / "out"), "--sep", " "]) == 0
    assert sorted(text_lines(tmp_path / "out")) == ["a 2", "b,c 1"]


def test_conf_options_split_on_first_equals_sign():
    job_args = ["total-ratings", "in", "out"]
    parsed = build_parser().parse_args(["--conf", "a=-Db=c", "--conf", "d=", *job_args])
    assert parsed.conf == [("a", "-Db=c"), ("d", "")]
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["--conf", "a", *job_args])


@pytest.mark.parametrize(
    ("labels", "options", "status"),
    [
        ("3 1\n2 0\n1 0\nnoise\n", [], 0),
        ("1 0\n2 1\n3 1\n", [], 1),
        ("noise\n", ["--strict"], 2),
    ],
)
def test_exit_status_reports_whether_labelings_match(tmp_path, labels, options, status):
    left_path = write_text(tmp_path / "left.txt", "1 7\n2 7\n3 8\n")
    right_path = write_text(tmp_path / "right.txt", labels)
    assert main(["labelings-match", left_path, right_path, *options]) == status


def test_missing_file_reports_error_instead_of_mismatch(tmp_path):
    assert main(["outputs-match", str(tmp_path / "absent"), str(tmp_path)]) == 2


def test_outputs_match_ignores_partitioning_and_line_order(tmp_path, capsys):
    write_text(tmp_path / "left" / "part-0", "a\nb\n")
    write_text(tmp_path / "left" / "part-1", "a\n")
    for lines, status, report in [
        ("b\na\na\n", 0, "match\n"),
        ("a\nb\n", 1, "differ\n"),
    ]:
        right_path = write_text(tmp_path / f"right-{status}.txt", lines)
        assert main(["outputs-match", str(tmp_path / "left"), right_path]) == status
        assert capsys.readouterr().out == report


@pytest.mark.parametrize(
    ("job", "nested"), [("outputs-match", "3 1\r\n"), ("labelings-match", "3 3\n")]
)
def test_detects_mismatch_in_subdirectory(tmp_path, job, nested):
    for side, lines in (("left", "3 1\n"), ("right", nested)):
        write_text(tmp_path / side / "part-0", "1 1\n")
        write_text(tmp_path / side / "more" / "part-0", lines)
    assert main([job, str(tmp_path / "left"), str(tmp_path / "right")]) == 1


def test_sort_preserves_trailing_carriage_return(tmp_path):
    input_path = write_text(tmp_path / "in.txt", "b\r\na\n")
    assert main(["sort-output", input_path, str(tmp_path / "out")]) == 0
    assert text_lines(tmp_path / "out") == ["a", "b\r"]


def test_mean_wait_is_measured_from_first_attempt(tmp_path, capsys):
    intervals = [(0, None), (5000, 7009), (8000, 9000), (9500, None)]
    operations = [
        (op_id, 1, "get", "k", "", *interval)
        for op_id, interval in enumerate(intervals)
    ]
    history_path = write_parquet(tmp_path / "in.parquet", operations, KV_HISTORY)
    assert main(["client-requests", history_path, str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == "answered: 2\nmean_wait_ms: 4.0\n"


def test_lookup_values_reads_published_snapshot(spark, tmp_path):
    operations = [
        (1, None, "put", "a", "x"),
        (2, None, "get", "b", None),
        (3, None, "get", "a", None),
    ]
    log_path = write_parquet(tmp_path / "log.parquet", operations, KV_LOG)
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "answers")
    assert main(["lookup-values", log_path, store_path, output_path]) == 2
    assert main(["publish-snapshot", log_path, store_path]) == 0
    assert main(["lookup-values", log_path, store_path, output_path]) == 0
    assert rows(spark.read.parquet(output_path)) == [
        ("a", "x", None, True),
        ("b", "", None, False),
    ]


def test_reports_are_printed(small_dir, capsys):
    assert main(["operation-stats", table_path(small_dir, "kv_history")]) == 0
    metric_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert metric_names == ["ops", "failed", "ops_per_s", "avg_latency_ms"]


def test_queries_run_by_name(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert main(["query", "room_status", small_dir, output_path]) == 0
    assert spark.read.parquet(output_path).columns == ["room", "occupancy", "capacity"]
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", small_dir, output_path])


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_streaming_job_starts_and_stops_on_empty_input(tmp_path, name):
    parameters = list(inspect.signature(JOBS[name]).parameters.values())[1:]
    folders = [
        tmp_path / param.name
        for param in parameters
        if param.kind is not param.KEYWORD_ONLY
    ]
    for folder in folders:
        folder.mkdir()
    assert main([name.replace("_", "-"), *map(str, folders)]) == 0
    assert (tmp_path / "state" / "checkpoint").is_dir()


def test_replica_matches_primary_after_streaming_published_feed(
    spark, small_dir, tmp_path
):
    feed_path, replica_path, state_path = (
        str(tmp_path / name) for name in ("feed", "replica", "state")
    )
    assert (
        main(
            [
                "publish-replica-feed",
                table_path(small_dir, "kv_log"),
                "2024-03-09",
                feed_path,
            ]
        )
        == 0
    )
    assert main(["stream-replicate", feed_path, replica_path, state_path]) == 0
    primary_df = snapshot(load(spark, small_dir, "kv_log")).drop("seq")
    replica_df = (
        ReplicaStream(spark, replica_path, state_path).result().drop("write_version")
    )
    assert rows(replica_df) == rows(primary_df)
