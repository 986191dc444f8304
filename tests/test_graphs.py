"""Tests for connected components, spanning forests and label tables."""

from __future__ import annotations

from collections import Counter

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.errors import ConvergenceError
from keyloom.functions.chunk_graphs import local_forest, local_leaders
from keyloom.jobs import graphs as jobs
from keyloom.operators.bridges import bridge_edges
from keyloom.operators.components import connected_components, contract_edges
from keyloom.operators.forest import spanning_forest
from keyloom.plans import graphs
from keyloom.settings import CHUNK_ROWS, MIN_HOT_ROWS
from keyloom.sources.catalog import label_table
from keyloom.sources.graphs import parse_edges
from keyloom.sources.tables import load
from tests.brute_force import build_spanning_forest
from tests.support import arrow_table, frame, rows, text_lines, write_text

EDGE_LISTS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60
)


@hypothesis.given(EDGE_LISTS)
@hypothesis.settings(deadline=None)
def test_local_components_and_forest_match_brute_force(pairs):
    edges = [(line_id, *pair) for line_id, pair in enumerate(pairs)]
    forest, labels = build_spanning_forest(edges)
    table = arrow_table(reversed(edges), "line_id bigint, src bigint, dst bigint")
    line_ids = [
        batch["line_id"].to_pylist() for batch in local_forest(table.to_batches(7), 100)
    ]
    assert sum(line_ids, []) == [line_id for line_id, _, _ in forest]

    ranked = table.append_column("src_rank", table["src"]).append_column(
        "dst_rank", table["dst"]
    )
    leaders = pa.Table.from_batches(local_leaders(ranked.to_batches(7), 100))
    assert dict(rows(leaders.select(["vertex", "leader"]))) == labels


def test_components_job_writes_vertex_and_label(spark, tmp_path):
    source = write_text(tmp_path / "edges.txt", "1 2\r\n2 1\n3 2\n7 7\n9 8")
    jobs.connected_components(spark, source, str(tmp_path / "out"))
    assert sorted(text_lines(tmp_path / "out")) == [
        "1 1",
        "2 1",
        "3 1",
        "7 7",
        "8 8",
        "9 8",
    ]


def test_sorted_chain_converges_quickly_and_raises_if_max_passes_is_too_low(
    spark, settings
):
    settings({CHUNK_ROWS: 100})
    chain = spark.range(10_000).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )
    labels = connected_components(chain, max_passes=20)
    assert rows(labels.groupBy("component").count()) == [(0, 10_001)]
    with pytest.raises(ConvergenceError):
        connected_components(chain, max_passes=2)


def test_components_converge_once_remaining_edges_fit_one_chunk(spark, written_plans):
    endpoints = F.col("id").alias("src"), (F.col("id") + 2).alias("dst")
    two_chains = spark.range(2_000).select(*endpoints).repartition(8)
    labels = connected_components(two_chains, max_passes=2)
    assert sum("min_by" in plan for plan in written_plans.values()) == 1
    assert rows(labels.groupBy("component").count()) == [(0, 1_001), (1, 1_001)]


@pytest.mark.parametrize("at_most", [None, 100])
def test_contraction_handles_skewed_src_and_dst(
    spark, split_everything, settings, at_most
):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    pairs = [(0, leaf) for leaf in range(10, 50)] + [
        (leaf, 1) for leaf in range(50, 90)
    ]
    labels = frame(spark, [(0, 2), (1, 3), (10, 2)], "vertex bigint, component bigint")
    contracted = contract_edges(
        frame(spark, pairs, "src bigint, dst bigint"), labels, at_most
    )
    actual = rows(contracted.select("src", "dst", F.spark_partition_id()))
    expected = [(2, leaf) for leaf in range(11, 50)] + [
        (leaf, 3) for leaf in range(50, 90)
    ]
    assert [row[:2] for row in actual] == expected
    assert len({partition_id for _, dst, partition_id in actual if dst == 3}) > 2


def assert_is_spanning_forest(spark, data_dir):
    forest, _ = build_spanning_forest(
        rows(parse_edges(load(spark, data_dir, "edge_lines")))
    )
    assert rows(graphs.spanning_forest(spark, data_dir)) == forest


def test_spanning_forest_of_sample_tables(spark, medium_dir):
    assert_is_spanning_forest(spark, medium_dir)


def test_spanning_forest_over_multiple_passes(spark, awkward_dir, settings):
    settings({CHUNK_ROWS: 12})
    assert_is_spanning_forest(spark, awkward_dir)


def test_spanning_forest_converges_once_remaining_edges_fit_one_chunk(spark):
    # On its own, each pass would merge only every other pair of trees along this chain.
    edges = [((n & -n) * 100 + n, n - 1, n) for n in range(1, 64)]
    cycle = frame(
        spark, [*edges, (10_000, 0, 63)], "line_id bigint, src bigint, dst bigint"
    )
    assert rows(spanning_forest(cycle, max_passes=2)) == sorted(edges)


def test_unconverged_forest_raises_instead_of_falling_back_to_single_task(spark):
    edges = spark.sql(
        "VALUES (1L, 1L, 2L), (2L, 3L, 4L), (3L, 2L, 3L) AS edges(line_id, src, dst)"
    )
    with pytest.raises(ConvergenceError):
        spanning_forest(edges, max_passes=1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_bridges_match_brute_force_edge_removal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = {row[1:] for row in rows(parse_edges(load(spark, data_dir, "edge_lines")))}
    expected = []
    for src, dst in sorted(edges):
        remaining_edges = edges - {(src, dst)} | {(src, src), (dst, dst)}
        _, labels = build_spanning_forest([(0, *edge) for edge in remaining_edges])
        if labels[src] != labels[dst]:
            sizes = Counter(labels.values())
            expected.append((src, dst, min(sizes[labels[src]], sizes[labels[dst]])))
    assert expected and rows(graphs.bridge_edges(spark, data_dir)) == expected


def test_finds_bridges_when_euler_tour_is_too_large_for_one_task(spark, settings):
    settings({MIN_HOT_ROWS: 150})
    chain = [(vertex, vertex + 1) for vertex in range(200)]
    pairs = [*chain, (50, 120), (300, 301), (400, 400)]
    edges = [(line_id, *pair) for line_id, pair in enumerate(pairs)]
    bridges = bridge_edges(
        frame(spark, edges, "line_id bigint, src bigint, dst bigint")
    )
    non_cycle_edges = [
        (src, dst, min(dst, 201 - dst)) for src, dst in chain[:50] + chain[120:]
    ]
    assert rows(bridges) == [*non_cycle_edges, (300, 301, 1)]


def test_merge_edges_adds_table_version_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "table")
    # Label 1 is unrelated to vertex 1, and vertex 6 connects components 1 and 2.
    labels = write_text(tmp_path / "labels.txt", "5 1\n6 1\n6 2\n7 2\n1 9\n20 3\n")
    edges = write_text(tmp_path / "edges.txt", "7 4\n30 30\n")
    jobs.load_labels(spark, labels, table)
    merged = rows(jobs.merge_edges(spark, edges, table))
    assert dict(row[:2] for row in merged) == {
        1: 1,
        4: 4,
        5: 4,
        6: 4,
        7: 4,
        20: 20,
        30: 30,
    }
    assert len(merged) == 7
    assert [vertex for vertex, _, is_new in merged if is_new] == [4, 30]
    assert rows(jobs.merge_edges(spark, edges, table)) == [
        (*row[:2], False) for row in merged
    ]
    assert rows(label_table(spark, table).read(version=2)) == [
        row[:2] for row in merged
    ]
