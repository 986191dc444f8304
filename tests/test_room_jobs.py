"""Tests for the room jobs: output tables, quarantine, strict mode and skew handling."""

from __future__ import annotations

import statistics

import pytest

from keyloom.errors import MalformedInputError
from keyloom.jobs import rooms as jobs
from keyloom.operators import rooms
from keyloom.settings import MIN_HOT_ROWS
from keyloom.sources.schemas import CAPACITY_LOG, STUDENT_LOG
from tests.support import frame, rows, write_parquet

CAPACITY_RECORDS = [
    (1, None, "A", "+00"),
    (1, None, "A", "+00"),
    (2, None, None, "3"),
    (9, None, "A", None),
]
INVALID_RECORD = (3, None, "A", "many")


@pytest.mark.parametrize(
    ("job", "logs", "stored"),
    [
        (jobs.type_capacities, ["limits"], [(1, None, "A", 0), (9, None, "A", None)]),
        (
            jobs.capacity_alerts,
            ["moves", "limits"],
            [("A", 5, 1, "1"), ("A", 9, 2, "OK")],
        ),
    ],
)
def test_invalid_capacities_are_quarantined_or_fail_strict_mode(
    spark, tmp_path, job, logs, stored
):
    write_parquet(tmp_path / "moves" / "0", [(5, None, "s1", "A")], STUDENT_LOG)
    write_parquet(tmp_path / "limits" / "0", CAPACITY_RECORDS, CAPACITY_LOG)
    sources = [str(tmp_path / log) for log in logs]
    quarantine_path = str(tmp_path / "bad")
    job(spark, *sources, str(tmp_path / "only-keyless"), strict=True)

    write_parquet(tmp_path / "limits" / "1", [INVALID_RECORD] * 2, CAPACITY_LOG)
    with pytest.raises(MalformedInputError):
        job(spark, *sources, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    job(spark, *sources, str(tmp_path / "out"), quarantine=quarantine_path)
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == stored
    rejected_df = spark.read.parquet(quarantine_path).select("seq", "text", "status")
    assert rows(rejected_df) == [(2, "3", "no_key"), (3, "many", "invalid")]


def test_hot_room_that_fills_then_empties_is_sliced_evenly(
    spark, settings, monkeypatch
):
    settings({MIN_HOT_ROWS: 1000})
    students_df = spark.range(1, 20_001).selectExpr(
        "id AS seq",
        "string(id % 10000) AS student",
        "if(id <= 10000, 'hall', null) AS room",
    )
    slice_counts = []
    original_room_states = rooms.room_states

    def spy_room_states(steps, order):
        slice_counts.extend(
            order.cuts.number_slices(steps).groupBy("_slice").count().collect()
        )
        return original_room_states(steps, order)

    monkeypatch.setattr(rooms, "room_states", spy_room_states)
    capacities_df = frame(
        spark, [(0, "hall", 9999)], "seq bigint, room string, capacity bigint"
    )
    alerts = rows(rooms.capacity_alerts(students_df, capacities_df))
    assert alerts == [("hall", 10_000, 1, "10000"), ("hall", 10_001, 0, "OK")]
    sizes = [size for _, size in slice_counts]
    assert max(sizes) < 3 * statistics.median(sizes)
