"""Tests for plain-text and JSON changelog input. Malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest

from keyloom.jobs import streams
from tests.support import rows, write_text


def test_json_changelog_emits_same_alerts_across_restart(campus, tmp_path):
    records = [
        ("capacities", "A", 1),
        ("students", "s1", "A"),
        ("students", "s2", "A"),
        ("students", "s1", None),
        ("capacities", "A", "0"),
    ]
    sources = [f"json:{path}" for path in campus.paths[:2]]
    for seq, (changelog, key, value) in enumerate(records, 1):
        write_text(
            tmp_path / changelog / str(seq),
            json.dumps({"seq": seq, "key": key, "value": value}),
        )
        if seq in (3, 5):
            query = streams.stream_capacity_alerts(
                campus.spark, *sources, *campus.paths[2:]
            )
            query.awaitTermination()
    assert rows(campus.job().result()) == [
        ("A", 3, 1, "2"),
        ("A", 4, 0, "OK"),
        ("A", 5, 2, "1"),
    ]
