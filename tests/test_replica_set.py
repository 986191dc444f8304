"""Tests for backup joins, failures and promotions during continuous writes."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from keyloom.cli import main
from keyloom.operators.membership import JOINS, Event, plan_terms
from keyloom.sources.catalog import read_stored_values
from keyloom.sources.schemas import KV_LOG
from keyloom.streaming.replay import TableReplayer
from keyloom.streaming.replica_set import ReplicaSetStream
from tests.stream_support import NOW, crashing_after
from tests.support import frame, rows, write_parquet


def parse_events(text):
    """Parse comma-separated events like ``2 joins 5`` (node, action, days after ``NOW``)."""
    entries = (entry.split() for entry in text.split(","))
    return [
        Event(int(node), action, NOW + timedelta(int(days)))
        for node, action, days in entries
    ]


def reference_replicas(operations, events):
    """Return the expected rows of every backup replica using a dict-based reference model."""
    primary, version, backups, replicas, pending = {}, 0, {}, [], list(events)

    def attach_backup(node):
        backups[node] = {key: (value, -1) for key, value in primary.items()}
        replicas.append((node, backups[node]))

    for _, ts, op, key, value in [
        *sorted(set(operations)),
        (None, events[-1].at, "get", None, None),
    ]:
        while pending and pending[0].at <= ts:
            node, action, _ = pending.pop(0)
            if action == JOINS:
                attach_backup(node)
            elif backups.pop(node, None) is None:
                promoted, version = backups.pop(next(iter(backups))), 0
                primary = {key: value for key, (value, _) in promoted.items()}
                for backup_node in list(backups):
                    attach_backup(backup_node)
        if op == "put" and value is not None:
            primary[key], version = value, version + bool(backups)
            for replica in backups.values():
                replica[key] = value, version
    return sorted(
        (node, key, *entry)
        for node, replica in replicas
        for key, entry in replica.items()
    )


@pytest.mark.usefixtures("split_everything")
def test_replicas_match_sequential_reference_across_joins_and_failures(spark, tmp_path):
    rng = random.Random(3)
    operations = [
        (seq, NOW + timedelta(seq // 10 - rng.choice([0, 0, 2])), "put", key, value)
        for seq in range(100)
        for key, value in [(f"k{rng.randrange(30)}", rng.choice([f"v{seq}", "", None]))]
    ]
    events = parse_events(
        "3 joins 1, 2 joins 2, 1 fails 4, 2 fails 5, 1 joins 8, 2 joins 50"
    )
    job = ReplicaSetStream(spark, *(str(tmp_path / name) for name in "abc"), events)
    with TableReplayer(
        [frame(spark, operations + operations[::7], KV_LOG)], "seq"
    ) as replayer:
        with crashing_after(job, "forward", when=lambda batch_id, *_: batch_id == 1):
            replayer.feed(job, [0, 1])
        replayer.deliver(2)
        job.finish(*replayer.sources)
    assert rows(job.result().drop("epoch")) == reference_replicas(operations, events)
    for feed in job.feeds.values():
        versions = [
            version for (version,) in rows(feed.read().select("write_version").dropna())
        ]
        assert versions == [versions[0] + offset for offset in range(len(versions))]


def test_cli_parses_membership_events_from_text(spark, tmp_path):
    log_path, *paths = (
        str(tmp_path / name) for name in ("log", "feeds", "replicas", "state")
    )
    write_parquet(tmp_path / "log" / "0", [(1, NOW, "put", "k", "v")], KV_LOG)
    assert (
        main(["rejoin-backups", log_path, "2 joins 2030-01-01", *paths, "--finish"])
        == 0
    )
    assert rows(read_stored_values(spark, f"{paths[1]}/node-2-from-event-1")) == [
        ("k", "v", -1)
    ]


@pytest.mark.parametrize(
    "text", ["1 fails 1", "2 fails 1", "1 joins 1", "2 waves 1", "2 joins 2, 3 joins 1"]
)
def test_invalid_membership_events_are_rejected(text):
    with pytest.raises(ValueError):
        plan_terms(parse_events(text))
