"""Streaming test helpers for supplying micro-batches and injecting failures."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.session import session_for_input_size
from keyloom.sources import schemas
from keyloom.sources.changelog import read_changelogs
from keyloom.sources.tables import stream_table
from keyloom.streaming.rooms import CapacityAlertStream
from tests.support import rows, write_parquet

NOW = datetime(2024, 3, 4, tzinfo=UTC)


@contextmanager
def crashing_after(
    owner: object, method: str, when=lambda *args: True, also_in: Sequence[object] = ()
) -> Iterator[None]:
    """Patch a method to raise after it completes, and assert that the streaming query fails."""

    def call_then_raise(original, *args):
        result = original(*args)
        if when(*args):
            raise RuntimeError("lost before the batch was marked done")
        return result

    with pytest.MonkeyPatch.context() as patch:
        for target in (owner, *also_in):
            patch.setattr(
                target,
                method,
                functools.partial(call_then_raise, getattr(target, method)),
            )
        with pytest.raises(StreamingQueryException, match="lost before"):
            yield


def run_in_batches(job, folder, schema, *batches):
    """Run the job one micro-batch at a time and return the rows of each committed batch."""
    for batch_id, records in enumerate(batches):
        write_parquet(folder / f"{batch_id}.parquet", records, schema)
        job.catch_up(
            stream_table(session_for_input_size(job.spark, 0), str(folder), schema)
        )
    return [rows(job.output.batch(batch_id)) for batch_id in job.output.commits()]


class RoomStreamFixture:
    """Test harness for ``CapacityAlertStream`` with two source directories plus output and state paths."""

    def __init__(self, spark, folder):
        self.spark = session_for_input_size(spark, 0)
        self.folder = folder
        self.seq = 0
        self.files = 0
        self.paths = [
            str(folder / name) for name in ("students", "capacities", "out", "state")
        ]
        for path in self.paths[:2]:
            os.makedirs(path)

    def send(self, changelog, key, value):
        self.seq += 1
        self.deliver(changelog, (self.seq, key, value))

    def deliver(self, changelog, *records):
        """Write ``(seq, key, value)`` records atomically so a running job never reads a partial file."""
        self.files += 1
        staging_path = self.folder / changelog / f"_{self.files}"
        write_parquet(
            staging_path,
            [(seq, NOW, *rest) for seq, *rest in records],
            schemas.KEYED_RECORDS,
        )
        staging_path.rename(self.folder / changelog / f"{self.files}.parquet")

    def sources(self):
        return read_changelogs(self.spark, *self.paths[:2])

    def job(self, **options):
        return CapacityAlertStream(self.spark, *self.paths[2:], **options)

    def run(self, **options):
        job = self.job(**options)
        job.catch_up(*self.sources())
        return job
