"""Persist a stream's counters, such as the next version to assign, across micro-batches."""

from __future__ import annotations

import json
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from keyloom.sources.files import Folder

Entry = TypeVar("Entry", bound=tuple)


class MetadataLog(Generic[Entry]):
    """A write-once log of numbered JSON files, each a named tuple of the same type as ``start``."""

    def __init__(self, spark: SparkSession, path: str, start: Entry):
        self._folder = Folder(spark, path)
        self._start = start

    def get(self, entry_id: int) -> Entry | None:
        file = self._folder / f"{entry_id}.json"
        return (
            self._start._replace(**json.loads(file.read_text()))
            if file.exists()
            else None
        )

    def before(self, entry_id: int) -> Entry:
        """Return the latest entry before ``entry_id``, or ``start`` if there is none."""
        return next(filter(None, map(self.get, reversed(range(entry_id)))), self._start)

    def record(self, entry_id: int, entry: Entry) -> Entry:
        """Write the entry unless ``entry_id`` already exists, and return the stored entry."""
        if existing := self.get(entry_id):
            return existing
        self._folder.write_text(f"{entry_id}.json", json.dumps(entry._asdict()))
        return entry
