"""Metadata stored with a stream's output, so that downstream consumers only need its path."""

from __future__ import annotations

import dataclasses
import json

from keyloom.errors import UnknownOutputError, UnsafeOutputError
from keyloom.sources.files import Folder

_FILE = "_descriptor.json"


@dataclasses.dataclass(frozen=True)
class OutputDescriptor:
    """Metadata for reading the rows of an output as keyed records.

    ``kind`` defines how a row is merged with earlier rows of the same key: ``append`` keeps them,
    ``upsert`` replaces them and ``sum`` adds to their values. The ``order`` columns define the row
    order within a key and batch.
    """

    kind: str
    schema: str
    keys: list[str]
    order: list[str]
    values: list[str]

    @classmethod
    def load(cls, output: Folder) -> OutputDescriptor:
        if not (output / _FILE).exists():
            raise UnknownOutputError(
                f"{output.path} is not the output of a stream: it has no {_FILE}"
            )
        return cls(**json.loads((output / _FILE).read_text()))

    def store(self, output: Folder) -> None:
        """Write the descriptor if absent. Raise ``UnsafeOutputError`` if a different one exists."""
        if not (output / _FILE).exists():
            output.write_text(_FILE, json.dumps(dataclasses.asdict(self)))
        elif OutputDescriptor.load(output) != self:
            raise UnsafeOutputError(
                f"{output.path} holds the records of another kind of job"
            )
