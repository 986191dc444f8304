"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics for choosing a join strategy.
"""

from __future__ import annotations

import functools
import itertools
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.sources.files import ManagedFolder

_current_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "enclosing_block", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise KeyloomError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="keyloom-")).as_uri()


class ScratchDirectory:
    """A private temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, get_checkpoint_root(spark), f"keyloom-{label}"
        )
        self._folder.remove_on_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a scan of the result."""
        path = self.path(f"table-{next(self._numbers)}")
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back in ``session`` (default: their own).

    The table is deleted when the enclosing ``temporary_tables`` block or the application exits.
    """
    scratch = ScratchDirectory(session or rows.sparkSession, label)
    if (exit_stack := _current_exit_stack.get()) is not None:
        exit_stack.enter_context(scratch)
    return scratch.store(rows)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete tables materialized inside the block on exit. Write results out before it ends."""
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _current_exit_stack.reset, _current_exit_stack.set(exit_stack)
        )
        yield
