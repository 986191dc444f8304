"""Base classes for streaming jobs with a state directory, an output table and exactly-once writes.

Table writes are idempotent by batch ID. Retrying a failed batch completes the outstanding writes
and leaves already committed ones unchanged.

A job that needs state under different keys runs as a chain of queries, each consuming the output
of its ``upstream`` job.
"""

from __future__ import annotations

import abc
import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyloom.errors import JobInterruptedError, UnsafeOutputError
from keyloom.sources.files import Folder
from keyloom.sources.scratch import ScratchDirectory, materialize, temporary_tables
from keyloom.sources.versions import AppendTable
from keyloom.streaming.running import RunningJob
from keyloom.streaming.state import State

CHECKPOINT_DIR = "checkpoint"
_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


class ChainedQuery(NamedTuple):
    """One query in a chain: a job and its source streams."""

    job: StreamJob
    sources: Sequence[DataFrame]


class StreamJob(abc.ABC):
    """Base class for checkpointed streaming jobs.

    Reuse ``state_dir`` to resume a job, or use a new state directory and output to start over.
    """

    output_mode = "update"
    # Whether the job may read a source that cannot snapshot its available data at query start.
    has_open_sources = False

    def __init__(
        self, output: AppendTable, state_dir: str, upstream: StreamJob | None = None
    ):
        self.spark = output.spark
        self.output = output
        self.state = state_dir
        self.upstream = upstream
        self._query: StreamingQuery | None = None
        self._downstream: Sequence[StreamingQuery] = ()

    @classmethod
    def in_scratch(cls, spark: SparkSession, **options: object) -> Self:
        """Create a job with temporary output and state that last until the application exits."""
        scratch_dir = ScratchDirectory(spark, "stream")
        return cls(
            spark, scratch_dir.path("output"), scratch_dir.path("state"), **options
        )

    @abc.abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``publish``."""

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        materialize_batch(batch_df, self.output, batch_id)

    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""
        return self.output.read()

    def follow(self, spark: SparkSession) -> Sequence[DataFrame]:
        """Return the source streams for a downstream job."""
        return [self.output.follow(spark)]

    def chain(self, *sources: DataFrame) -> list[ChainedQuery]:
        """Return the job's queries in order, starting with the one that reads ``sources``."""
        if self.upstream is None:
            return [ChainedQuery(self, sources)]
        upstream_queries = self.upstream.chain(*sources)
        return [
            *upstream_queries,
            ChainedQuery(self, self.upstream.follow(sources[0].sparkSession)),
        ]

    def start(
        self,
        *sources: DataFrame,
        every: str | None = None,
        after_batch: Callable[[], None] | None = None,
    ) -> RunningJob:
        """Process available data and stop, or keep running with ``every`` as the trigger interval.

        ``after_batch`` is called after each source micro-batch and may supply more input.
        """
        first_step, *downstream_steps = steps = self.chain(*sources)
        for step in steps:
            step.job._prepare()
        queries: list[StreamingQuery] = []
        try:
            for step in reversed(downstream_steps):
                queries.insert(
                    0,
                    step.job._launch(
                        step.sources, _IMMEDIATE_TRIGGER_INTERVAL, queries
                    ),
                )
            # The availableNow trigger would miss data written after the query starts.
            needs_polling = (
                after_batch
                or first_step.job.has_open_sources
                or first_step.job._states()
            )
            interval = every or (_IMMEDIATE_TRIGGER_INTERVAL if needs_polling else None)
            queries.insert(
                0,
                first_step.job._launch(
                    first_step.sources, interval, queries, after_batch
                ),
            )
        except Exception:
            for query in queries:
                query.stop()
            raise
        return RunningJob(queries, until_idle=every is None)

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*sources).awaitTermination()

    def wait_for_downstream(self) -> None:
        """Block the current batch until downstream queries have processed all published data."""
        for query in self._downstream:
            query.processAllAvailable()
        if not all(
            query.isActive for query in (self._query, *self._downstream) if query
        ):
            raise JobInterruptedError("the job was stopped in the middle of a batch")

    def _states(self) -> list[State]:
        return [attr for attr in vars(self).values() if isinstance(attr, State)]

    def _checkpoint(self) -> Folder:
        return Folder(self.spark, self.state) / CHECKPOINT_DIR

    def _tables(self) -> list[AppendTable]:
        tables = [attr for attr in vars(self).values() if isinstance(attr, AppendTable)]
        return tables + [state.changes for state in self._states()]

    def _prepare(self) -> None:
        """Create the job's tables, rejecting any that already contain batches on a new run.

        A new run starts at batch ID 0 and would mistake another run's batches for its own.
        """
        is_new_run = not self._checkpoint().exists()
        for table in self._tables():
            if is_new_run and table.last() >= 0:
                raise UnsafeOutputError(
                    f"{table.path} belongs to a run with another checkpoint"
                )
            table.create()

    def _launch(
        self,
        sources: Sequence[DataFrame],
        every: str | None,
        downstream: Sequence[StreamingQuery],
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                self.publish(batch_df, batch_id)
            if after_batch:
                after_batch()

        self._query, self._downstream = None, tuple(downstream)
        writer = self.transform(*sources).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self._checkpoint().path)
        self._query = start_query(writer.foreachBatch(process_batch), every)
        return self._query


class StatefulJob(StreamJob):
    """A job that processes each batch's records together with matching state store rows."""

    @abc.abstractmethod
    def parts(self, *sources: DataFrame) -> Sequence[DataFrame]:
        """Return the streams whose micro-batches are passed to ``apply``, input records first."""

    @abc.abstractmethod
    def apply(self, batch_id: int, *parts: DataFrame) -> None:
        """Write a batch's output and state updates."""

    def transform(self, *sources: DataFrame) -> DataFrame:
        # Use flat columns rather than structs so reading one part can skip the other parts' rows.
        parts = self.parts(*sources)
        self._columns = [
            {f"part{index}_{name}": name for name in part.columns}
            for index, part in enumerate(parts)
        ]
        tagged_parts = (
            part.toDF(*self._columns[index]).withColumn("part", F.lit(index))
            for index, part in enumerate(parts)
        )
        return functools.reduce(lambda acc, df: acc.unionByName(df, True), tagged_parts)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, "batch", self.spark)
        parts = [
            materialized_df.filter(F.col("part") == index)
            .select(*column_map)
            .toDF(*column_map.values())
            for index, column_map in enumerate(self._columns)
        ]
        # A micro-batch with no records only loads the previous batch's changes into the state store.
        if not (self._states() and parts[0].isEmpty()):
            self.apply(batch_id, *parts)


def start_query(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def materialize_batch(
    batch_df: DataFrame, table: AppendTable, batch_id: int
) -> DataFrame:
    """Write a micro-batch to ``table`` exactly once and return the stored batch."""
    if table.is_committed(batch_id):
        # An earlier attempt wrote the rows, but the batch must run for the state store to commit.
        batch_df.write.format("noop").mode("append").save()
    return table.append(batch_df, batch_id)
