"""Key-value store replication across primary failovers and backup membership changes."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.integers import INT64_MIN
from keyloom.operators import replication
from keyloom.operators.changelog import get_latest_records
from keyloom.operators.membership import Epoch, Event, Term, plan_terms
from keyloom.sources.catalog import replica_feed
from keyloom.sources.ledger import MetadataLog
from keyloom.sources.schemas import KV_WRITES
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable, UpsertTable
from keyloom.streaming.job import ChainedQuery
from keyloom.streaming.keyvalue import StreamPosition, PrimaryStream, ReplicaStream


class _FeedProgress(NamedTuple):
    """The last version assigned by a term's primary."""

    term: int = 0
    version: int = 0


class ReplicaSetStream(PrimaryStream):
    """Writes one feed per ``plan_terms`` epoch and maintains each replica from its own feed only.

    A feed starts with a new snapshot, followed by the epoch's versioned writes. A primary's state
    consists of its replica at promotion plus all writes accepted since, whether or not a backup was
    attached. Only forwarded writes are versioned, starting at 1. New events may be appended to
    ``events`` when resuming a job.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds_path: str,
        replicas_path: str,
        state: str,
        events: Sequence[Event],
        stage_records: int = 0,
    ):
        accepted_writes = UpsertTable(
            spark, f"{state}/taken", f"term int, {KV_WRITES}", ["term", "kv_key"]
        )
        super().__init__(accepted_writes, state, stage_records)
        self.events = list(events)
        self.terms = plan_terms(events)
        epochs = [epoch for term in self.terms for epoch in term.epochs]
        self.feeds = {
            epoch: replica_feed(spark, f"{feeds_path}/{epoch.name}") for epoch in epochs
        }
        self.backups = {
            epoch: ReplicaStream(
                spark, f"{replicas_path}/{epoch.name}", f"{state}/{epoch.name}"
            )
            for epoch in epochs
        }
        self._cuts = MetadataLog(spark, f"{state}/events", StreamPosition())
        self._versions = MetadataLog(spark, f"{state}/versions", _FeedProgress())

    def chain(self, *sources: DataFrame) -> list[ChainedQuery]:
        feeds = ([feed.follow(sources[0].sparkSession)] for feed in self.feeds.values())
        return [
            *super().chain(*sources),
            *map(ChainedQuery, self.backups.values(), feeds),
        ]

    def forward(self, batch_id: int, calls: DataFrame, writes: DataFrame) -> None:
        cutovers = self._place_events(batch_id, calls)
        start_period = sum(cutover.batch < batch_id for cutover in cutovers)
        cutover_flags = (
            (F.col("seq") >= cutover.seq).cast("int")
            for cutover in cutovers[start_period:]
        )
        writes = writes.withColumn(
            "period", sum(cutover_flags, start=F.lit(start_period))
        )
        progress = self._versions.before(batch_id)
        for term_index, term in enumerate(self.terms):
            started_epochs = [
                epoch for epoch in term.epochs if epoch.periods.start <= len(cutovers)
            ]
            for epoch in started_epochs:
                self._send_copy(term, epoch, batch_id, writes)
            if active_epochs := [
                epoch for epoch in started_epochs if epoch.periods.stop > start_period
            ]:
                last_version = progress.version if progress.term == term_index else 0
                progress = _FeedProgress(
                    term_index,
                    self._send_updates(active_epochs, batch_id, writes, last_version),
                )
        term_end_flags = (
            (F.col("period") >= term.periods.stop).cast("int") for term in self.terms
        )
        accepted_writes = writes.withColumn("term", sum(term_end_flags, start=F.lit(0)))
        self.output.append(
            get_latest_records(accepted_writes, ["term", "kv_key"], "kv_value"),
            batch_id,
        )
        self._versions.record(batch_id, progress)

    def finish(self, log: DataFrame) -> None:
        """Process all available input, then apply any pending events after the last call."""
        pipeline = self.start(log, every="0 seconds")
        try:
            pipeline.processAllAvailable()
            for index in range(len(self.events)):
                self._cuts.record(index, StreamPosition())
            for term in self.terms:
                for epoch in term.epochs:
                    self._send_copy(term, epoch)
            pipeline.processAllAvailable()
        finally:
            pipeline.stop()

    def result(self) -> DataFrame:
        """Return each epoch's replica as ``(node, epoch, kv_key, kv_value, write_version)``."""
        replicas = (
            job.result().select(
                F.lit(epoch.node).alias("node"), F.lit(epoch.name).alias("epoch"), "*"
            )
            for epoch, job in self.backups.items()
        )
        schema = "node int, epoch string, kv_key string, kv_value string, write_version bigint"
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        return functools.reduce(DataFrame.unionByName, replicas, empty_df)

    def _tables(self) -> list[AppendTable]:
        return [*super()._tables(), *self.feeds.values()]

    def _place_events(self, batch_id: int, calls: DataFrame) -> list[StreamPosition]:
        """Return the cutover positions of events that have occurred by the end of this batch."""
        cutovers = [self._cuts.get(index) for index in range(len(self.events))]
        if None in cutovers:
            first_seqs = (
                F.min(F.when(F.col("ts") >= event.at, F.col("seq")))
                for event in self.events
            )
            for index, seq in enumerate(calls.agg(*first_seqs).first()):
                if seq is not None:
                    cutovers[index] = self._cuts.record(
                        index, StreamPosition(batch_id, seq)
                    )
        return list(filter(None, cutovers))

    def _send_copy(
        self,
        term: Term,
        epoch: Epoch,
        batch_id: int | None = None,
        writes: DataFrame | None = None,
    ) -> None:
        """Initialize the feed with a snapshot of the primary at epoch start, if not already done."""
        if self.feeds[epoch].last() >= 0:
            return
        snapshot = self.output.read(batch_id).filter(
            F.col("term") == self.terms.index(term)
        )
        if writes is not None:
            prior_periods = range(term.periods.start, epoch.periods.start)
            snapshot = snapshot.unionByName(
                writes.filter(_in_period_range(prior_periods)), allowMissingColumns=True
            )
        if term.promoted:
            self.wait_for_downstream()
            promoted_replica = (
                self.backups[term.promoted].result().withColumn("seq", F.lit(INT64_MIN))
            )
            snapshot = snapshot.unionByName(promoted_replica, allowMissingColumns=True)
        self.feeds[epoch].append(replication.bulk_rows(snapshot), 0)

    def _send_updates(
        self,
        epochs: Sequence[Epoch],
        batch_id: int,
        writes: DataFrame,
        last_version: int,
    ) -> int:
        """Forward writes to the matching epochs of one term and return the last version."""
        replicated_periods = {period for epoch in epochs for period in epoch.periods}
        updates = replication.assign_write_versions(
            writes.filter(F.col("period").isin(replicated_periods)), last_version
        )
        updates = materialize(updates, "updates")
        for epoch in epochs:
            self.feeds[epoch].append(
                updates.filter(_in_period_range(epoch.periods)), batch_id + 1
            )
        return last_version + updates.count()


def _in_period_range(periods: range) -> Column:
    return (F.col("period") >= periods.start) & (F.col("period") < periods.stop)
