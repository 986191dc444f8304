"""Streaming jobs for a key-value store: replication feed, replica maintenance and read replay."""

from __future__ import annotations

import abc
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.functions.integers import INT64_MIN
from keyloom.operators import replication
from keyloom.operators.changelog import is_strictly_newer, get_latest_records
from keyloom.operators.keyvalue import (
    apply_calls_to_state,
    select_writes_and_gets,
    is_write,
)
from keyloom.operators.skew import lookup_join
from keyloom.sources.catalog import live_replica_table, replica_feed
from keyloom.sources.ledger import MetadataLog
from keyloom.sources.schemas import KV_LOG, KV_WRITES
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable, UpsertTable
from keyloom.streaming.job import StatefulJob, StreamJob
from keyloom.streaming.stages import get_staged_upstream
from keyloom.streaming.state import KeyedState


class PrimaryStream(StatefulJob):
    """Base job that deduplicates writes across batches and passes them to ``forward``.

    A write that is not newer than the latest write for its key is a duplicate or is stale. It is
    routed to ``late`` without a version. If ``stage_records`` is set, calls first pass through a
    ``StagedStream``.
    """

    def __init__(self, output: AppendTable, state: str, stage_records: int = 0):
        super().__init__(
            output,
            state,
            get_staged_upstream(output.spark, state, KV_LOG, stage_records),
        )
        watermark_schema = "kv_key string, last_seq bigint"
        self.marks = KeyedState(
            self.spark, f"{state}/marks", watermark_schema, ["kv_key"]
        )
        self.late = AppendTable(self.spark, f"{state}/late", KV_WRITES)

    @abc.abstractmethod
    def forward(self, batch_id: int, calls: DataFrame, writes: DataFrame) -> None:
        """Publish the batch's new ``writes``, which may contain duplicates within the batch."""

    def parts(self, log: DataFrame) -> Sequence[DataFrame]:
        return log, self.marks.recall(log.filter(is_write()))

    def apply(self, batch_id: int, calls: DataFrame, watermarks: DataFrame) -> None:
        writes = calls.filter(is_write()).select("seq", "kv_key", "kv_value")
        if is_strictly_newer(writes, watermarks, "last_seq"):
            with_last_seq = writes.withColumn("last_seq", F.lit(None).cast("bigint"))
        else:
            with_last_seq = materialize(
                lookup_join(writes, watermarks, ["kv_key"], "left"), "writes"
            )
        is_late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        new_writes = with_last_seq.filter(~is_late).drop("last_seq")
        new_watermarks = new_writes.groupBy("kv_key").agg(
            F.max("seq").alias("last_seq")
        )
        run_concurrently(
            self.spark,
            lambda: self.late.append(
                with_last_seq.filter(is_late).distinct(), batch_id
            ),
            lambda: self.marks.update(new_watermarks, batch_id),
            lambda: self.forward(batch_id, calls, new_writes),
        )


class StreamPosition(NamedTuple):
    """A position in a stream, immediately before ``seq`` within ``batch``.

    The default represents a point between batches and precedes all future records.
    """

    batch: int = -1
    seq: int = INT64_MIN


class _FeedProgress(NamedTuple):
    version: int = 0


class ReplicaFeedStream(PrimaryStream):
    """Forwards writes to a backup, assigning consecutive versions across batches.

    If ``joins_at`` is set, the feed starts with a snapshot of the writes that precede the first
    call with a timestamp at or after that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_path: str,
        state: str,
        joins_at: datetime | None = None,
        stage_records: int = 0,
    ):
        super().__init__(replica_feed(spark, feed_path), state, stage_records)
        self.unsent = UpsertTable(spark, f"{state}/unsent", KV_WRITES, ["kv_key"])
        self.joins_at = joins_at
        self._joining = MetadataLog(spark, f"{state}/joining", StreamPosition())
        self._versions = MetadataLog(spark, f"{state}/versions", _FeedProgress())

    def forward(self, batch_id: int, calls: DataFrame, writes: DataFrame) -> None:
        cutover = self._cut(batch_id, calls)
        if cutover is None or cutover.batch == batch_id:
            is_before_cutover = (
                F.lit(True) if cutover is None else F.col("seq") < cutover.seq
            )
            snapshot_writes = writes.filter(is_before_cutover)
            writes = writes.filter(~is_before_cutover)
            self.unsent.append(
                get_latest_records(snapshot_writes, ["kv_key"], "kv_value"), batch_id
            )
        if cutover is not None:
            self._send_copy()
            last_version = self._versions.before(batch_id).version
            updates = self.output.append(
                replication.assign_write_versions(writes, after=last_version),
                batch_id + 1,
            )
            self._versions.record(
                batch_id, _FeedProgress(last_version + updates.count())
            )

    def attach(self) -> None:
        """Attach the backup after the last batch if ``joins_at`` has not been reached.

        Call this once the job has caught up.
        """
        self._joining.record(0, StreamPosition())
        self._send_copy()

    def _cut(self, batch_id: int, calls: DataFrame) -> StreamPosition | None:
        """Return the cutover position, or None if it is not reached by the end of this batch."""
        cutover = self._joining.get(0) if self.joins_at else StreamPosition()
        if (
            cutover is None
            and (seq := replication.get_cutover_seq(calls, self.joins_at)) is not None
        ):
            return self._joining.record(0, StreamPosition(batch_id, seq))
        return cutover

    def _send_copy(self) -> None:
        if self.joins_at and self.output.last() < 0:
            self.output.append(replication.bulk_rows(self.unsent.read()), 0)


class ReplicaStream(StreamJob):
    """Maintains a replica from a feed whose snapshot rows and updates may arrive out of order."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(live_replica_table(spark, output), state)

    def transform(self, feed: DataFrame) -> DataFrame:
        return replication.replica_state(feed)


class ReplayReadsStream(StatefulJob):
    """Resolves each get against the preceding puts. Batches must arrive in ``seq`` order.

    A put that is not newer than the latest write for its key is a duplicate or is stale. A get that
    is not newer than the latest call for its key is a duplicate or is too late to resolve
    correctly. Both are routed to ``late``. Any other late put applies only to unresolved gets. If
    ``stage_records`` is set, calls first pass through a ``StagedStream``.
    """

    def __init__(
        self, spark: SparkSession, output: str, state: str, stage_records: int = 0
    ):
        output_table = AppendTable(spark, output, KV_WRITES, ["kv_key"], ["seq"])
        super().__init__(
            output_table,
            state,
            get_staged_upstream(spark, state, KV_LOG, stage_records),
        )
        store_schema = f"{KV_WRITES}, last_call bigint"
        self.store = KeyedState(spark, f"{state}/store", store_schema, ["kv_key"])
        self.late = AppendTable(spark, f"{state}/late", KV_WRITES)

    def parts(self, log: DataFrame) -> Sequence[DataFrame]:
        calls = select_writes_and_gets(log)
        return calls, self.store.recall(calls)

    def apply(self, batch_id: int, calls: DataFrame, stored: DataFrame) -> None:
        replayed = apply_calls_to_state(stored, calls)
        if is_strictly_newer(calls, stored, "last_call"):
            # There are no late calls, so only the read results depend on the replay.
            calls = stored.unionByName(calls.withColumn("is_old", F.lit(False)), True)
        else:
            calls = replayed = materialize(replayed, "calls")
        write_seq = F.when(F.col("kv_value").isNotNull(), F.col("seq"))
        latest_state = calls.groupBy("kv_key").agg(
            F.max(write_seq).alias("seq"),
            F.max_by("kv_value", write_seq).alias("kv_value"),
            F.max(F.greatest("seq", "last_call")).alias("last_call"),
            F.bool_or(~F.col("is_old")).alias("has_changed"),
        )
        read_results = replayed.filter(
            ~F.col("is_old") & F.col("kv_value").isNull()
        ).withColumn("kv_value", F.coalesce("current", F.lit("")))
        run_concurrently(
            self.spark,
            lambda: self.late.append(calls.filter("is_old"), batch_id),
            lambda: self.store.update(latest_state.filter("has_changed"), batch_id),
            lambda: self.output.append(read_results, batch_id),
        )
