"""Jobs that merge the student and capacity changelogs into one input log for the room streams.

The room streams process all available records as one batch. These jobs control that input: one
keeps the faster log from running ahead of the other, and one splits a backlog into bounded stages.
Both require the logs to share a common ``seq``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.operators.merging import (
    assign_merge_order,
    get_release_watermark,
    union_keyed_logs,
)
from keyloom.sources.changelog import read_merged_log
from keyloom.sources.files import Folder
from keyloom.sources.ledger import MetadataLog
from keyloom.sources.schemas import LOGS, MERGED_RECORDS
from keyloom.sources.tables import create_file_stream_reader
from keyloom.sources.versions import AppendTable
from keyloom.streaming.job import StatefulJob, StreamJob
from keyloom.streaming.stages import StagedStream
from keyloom.streaming.state import deduplicate_rows

_NOTIFICATIONS = "notices"


class _AlignmentState(NamedTuple):
    """Progress of both logs after a round. ``held`` lists buffered batches and ``seq`` ranges."""

    reached: dict[str, int] = {}
    closed: list[str] = []
    published_seq: int | None = None
    places: int = 0
    held: list[list[int]] = []


class AlignedLogStream(StatefulJob):
    """Buffers each record until both logs have either closed or reached its ``seq``.

    Each batch is one alignment round. Released records are assigned a ``released_round`` and a
    consecutive ``place`` in ``seq`` order. Duplicates are dropped, and new records below the
    published ``seq`` are routed to ``late``. A buffered record is written once and reread only when
    the watermark reaches its batch's ``seq`` range, so a long lag costs no more than a short one.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = f"{MERGED_RECORDS}, released_round int, place bigint"
        output_table = AppendTable(
            spark, output, schema, ["log_name", "key"], ["place"], ["value"]
        )
        super().__init__(output_table, state)
        self.held = AppendTable(spark, f"{state}/held", MERGED_RECORDS)
        self.late = AppendTable(spark, f"{state}/late", MERGED_RECORDS)
        self._rounds = MetadataLog(spark, f"{state}/rounds", _AlignmentState())

    def follow(self, session: SparkSession) -> Sequence[DataFrame]:
        self.output.create()
        return read_merged_log(session, self.output.path)

    def parts(self, students: DataFrame, capacities: DataFrame) -> Sequence[DataFrame]:
        # Notifications are listed first so a log never appears closed before its last file is seen.
        reader = create_file_stream_reader(students.sparkSession).schema(
            "closed array<string>"
        )
        notifications = reader.json(
            (Folder(self.spark, self.state) / _NOTIFICATIONS).create().path
        )
        return notifications, deduplicate_rows(union_keyed_logs(students, capacities))

    def apply(
        self, batch_id: int, notifications: DataFrame, incoming: DataFrame
    ) -> None:
        previous = self._rounds.before(batch_id)
        seq = F.col("seq")
        current = self._advanced(previous, notifications, incoming)
        watermark, prev_watermark = (
            F.lit(state.published_seq).cast("bigint") for state in (current, previous)
        )
        is_late, is_ready = (
            F.coalesce(cond, F.lit(False))
            for cond in (seq < prev_watermark, seq <= watermark)
        )

        def is_reached(position: int) -> bool:
            return (
                current.published_seq is not None and position <= current.published_seq
            )

        buffered = self.held.batch(
            *(batch for batch, min_seq, _ in previous.held if is_reached(min_seq))
        )
        buffered = buffered.filter(F.coalesce(seq > prev_watermark, F.lit(True)))
        released = assign_merge_order(
            incoming.filter(~is_late).unionByName(buffered).filter(is_ready)
        )
        released = released.withColumns(
            {
                "place": previous.places + F.col("place"),
                "released_round": F.lit(batch_id + 1),
            }
        )
        seq_bounds = F.min(seq), F.max(seq)
        released_count, (min_seq, max_seq), _ = run_concurrently(
            self.spark,
            lambda: self.output.append(released, batch_id).count(),
            lambda: self.held.append(incoming.filter(~is_ready), batch_id)
            .agg(*seq_bounds)
            .first(),
            lambda: self.late.append(incoming.filter(is_late), batch_id),
        )
        pending_batches = [entry for entry in previous.held if not is_reached(entry[2])]
        pending_batches += [] if min_seq is None else [[batch_id, min_seq, max_seq]]
        self._rounds.record(
            batch_id,
            current._replace(
                places=previous.places + released_count, held=pending_batches
            ),
        )

    def _advanced(
        self, previous: _AlignmentState, notifications: DataFrame, incoming: DataFrame
    ) -> _AlignmentState:
        batch_max_seqs, newly_closed = run_concurrently(
            self.spark,
            incoming.groupBy("log_name").agg(F.max("seq")).collect,
            notifications.select(F.explode("closed")).distinct().collect,
        )
        max_seqs = previous.reached | {
            log: max(seq, previous.reached.get(log, seq)) for log, seq in batch_max_seqs
        }
        closed = sorted({*previous.closed, *(log for (log,) in newly_closed)})
        watermark = get_release_watermark(max_seqs, closed)
        return previous._replace(
            reached=max_seqs, closed=closed, published_seq=watermark
        )


def request_alignment_round(
    spark: SparkSession, state: str, name: str, closed_logs: Collection[str] = ()
) -> None:
    """Request an ``AlignedLogStream`` round that marks ``closed_logs`` as complete.

    The round runs even if there are no new records. Requests are idempotent per ``name`` and can be
    made whether or not the job is running.
    """
    if unknown := set(closed_logs) - set(LOGS):
        raise ValueError(f"there is no log named {unknown.pop()!r}")
    notifications_dir = Folder(spark, state) / _NOTIFICATIONS
    if not (notifications_dir / f"{name}.json").exists():
        notifications_dir.write_text(
            f"{name}.json", json.dumps({"closed": list(closed_logs)})
        )


class AlertStats(NamedTuple):
    """Cumulative alert count and number of currently overloaded rooms."""

    alerts: int = 0
    overloaded_rooms: int = 0


class StagedLogStream(StagedStream):
    """Releases both logs in stages, recording alert metrics in ``progress`` after each stage."""

    progress_schema = (
        f"{StagedStream.progress_schema}, alerts bigint, overloaded_rooms bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        stage_records: int,
        get_alert_stats: Callable[[], AlertStats],
        upstream: StreamJob | None = None,
    ):
        super().__init__(spark, state, MERGED_RECORDS, stage_records, upstream)
        self._tallies = MetadataLog(spark, f"{state}/tallies", AlertStats())
        self._tally = get_alert_stats

    def follow(self, session: SparkSession) -> Sequence[DataFrame]:
        self.output.create()
        return read_merged_log(session, self.output.path)

    def transform(self, students: DataFrame, capacities: DataFrame) -> DataFrame:
        return union_keyed_logs(students, capacities)

    def in_order(self, records: DataFrame) -> DataFrame:
        return assign_merge_order(records)

    def figures(self, stage: int) -> Mapping[str, int]:
        stats = self._tallies.record(stage, self._tally())
        return stats._replace(
            alerts=stats.alerts - self._tallies.before(stage).alerts
        )._asdict()
