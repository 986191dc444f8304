"""Streaming jobs over the student and capacity changelogs, read as keyed string records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.errors import MalformedInputError, UnsafeOutputError
from keyloom.operators import changelog, rooms
from keyloom.operators.visits import hourly_arrivals, hourly_arrival_markers
from keyloom.sources.changelog import ARRIVAL, send_to_kafka
from keyloom.sources.ledger import MetadataLog
from keyloom.sources.schemas import CAPACITY, KEYED_RECORDS, STUDENT
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable, SumTable, UpsertTable
from keyloom.streaming.job import (
    ChainedQuery,
    StatefulJob,
    StreamJob,
    materialize_batch,
)
from keyloom.streaming.merged_logs import AlignedLogStream, StagedLogStream, AlertStats
from keyloom.streaming.stages import get_staged_upstream
from keyloom.streaming.state import KeyedState, deduplicate_rows

_RECORDS_SCHEMA = "kind string, key string, value string, seq bigint"
# Sorting is faster with the high-cardinality column first.
_RECORD_KEYS = ["key", "kind"]
_REJECTED_SCHEMA = "seq bigint, key string, text string, status string"
_ARRIVALS_PER_BATCH = 2**36


class TypedChangelogStream(StreamJob):
    """Deduplicates and validates a numeric changelog, normalizing values to plain decimal.

    Records without a key or an integer value are routed to ``quarantine``. In strict mode, an
    invalid number also fails the job before the batch is written. If ``topic`` is set to
    ``kafka://servers/topic``, each stored batch is also published to Kafka.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        quarantine: str | None = None,
        strict: bool = False,
        topic: str | None = None,
    ):
        output_table = AppendTable(
            spark, output, KEYED_RECORDS, ["key"], ["seq"], ["value"]
        )
        super().__init__(output_table, state)
        self.quarantine = AppendTable(
            spark, quarantine or f"{state}/quarantine", _REJECTED_SCHEMA
        )
        self.strict, self.topic = strict, topic

    def transform(self, records: DataFrame) -> DataFrame:
        return deduplicate_rows(records.select("seq", "ts", "key", "value"))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        parsed = changelog.parse_changelog(
            materialize(batch, "records"), "key", "value"
        )
        rejected = self.quarantine.append(changelog.rejected(parsed), batch_id)
        if self.strict:
            _raise_on_invalid(rejected, self.quarantine, batch_id)
        accepted = self.output.append(changelog.accepted(parsed), batch_id)
        if self.topic:
            send_to_kafka(accepted, self.topic)


class LatestByKeyStream(StreamJob):
    """Maintains the latest value per key from unordered records. Deletes are emitted as null."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = "key string, value string, seq bigint"
        super().__init__(UpsertTable(spark, output, schema, ["key"], ["seq"]), state)

    def transform(self, records: DataFrame) -> DataFrame:
        return changelog.get_latest_records(
            records.filter(F.col("key").isNotNull()), ["key"], "value"
        )


class HourlyArrivalsStream(StreamJob):
    """Counts arrivals and distinct students per room and hour, with no limit on lateness."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        schema = "room string, hour_start timestamp, arrivals bigint, students bigint"
        super().__init__(SumTable(spark, output, schema, ["room", "hour_start"]), state)

    def transform(self, students: DataFrame) -> DataFrame:
        renamed = students.withColumnsRenamed({"key": "student", "value": "room"})
        return deduplicate_rows(hourly_arrival_markers(renamed))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        materialize_batch(hourly_arrivals(batch), self.output, batch_id)


class KeyTransitionStream(StatefulJob):
    """Emits each record with its key's ``previous`` value, so a move can decrement the old room.

    A record that is not newer than the latest record for its key is a duplicate or is stale, and is
    routed to ``late``. Capacity records without a room or an integer value are routed to
    ``quarantine``. In strict mode, an invalid number also fails the job before its batch is applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        quarantine: str | None = None,
        strict: bool = False,
        upstream: StreamJob | None = None,
    ):
        output_table = AppendTable(
            spark, f"{state}/moves/log", f"{_RECORDS_SCHEMA}, previous string"
        )
        super().__init__(output_table, f"{state}/moves", upstream)
        self.latest = KeyedState(
            spark, f"{state}/moves/latest", _RECORDS_SCHEMA, _RECORD_KEYS
        )
        self.late = AppendTable(spark, f"{state}/late", _RECORDS_SCHEMA)
        self.quarantine = AppendTable(
            spark, quarantine or f"{state}/quarantine", _REJECTED_SCHEMA
        )
        self.strict = strict

    def parts(
        self, students: DataFrame, capacities: DataFrame | None = None
    ) -> Sequence[DataFrame]:
        records = _tag_with_kind(students.filter(F.col("key").isNotNull()), STUDENT)
        if capacities is not None:
            records = records.unionByName(
                _tag_with_kind(capacities, CAPACITY), allowMissingColumns=True
            )
        return records, self.latest.recall(records)

    def apply(self, batch_id: int, records: DataFrame, stored: DataFrame) -> None:
        parsed = changelog.parse_changelog(
            records.filter(F.col("kind") == CAPACITY), "key", "value"
        )
        rejected = changelog.rejected(parsed).distinct()
        if self.strict:
            _raise_on_invalid(rejected, self.quarantine, batch_id)

        students = records.filter(F.col("kind") == STUDENT)
        valid = students.unionByName(
            _tag_with_kind(changelog.accepted(parsed), CAPACITY)
        )
        transitions = changelog.with_previous_incremental(
            stored, valid, _RECORD_KEYS, "value"
        )
        if ARRIVAL not in valid.columns and changelog.is_strictly_newer(
            records, stored
        ):
            # There are no late records, so only the output depends on the transitions.
            flagged = valid.withColumn("is_old", F.lit(False))
        else:
            flagged = transitions = materialize(transitions, "records")
        new_transitions = transitions.filter(~F.col("is_old"))
        latest_records = changelog.get_latest_records(
            flagged.filter(~F.col("is_old")), _RECORD_KEYS, "value"
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(
                _assign_global_seq(new_transitions, batch_id), batch_id
            ),
            lambda: self.latest.update(latest_records, batch_id),
            lambda: self.late.append(flagged.filter("is_old"), batch_id),
            lambda: self.quarantine.append(rejected, batch_id),
        )


class RoomOccupancyStream(StreamJob):
    """Maintains occupancy per room and emits the counts affected by each batch.

    One query converts student moves into removals and additions, and a second sums them per room.
    If ``stage_records`` is set, records first pass through a ``StagedStream``.
    """

    def __init__(
        self, spark: SparkSession, output: str, state: str, stage_records: int = 0
    ):
        output_table = UpsertTable(
            spark, output, "room string, occupancy bigint", ["room"]
        )
        staged = get_staged_upstream(spark, state, KEYED_RECORDS, stage_records)
        super().__init__(
            output_table, state, KeyTransitionStream(spark, state, upstream=staged)
        )

    @property
    def late(self) -> AppendTable:
        return self.upstream.late

    def transform(self, transitions: DataFrame) -> DataFrame:
        return (
            _get_room_changes(transitions)
            .groupBy("room")
            .agg(F.sum("delta").alias("occupancy"))
        )


class _IngestPipeline(NamedTuple):
    """Configuration of a room stream's upstream queries, which are part of its checkpoint."""

    align: bool = False
    stage_records: int = 0


class RoomStatusStream(StatefulJob):
    """Appends a room's occupancy and capacity whenever either changes.

    Records are applied in ``seq`` order within a batch and in arrival order across batches. They
    first pass through an ``AlignedLogStream`` if ``align`` is set, and a ``StagedLogStream`` if
    ``stage_records`` is set. A resumed job restores these settings automatically. See
    ``KeyTransitionStream`` for the other options.
    """

    output_schema = (
        "room string, seq bigint, step int, occupancy bigint, capacity bigint"
    )
    output_key = "room"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        quarantine: str | None = None,
        strict: bool = False,
        align: bool = False,
        stage_records: int = 0,
    ):
        self._intakes = MetadataLog(spark, f"{state}/intake", _IngestPipeline())
        self._intake = self._intakes.get(0) or _IngestPipeline(align, stage_records)
        if any(
            requested and not saved
            for requested, saved in zip((align, stage_records), self._intake)
        ):
            raise UnsafeOutputError(
                f"{state} was begun without that alignment or staging"
            )
        self.aligned = self.staged = None
        if self._intake.align:
            self.aligned = AlignedLogStream(
                spark, f"{state}/aligned/log", f"{state}/aligned"
            )
        if stage_size := stage_records or self._intake.stage_records:
            self.staged = StagedLogStream(
                spark, f"{state}/staged", stage_size, self._tally, self.aligned
            )
        self._tallies = MetadataLog(spark, f"{state}/tallies", AlertStats())
        transition_stream = KeyTransitionStream(
            spark, state, quarantine, strict, self.staged or self.aligned
        )
        output_table = AppendTable(
            spark, output, self.output_schema, [self.output_key], ["seq", "step"]
        )
        super().__init__(output_table, state, transition_stream)

    @property
    def late(self) -> AppendTable:
        return self.upstream.late

    @property
    def quarantine(self) -> AppendTable:
        return self.upstream.quarantine

    def chain(self, *sources: DataFrame) -> list[ChainedQuery]:
        self._intakes.record(0, self._intake)
        return super().chain(*sources)

    def parts(self, transitions: DataFrame) -> Sequence[DataFrame]:
        return transitions, rooms.room_totals(
            _get_room_changes(transitions), _get_capacity_changes(transitions)
        )

    def apply(self, batch_id: int, transitions: DataFrame, totals: DataFrame) -> None:
        changes = _get_room_changes(transitions)
        capacities = _get_capacity_changes(transitions)
        initial_states = rooms.get_initial_states(totals, changes, capacities)
        steps = rooms.room_steps(changes, capacities, initial_states)
        states = self.reported(
            rooms.room_states(steps, rooms.build_room_window(changes, capacities))
        )
        if self.staged:
            states = materialize(states, "states")
        run_concurrently(
            self.spark,
            lambda: self.emit(states, batch_id),
            lambda: self.staged and self._count_alerts(states, batch_id),
        )

    def reported(self, states: DataFrame) -> DataFrame:
        """Return the steps to pass to ``emit``, which must include all that trigger an alert."""
        return states

    def emit(self, states: DataFrame, batch_id: int) -> None:
        self.output.append(states, batch_id)

    def _count_alerts(self, states: DataFrame, batch_id: int) -> None:
        totals_and_deltas = zip(
            self._tallies.before(batch_id), rooms.alert_balance(states).first()
        )
        self._tallies.record(batch_id, AlertStats(*map(sum, totals_and_deltas)))

    def _tally(self) -> AlertStats:
        return self._tallies.before(self.output.last() + 1)


class CapacityAlertStream(RoomStatusStream):
    """Appends an alert, keyed by room, for each change to an overloaded room and ``OK`` on recovery.

    If ``topic`` is set to ``kafka://servers/topic``, each stored batch is also published to Kafka.
    """

    output_schema = "seq bigint, step int, key string, value string"
    output_key = "key"

    def __init__(self, *args: object, topic: str | None = None, **kwargs: object):
        super().__init__(*args, **kwargs)
        self.topic = topic

    def reported(self, states: DataFrame) -> DataFrame:
        return rooms.filter_alert_steps(states)

    def emit(self, states: DataFrame, batch_id: int) -> None:
        records = self.output.append(
            rooms.alert_records(rooms.alerts(states)), batch_id
        )
        if self.topic:
            send_to_kafka(records, self.topic)

    def result(self) -> DataFrame:
        records = self.output.read().withColumnsRenamed(
            {"key": "room", "value": "message"}
        )
        return records.select("room", "seq", "step", "message")


def _raise_on_invalid(
    rejected: DataFrame, quarantine: AppendTable, batch_id: int
) -> None:
    if not rejected.filter(F.col("status") == "invalid").isEmpty():
        quarantine.append(rejected, batch_id)
        raise MalformedInputError(
            f"a value is not a whole number; see {quarantine.path}"
        )


def _assign_global_seq(records: DataFrame, batch_id: int) -> DataFrame:
    """Replace Kafka offsets, which are only comparable within a key, with a global sequence."""
    if ARRIVAL not in records.columns:
        return records
    return changelog.assign_sequence_numbers(
        records, ARRIVAL, batch_id * _ARRIVALS_PER_BATCH
    )


def _tag_with_kind(records: DataFrame, kind: str) -> DataFrame:
    order_cols = [name for name in ("seq", ARRIVAL) if name in records.columns]
    return records.select(
        F.lit(kind).alias("kind"), "key", F.col("value").cast("string"), *order_cols
    )


def _get_room_changes(transitions: DataFrame) -> DataFrame:
    students = transitions.filter(F.col("kind") == STUDENT).withColumnRenamed(
        "value", "room"
    )
    return changelog.rekey_changes(students, "key", "room")


def _get_capacity_changes(transitions: DataFrame) -> DataFrame:
    capacity_cols = (F.col(name).cast("bigint") for name in ("value", "previous"))
    capacities = transitions.filter(F.col("kind") == CAPACITY).select(
        "seq", "key", *capacity_cols
    )
    return capacities.toDF("seq", "room", "capacity", "previous")
