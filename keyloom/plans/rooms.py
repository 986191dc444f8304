"""Queries over the changelogs in ``student_log`` and ``capacity_log``."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.integers import truncating_div
from keyloom.jobs import rooms as jobs
from keyloom.operators import changelog, exposure, rooms, visits
from keyloom.operators.merging import union_keyed_logs
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, row_count
from keyloom.sources.changelog import read_output_stream, to_keyed_records
from keyloom.sources.schemas import CAPACITY, STUDENT
from keyloom.sources.scratch import ScratchDirectory, materialize
from keyloom.sources.tables import load, table_path
from keyloom.streaming.merged_logs import AlignedLogStream, request_alignment_round
from keyloom.streaming.replay import TableReplayer
from keyloom.streaming.rooms import (
    CapacityAlertStream,
    HourlyArrivalsStream,
    LatestByKeyStream,
    RoomOccupancyStream,
    RoomStatusStream,
    TypedChangelogStream,
)
from keyloom.streaming.subscriber import SubscriberStream

# Default time range for the hourly room status query.
FIRST_HOUR = datetime(2024, 3, 4, 1, tzinfo=UTC)
LAST_HOUR = datetime(2024, 3, 18, tzinfo=UTC)


def typed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capacity record with its parsed numeric value and a validity flag."""
    scratch = ScratchDirectory(spark, "capacities")
    source_path = table_path(data_dir, "capacity_log")
    return jobs.type_capacities(
        spark, source_path, scratch.path("typed"), quarantine=scratch.path("rejected")
    )


def rekey_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the student changelog by room, emitting removals and additions."""
    return rooms.room_changes(_load_students(spark, data_dir))


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current occupancy of every room that has ever been occupied."""
    output_path = ScratchDirectory(spark, "students").path("current")
    current_rooms = jobs.current_rooms(
        spark, table_path(data_dir, "student_log"), output_path
    )
    return rooms.room_occupancy(_load_students(spark, data_dir), current_rooms)


def room_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's current occupancy and capacity."""
    return rooms.room_status(
        _load_students(spark, data_dir), _load_capacities(spark, data_dir)
    )


def overloaded_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms that are currently over capacity."""
    return rooms.overloaded_rooms(room_status(spark, data_dir))


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of over-capacity alerts from the stored changelogs."""
    scratch = ScratchDirectory(spark, "alerts")
    log_paths = (table_path(data_dir, name) for name in ("student_log", "capacity_log"))
    return jobs.capacity_alerts(
        spark, *log_paths, scratch.path("alerts"), quarantine=scratch.path("rejected")
    )


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the alert history for subscribers as string records keyed by room."""
    alerts = rooms.capacity_alerts(
        _load_students(spark, data_dir), _load_capacities(spark, data_dir)
    )
    return rooms.alert_records(alerts)


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the alert history into overload episodes, each with its start, end and peak."""
    return rooms.overload_episodes(
        _load_students(spark, data_dir), _load_capacities(spark, data_dir)
    )


def overload_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who was in each room while it was over capacity, how often, and the peak crowding."""
    return exposure.overload_exposure(
        _load_students(spark, data_dir), _load_capacities(spark, data_dir)
    )


def student_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's room visits with their entry, exit and duration."""
    return visits.student_stays(_load_students(spark, data_dir))


def room_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct room-to-room transitions, showing where each room's occupants come from."""
    return visits.room_flows(_load_students(spark, data_dir))


def hourly_room_status(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_HOUR,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Return each occupied room's occupancy and capacity at the start of every hour."""
    students = _load_students(spark, data_dir)
    capacities = _load_capacities(spark, data_dir)
    return visits.hourly_room_status(students, capacities, first, last)


def stream_typed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valid capacity records, deduplicated and normalized to plain decimal."""
    with TableReplayer([_load_capacity_records(spark, data_dir)], "seq") as replayer:
        return replayer.feed(TypedChangelogStream.in_scratch(spark)).drop("ts")


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each student's current room from a changelog stream that includes deletes."""
    with _replay_students(spark, data_dir) as replayer:
        return replayer.feed(LatestByKeyStream.in_scratch(spark)).toDF(
            "student", "room", "seq"
        )


def stream_room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain occupancy per room, decrementing the previous room when a student moves."""
    with _replay_students(spark, data_dir) as replayer:
        return replayer.feed(RoomOccupancyStream.in_scratch(spark))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly arrivals and distinct students per room, handling late and duplicate records."""
    with _replay_students(spark, data_dir) as replayer:
        return replayer.feed(HourlyArrivalsStream.in_scratch(spark))


def stream_room_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a room's occupancy and capacity after each change from either stream."""
    with _replay_both_logs(spark, data_dir) as replayer:
        return replayer.feed(RoomStatusStream.in_scratch(spark))


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each change to an overloaded room, and a single OK when it recovers."""
    with _replay_both_logs(spark, data_dir) as replayer:
        return replayer.feed(CapacityAlertStream.in_scratch(spark))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by returning the alerts from a resumed run and a replay after a reset."""
    with _replay_both_logs(spark, data_dir, parts=2) as replayer:
        initial_job = CapacityAlertStream.in_scratch(spark)
        replayer.feed(initial_job, parts=[0])
        resumed_alerts = replayer.feed(
            CapacityAlertStream(spark, initial_job.output.path, initial_job.state), [1]
        )
        reset_job = CapacityAlertStream.in_scratch(
            spark, stage_records=_stage_size(spark, data_dir, 2)
        )
        reset_job.catch_up(*replayer.sources)
    return resumed_alerts.select(F.lit("resumed").alias("run_name"), "*").union(
        reset_job.result().select(F.lit("replayed"), "*")
    )


def reprocess_backlog(spark: SparkSession, data_dir: str, stages: int = 8) -> DataFrame:
    """Rebuild all alerts in equal-sized stages and return each stage's record and alert counts.

    The job is stopped at its middle stage and resumed to exercise recovery.
    """
    job = CapacityAlertStream.in_scratch(
        spark, stage_records=_stage_size(spark, data_dir, stages)
    )
    with _replay_both_logs(spark, data_dir, parts=1) as replayer:
        replayer.deliver(0)
        job.start(*replayer.sources).stop_when(
            lambda: job.staged.output.last() >= stages // 2
        )
        CapacityAlertStream(spark, job.output.path, job.state).catch_up(
            *replayer.sources
        )
    return job.staged.progress.read()


def align_changelogs(
    spark: SparkSession, data_dir: str, rounds: int = 4, capacity_lag: int = 1
) -> DataFrame:
    """Merge both changelogs into a single ordered log.

    Each log arrives in equal-sized rounds, with the capacity log ``capacity_lag`` rounds behind.
    """
    lags = {STUDENT: 0, CAPACITY: capacity_lag}
    logs_with_lags = zip(_load_both_logs(spark, data_dir), lags.values())
    scheduled_logs = [
        _assign_arrival_rounds(log, rounds, lag) for log, lag in logs_with_lags
    ]
    job = AlignedLogStream.in_scratch(spark)
    with TableReplayer(
        scheduled_logs, "round", cuts=range(rounds + capacity_lag - 1)
    ) as replayer:
        for round_index in replayer.parts:
            replayer.deliver(round_index)
            closed_logs = [
                log_name
                for log_name, lag in lags.items()
                if round_index >= rounds + lag - 1
            ]
            request_alignment_round(
                spark, job.state, f"round-{round_index}", closed_logs
            )
            job.catch_up(*replayer.sources)
    records = job.result().drop("ts")
    return records.withColumnsRenamed({"key": "record_key", "value": "record_value"})


def subscribe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the alerts through a lagging subscriber that reads only the publisher's output."""
    publisher = CapacityAlertStream.in_scratch(spark)
    subscriber = SubscriberStream.in_scratch(spark)
    with _replay_both_logs(spark, data_dir) as replayer:
        for parts in (replayer.parts[:1], replayer.parts[1:]):
            replayer.feed(publisher, parts)
            subscriber.catch_up(
                read_output_stream(replayer.session, publisher.output.path)
            )
    return subscriber.result().toDF("room", "place", "message")


def _load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "student_log")


def _load_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "capacity_log")
    return changelog.accepted(changelog.parse_changelog(log, "room", "capacity"))


def _load_capacity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_keyed_records(load(spark, data_dir, "capacity_log"), "room", "capacity")


def _replay_students(spark: SparkSession, data_dir: str) -> TableReplayer:
    return TableReplayer(
        [to_keyed_records(_load_students(spark, data_dir), "student", "room")], "seq"
    )


def _replay_both_logs(
    spark: SparkSession, data_dir: str, parts: int = 3
) -> TableReplayer:
    return TableReplayer(_load_both_logs(spark, data_dir), "seq", parts)


def _load_both_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    students = to_keyed_records(_load_students(spark, data_dir), "student", "room")
    return [students, _load_capacity_records(spark, data_dir)]


def _stage_size(spark: SparkSession, data_dir: str, stages: int) -> int:
    records = (
        union_keyed_logs(*_load_both_logs(spark, data_dir))
        .select("log_name", "seq")
        .distinct()
    )
    return max(1, math.ceil(records.count() / stages))


def _assign_arrival_rounds(log: DataFrame, rounds: int, lag: int) -> DataFrame:
    """Assign each record an arrival ``round``, starting at ``lag``. Duplicates share a round."""
    distinct_seqs = log.select("seq").distinct()
    aggregations = {"place": row_count(), "records": row_count(Frame.WHOLE)}
    ranked_seqs = SlicedWindow.fit(log, [], ["seq"]).scan(distinct_seqs, aggregations)
    round_index = lag + truncating_div(rounds * (F.col("place") - 1), F.col("records"))
    arrival_rounds = ranked_seqs.select("seq", round_index.alias("round"))
    return materialize(lookup_join(log, arrival_rounds, ["seq"]), "arrivals")
