"""Compute room occupancy and over-capacity alerts from student and capacity changelogs.

``students`` has ``seq``, ``student`` and ``room``; ``capacities`` has ``seq``, ``room`` and a
numeric ``capacity``. Both share one ``seq`` ordering and treat a null value as a tombstone.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.functions.integers import INT64_MIN
from keyloom.operators.changelog import latest_by_key, rekey_changes, with_previous
from keyloom.operators.windows import (
    WindowAggregate,
    Frame,
    SlicedWindow,
    nearest,
    total,
)
from keyloom.sources.scratch import materialize

CAPACITY_STEP = 2
RECOVERED_MESSAGE = "OK"

_INITIAL_STEP = -1


def drop_null_students(students: DataFrame) -> DataFrame:
    return students.filter(F.col("student").isNotNull())


def room_changes(students: DataFrame) -> DataFrame:
    """Convert student records to ``(seq, step, room, student, delta)`` exit and entry events."""
    moves = with_previous(drop_null_students(students), ["student"], "room")
    return rekey_changes(moves, "student", "room")


def current_rooms(students: DataFrame) -> DataFrame:
    """Return ``(student, room, seq)`` for each student currently in a room."""
    return latest_by_key(drop_null_students(students), ["student"], "room")


def room_occupancy(students: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Return ``(room, occupancy)`` for every room ever entered, with 0 for rooms now empty.

    Pass the result of ``current_rooms`` as ``current`` to avoid recomputing it.
    """
    occupants = (current_rooms(students) if current is None else current).select(
        "room", "student"
    )
    visited_rooms = (
        drop_null_students(students).filter(F.col("room").isNotNull()).select("room")
    )
    return (
        occupants.unionByName(visited_rooms, allowMissingColumns=True)
        .groupBy("room")
        .agg(F.count("student").alias("occupancy"))
    )


def room_status(students: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the current ``(room, occupancy, capacity)``, with nulls for unknown values."""
    latest_capacities = latest_by_key(capacities, ["room"], "capacity").drop("seq")
    return room_occupancy(students).join(latest_capacities, "room", "full")


def is_overloaded(occupancy: Column, capacity: Column) -> Column:
    """Check whether occupancy strictly exceeds capacity; false if either is null."""
    return F.coalesce(occupancy > capacity, F.lit(False))


def overloaded_rooms(status: DataFrame) -> DataFrame:
    return status.filter(is_overloaded(F.col("occupancy"), F.col("capacity")))


def build_room_window(*parts: DataFrame) -> SlicedWindow:
    """Build a window over each room's steps, slicing the hot keys in ``parts`` by ``seq``."""
    records = functools.reduce(
        DataFrame.union, (df.select("room", "seq") for df in parts)
    )
    return SlicedWindow.fit(records, ["room"], ["seq"], then_by=["step"])


def room_steps(
    changes: DataFrame,
    capacities: DataFrame,
    initial_states: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Union occupancy changes (``delta``) and capacity updates (``setting``) into per-room steps.

    For incremental processing, ``initial_states`` holds ``(room, occupancy, capacity)`` before the
    first step. ``carried`` lists the columns to pass through from ``changes``.
    """
    setting = F.struct("capacity").alias("setting")
    moves = changes.select(
        "room", "seq", "step", F.col("delta").cast("bigint"), *carried
    )
    steps = moves.unionByName(
        capacities.select(
            "room", "seq", F.lit(CAPACITY_STEP).alias("step"), setting
        ).distinct(),
        allowMissingColumns=True,
    )
    if initial_states is None:
        return steps
    initial_position = [
        F.lit(INT64_MIN).alias("seq"),
        F.lit(_INITIAL_STEP).alias("step"),
    ]
    return steps.unionByName(
        initial_states.select(
            "room", *initial_position, F.col("occupancy").alias("delta"), setting
        )
    )


def room_totals(changes: DataFrame, capacities: DataFrame) -> DataFrame:
    """Aggregate each room's ``occupancy``, number of ``moves`` and latest ``capacity``.

    Supports streaming.
    """
    capacity_updates = capacities.select(
        "room", "capacity", F.col("seq").alias("set_at")
    )
    return (
        changes.select("room", "delta")
        .unionByName(capacity_updates, allowMissingColumns=True)
        .groupBy("room")
        .agg(
            F.sum("delta").alias("occupancy"),
            F.count("delta").alias("moves"),
            F.max_by("capacity", "set_at").alias("capacity"),
        )
    )


def get_initial_states(
    totals: DataFrame, changes: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Return ``(room, occupancy, capacity)`` before the latest batch included in ``room_totals``.

    Reverses the batch's occupancy changes and restores the ``previous`` capacity from each room's
    first capacity record.
    """
    reversals = changes.select("room", -F.col("delta"), F.lit(-1)).toDF(
        "room", "occupancy", "moves"
    )
    previous_capacities = capacities.select(
        "room", F.col("previous").alias("capacity"), "seq"
    )
    # Numeric aggregates use hash aggregation; ordering by a struct would sort all the changes.
    capacity = F.when(F.count("seq") > 0, F.min_by("capacity", "seq")).otherwise(
        F.max("capacity")
    )
    return (
        totals.unionByName(previous_capacities, allowMissingColumns=True)
        .unionByName(reversals, allowMissingColumns=True)
        .groupBy("room")
        .agg(
            F.when(F.sum("moves") > 0, F.sum("occupancy")).alias("occupancy"),
            capacity.alias("capacity"),
        )
    )


def room_states(
    steps: DataFrame, order: SlicedWindow, *more: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute ``occupancy`` and ``capacity`` after each step, and ``was_overloaded`` before it.

    ``more`` holds additional stages of window aggregates to evaluate in the same scan.
    """
    aggregates = {
        "occupancy": total("delta"),
        "limit": nearest("setting"),
        "old_occupancy": total("delta", Frame.BEFORE),
        "old_limit": nearest("setting", Frame.BEFORE),
    }
    return (
        order.scan(steps, aggregates, *more)
        .filter(F.col("step") != _INITIAL_STEP)
        .withColumns(
            {"capacity": F.col("limit.capacity"), "was_overloaded": _was_overloaded()}
        )
        .drop("delta", "setting", "limit", "old_occupancy", "old_limit")
    )


def filter_alert_steps(states: DataFrame) -> DataFrame:
    """Keep the steps that trigger an alert: the room is overloaded just before or after them."""
    overloaded = is_overloaded(F.col("occupancy"), F.col("capacity"))
    return states.filter(overloaded | F.col("was_overloaded"))


def alerts(states: DataFrame) -> DataFrame:
    """Return alerts as ``(room, seq, step, message)``.

    The message is the occupancy while the room is overloaded, then a single ``OK`` on recovery.
    """
    overloaded = is_overloaded(F.col("occupancy"), F.col("capacity"))
    message = F.when(overloaded, F.col("occupancy").cast("string")).otherwise(
        RECOVERED_MESSAGE
    )
    return filter_alert_steps(states).select(
        "room", "seq", "step", message.alias("message")
    )


def alert_balance(states: DataFrame) -> DataFrame:
    """Return one row with the number of ``alerts`` and the net ``change`` in overloaded rooms."""
    overloaded = is_overloaded(F.col("occupancy"), F.col("capacity"))
    was_overloaded = F.col("was_overloaded")
    change = F.count_if(overloaded) - F.count_if(was_overloaded)
    return states.agg(
        F.count_if(overloaded | was_overloaded).alias("alerts"), change.alias("change")
    )


def alert_records(alert_rows: DataFrame) -> DataFrame:
    """Format alerts as string key-value records keyed by room."""
    records = alert_rows.withColumnsRenamed({"room": "key", "message": "value"})
    return records.select("seq", "step", "key", "value")


def capacity_alerts(students: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the full alert history, matching the streaming output for the same records."""
    return alerts(room_states_from_logs(students, capacities))


def overload_episodes(students: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the start, end (if any), alert count and peak of each continuous room overload."""
    overloaded = is_overloaded(F.col("occupancy"), F.col("capacity"))
    # An episode starts at the latest step where the room was not already overloaded.
    episode_start = {"start_seq": nearest(F.when(~_was_overloaded(), F.col("seq")))}
    return (
        room_states_from_logs(students, capacities, episode_start)
        .filter(overloaded | F.col("was_overloaded"))
        .groupBy("room", "start_seq")
        .agg(
            F.max(F.when(~overloaded, F.col("seq"))).alias("end_seq"),
            F.count_if(overloaded).alias("alerts"),
            F.max(F.when(overloaded, F.col("occupancy"))).alias("peak_occupancy"),
        )
    )


def room_states_from_logs(
    students: DataFrame,
    capacities: DataFrame,
    *more: Mapping[str, WindowAggregate],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute ``room_states`` from the complete student and capacity changelogs."""
    changes, window = run_concurrently(
        students.sparkSession,
        lambda: room_changes(students),
        lambda: build_room_window(students, capacities),
    )
    steps = room_steps(changes, capacities, carried=carried)
    if window.cuts is not None:
        # Hot rooms are reread for their slice summaries; materialize to avoid re-sorting students.
        steps = materialize(steps, "room-steps")
        # Refit: entries identify hot rooms (exits cannot outnumber them) but not when exits occur.
        window = build_room_window(steps)
    return room_states(steps, window, *more)


def _was_overloaded() -> Column:
    return is_overloaded(F.col("old_occupancy"), F.col("old_limit.capacity"))
