"""Student movement analytics: stays, flows between rooms, and hourly metrics."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.clock import epoch_hour, hour_start
from keyloom.operators.changelog import rekey_changes, with_previous
from keyloom.operators.rooms import is_overloaded, drop_null_students
from keyloom.operators.windows import Frame, SlicedWindow, run_detection_steps, total
from keyloom.sources.scratch import materialize


def student_stays(students: DataFrame) -> DataFrame:
    """Group a student's consecutive records in one room into a stay with entry, exit and duration.

    Negative durations caused by clock skew are clamped to 0. An open stay has a null exit and
    duration.
    """
    records = drop_null_students(students).select("seq", "ts", "student", "room")
    run_steps = run_detection_steps(
        F.struct("room"), mark=F.struct("seq", F.unix_micros("ts").alias("time_us"))
    )
    elapsed = F.col("next_run.time_us") - F.col("run.time_us")
    return (
        SlicedWindow.fit(records, ["student"], ["seq"])
        .scan(records, *run_steps, distinct=True)
        .filter(F.col("room").isNotNull())
        .groupBy("student", F.col("run.seq").alias("entered_seq"), "room")
        .agg(
            F.count("*").alias("records"),
            F.max("next_run.seq").alias("left_seq"),
            F.max(F.when(elapsed < 0, 0).otherwise(elapsed)).alias("duration_us"),
        )
    )


def room_flows(students: DataFrame) -> DataFrame:
    """Count direct moves between different rooms, with each origin's share of the target inflow."""
    flows = (
        with_previous(drop_null_students(students), ["student"], "room")
        .filter(F.col("previous") != F.col("room"))
        .groupBy(F.col("previous").alias("from_room"), F.col("room").alias("to_room"))
        .agg(F.count("*").alias("moves"), F.count_distinct("student").alias("students"))
        .transform(materialize, "flows")
    )
    return (
        SlicedWindow.fit(flows, ["to_room"], ["from_room"])
        .scan(flows, {"inflow": total("moves", Frame.WHOLE)})
        .select(
            *flows.columns, (F.col("moves") / F.col("inflow")).alias("inflow_share")
        )
    )


def hourly_arrival_markers(students: DataFrame) -> DataFrame:
    """Emit a ``seq`` row and a ``student`` row for each arrival, keyed by room and UTC hour.

    This lets a single deduplication drop both duplicate records and repeat visitors.
    """
    arrival_marker = F.struct(F.col("seq"), F.lit(None).cast("string").alias("student"))
    visitor_marker = F.struct(F.lit(None).cast("bigint").alias("seq"), F.col("student"))
    hour = hour_start(epoch_hour(F.col("ts"))).alias("hour_start")
    return (
        drop_null_students(students)
        .filter(F.col("room").isNotNull())
        .select("room", hour, F.inline(F.array(arrival_marker, visitor_marker)))
    )


def hourly_arrivals(markers: DataFrame) -> DataFrame:
    """Count ``arrivals`` and ``students`` per room and hour from deduplicated arrival markers."""
    return markers.groupBy("room", "hour_start").agg(
        F.count("seq").alias("arrivals"), F.count("student").alias("students")
    )


def hourly_room_status(
    students: DataFrame, capacities: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Snapshot each occupied room's occupancy and capacity at every UTC hour from start to end.

    A record takes effect at the first hour boundary after its ``ts``, unless a higher ``seq`` for
    its key is in effect by then. Both logs are first aggregated to one row per key and hour, so no
    window partition has more rows than the period has hours.
    """
    first_hour = math.ceil(start.timestamp() / 3600)
    last_hour = math.floor(end.timestamp() / 3600)

    def get_latest_per_hour(log: DataFrame, key: str, value_col: str) -> DataFrame:
        hour = F.greatest(epoch_hour(F.col("ts")) + 1, F.lit(first_hour))
        key_window = Window.partitionBy(key).orderBy("hour")
        return (
            log.filter(hour <= last_hour)
            .groupBy(key, hour.alias("hour"))
            .agg(F.max(F.struct("seq", value_col)).alias("newest"))
            .withColumn("newest", F.max("newest").over(key_window))
        )

    moves = get_latest_per_hour(drop_null_students(students), "student", "room").select(
        F.col("hour").alias("seq"),
        "student",
        "newest.room",
        F.lag("newest.room")
        .over(Window.partitionBy("student").orderBy("hour"))
        .alias("previous"),
    )
    changes = rekey_changes(moves, "student", "room").withColumnRenamed("seq", "hour")
    room_window = Window.partitionBy("room").orderBy("hour")
    return (
        changes.unionByName(
            get_latest_per_hour(capacities, "room", "capacity"),
            allowMissingColumns=True,
        )
        .groupBy("room", "hour")
        .agg(F.sum("delta").alias("delta"), F.max("newest").alias("newest"))
        .select(
            "room",
            "hour",
            F.lead("hour", 1, last_hour + 1).over(room_window).alias("next_hour"),
            F.sum("delta").over(room_window).alias("occupancy"),
            F.max("newest").over(room_window)["capacity"].alias("capacity"),
        )
        .filter(F.col("occupancy") > 0)
        .withColumn("hour", F.explode(F.sequence("hour", F.col("next_hour") - 1)))
        .select(
            "room",
            hour_start(F.col("hour")).alias("as_of"),
            "occupancy",
            "capacity",
            is_overloaded(F.col("occupancy"), F.col("capacity")).alias("overloaded"),
        )
    )
