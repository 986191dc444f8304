"""Find the students who were in a room while it was over capacity.

A room's overloaded steps are numbered, so each visit becomes an index range and no range join with
its steps is needed. Peak occupancy is a range maximum query over a tree of block maxima; each
visit reads at most two blocks per level.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import ceil_div, truncating_div
from keyloom.operators.changelog import ADDITION_STEP
from keyloom.operators.rooms import is_overloaded, room_states_from_logs
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, nearest, total
from keyloom.settings import TILE_ROWS, setting
from keyloom.sources.scratch import materialize

_BLOCK_KEYS = ["room", "level", "block"]


def overload_exposure(students: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return ``(student, room, alerts, first_seq, peak_occupancy)`` aggregated over all visits.

    A step that leaves a room overloaded counts as an alert for every student in it at that time.
    """
    fan_out = max(2, setting(students.sparkSession, TILE_ROWS))
    overload_flag = is_overloaded(F.col("occupancy"), F.col("limit.capacity")).cast(
        "int"
    )
    window_aggs = {
        "number": total(overload_flag, Frame.BEFORE),
        "in_all": total(overload_flag, Frame.WHOLE),
    }
    states = room_states_from_logs(
        students, capacities, window_aggs, carried=["student"]
    )
    states = materialize(
        states.filter(F.col("in_all") > 0).fillna({"number": 0}), "room-states"
    )

    levels = _block_maxima(states, fan_out)
    node_ranges = (
        _boundary_node_ranges(level, fan_out) for level in range(len(levels))
    )
    range_queries = materialize(_get_visit_ranges(states), "visits").select(
        "*", F.inline(F.concat(*node_ranges))
    )
    range_queries = range_queries.filter(F.col("length") > 0)
    blocks = functools.reduce(DataFrame.union, levels)
    return (
        lookup_join(range_queries, blocks, _BLOCK_KEYS)
        .groupBy("student", "room")
        .agg(
            F.sum(F.when(F.col("is_first"), F.col("end") - F.col("start"))).alias(
                "alerts"
            ),
            F.min(F.element_at("first_seqs", F.col("first"))).alias("first_seq"),
            F.max(F.array_max(F.slice("peaks", "first", "length"))).alias(
                "peak_occupancy"
            ),
        )
    )


def _get_visit_ranges(states: DataFrame) -> DataFrame:
    """Return ``(student, room, start, end)``: each visit's half-open range of overloaded steps."""
    moves = states.select("student", "seq", "step", "room", "number", "in_all").dropna()
    return (
        SlicedWindow.fit(moves, ["student"], ["seq"], then_by=["step"])
        .scan(moves, {"at_exit": nearest("number", Frame.AFTER)})
        .filter(F.col("step") == ADDITION_STEP)
        .select("student", "room", "number", F.coalesce("at_exit", "in_all"))
        .toDF("student", "room", "start", "end")
        .filter(F.col("start") < F.col("end"))
    )


def _block_maxima(states: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build the tree levels; each block holds the ``peaks`` and ``first_seqs`` of its children."""
    max_steps = states.agg(F.max("in_all")).first()[0] or 0
    nodes = states.filter(is_overloaded(F.col("occupancy"), F.col("capacity")))
    levels = []
    while not levels or fan_out ** len(levels) < max_steps:
        children = F.array_sort(F.collect_list(F.struct("number", "occupancy", "seq")))
        blocks = (
            nodes.groupBy(
                "room", truncating_div(F.col("number"), fan_out).alias("block")
            )
            .agg(children.alias("children"))
            .select(
                "room",
                F.lit(len(levels)),
                "block",
                "children.occupancy",
                "children.seq",
            )
        )
        levels.append(
            materialize(blocks.toDF(*_BLOCK_KEYS, "peaks", "first_seqs"), "peaks")
        )
        nodes = levels[-1].select(
            "room", "block", F.array_max("peaks"), F.get("first_seqs", 0)
        )
        nodes = nodes.toDF("room", "number", "occupancy", "seq")
    return levels


def _boundary_node_ranges(level: int, fan_out: int) -> Column:
    """Return the ranges of nodes a visit fully covers in its first and last block at ``level``."""
    start_node = ceil_div(F.col("start"), fan_out**level)
    end_node = truncating_div(F.col("end"), fan_out**level)

    def build_block_range(node: Column, is_first: bool) -> Column:
        block = truncating_div(node, fan_out)
        start_offset = F.greatest(start_node - block * fan_out, F.lit(0))
        end_offset = F.least(end_node - block * fan_out, F.lit(fan_out))
        return F.struct(
            F.lit(level).alias("level"),
            block.alias("block"),
            (start_offset + 1).cast("int").alias("first"),
            (end_offset - start_offset).cast("int").alias("length"),
            F.lit(is_first).alias("is_first"),
        )

    return F.array(
        build_block_range(start_node, level == 0),
        build_block_range(end_node - 1, False),
    )
