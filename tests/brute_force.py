"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple


def build_spanning_forest(
    edges: Iterable[tuple[int, int, int]],
) -> tuple[list[tuple], dict[int, int]]:
    """Process (line_id, src, dst) edges in order; return the forest edges and component labels."""
    components, forest = {}, []
    for line_id, src, dst in sorted(edges):
        smaller, larger = sorted(
            (components.setdefault(vertex, {vertex}) for vertex in (src, dst)), key=len
        )
        if smaller is not larger:
            forest.append((line_id, min(src, dst), max(src, dst)))
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return forest, {vertex: min(component) for vertex, component in components.items()}


class Call(NamedTuple):
    op_id: int
    is_put: bool
    value: str
    start: float
    end: float


def calls_by_key(history: Iterable[tuple]) -> dict[str, list[Call]]:
    """Group the audited calls (puts and completed gets with non-null values) by key."""
    grouped_calls = defaultdict(list)
    for op_id, _, op, key, value, start, end in history:
        if value is not None and (op == "put" or (op == "get" and end is not None)):
            effective_end = math.inf if end is None else end
            grouped_calls[key].append(
                Call(op_id, op == "put", value, start, effective_end)
            )
    return grouped_calls


def has_unique_writes(calls: list[Call]) -> bool:
    values = ["", *(call.value for call in calls if call.is_put)]
    return len(set(values)) == len(values) and all(
        call.start <= call.end for call in calls
    )


def is_linearization(ordered_calls: list[Call]) -> bool:
    value, latest_start = "", -math.inf
    for call in ordered_calls:
        if call.end < latest_start or (not call.is_put and call.value != value):
            return False
        value = call.value
        latest_start = max(latest_start, call.start)
    return True


def is_k_atomic(calls: list[Call], k: int) -> bool:
    """Search all real-time orders for one in which every get returns one of the last k puts."""

    @functools.cache
    def has_valid_order(
        pending: frozenset[Call], recent_writes: tuple[str, ...]
    ) -> bool:
        earliest_end = min((call.end for call in pending), default=None)
        return not pending or any(
            has_valid_order(
                pending - {call},
                (*recent_writes, call.value)[-k:] if call.is_put else recent_writes,
            )
            for call in pending
            if call.start <= earliest_end
            and (call.is_put or call.value in recent_writes)
        )

    return has_valid_order(frozenset(calls), ("",))
