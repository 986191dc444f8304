"""Primary and backup role assignment as the nodes of a store join and fail.

Membership events split the log into periods: period 0 precedes the first event, period 1 follows
it, and so on. A *term* is the interval during which one node is primary. An *epoch* is the interval
during which one backup replicates from one primary; each epoch has its own feed and replica.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

JOINS, FAILS = "joins", "fails"


class Event(NamedTuple):
    """A node join or failure.

    It takes effect just before the first call, in ``seq`` order, timestamped at or after ``at``.
    """

    node: int
    action: str
    at: datetime

    @classmethod
    def parse(cls, text: str) -> Event:
        """Parse a string like ``2 joins 2024-03-06``. Timestamps without an offset are in UTC."""
        node, action, iso_time = text.split()
        ts = datetime.fromisoformat(iso_time)
        return cls(int(node), action, ts if ts.tzinfo else ts.replace(tzinfo=UTC))


class Epoch(NamedTuple):
    node: int
    periods: range

    @property
    def name(self) -> str:
        """An identifier that remains stable when more events are appended."""
        return f"node-{self.node}-from-event-{self.periods.start}"


class Term(NamedTuple):
    """The periods during which one node is primary.

    ``promoted`` is the epoch whose replica the primary started from, or ``None`` in the first term.
    """

    periods: range
    promoted: Epoch | None
    epochs: list[Epoch]


def plan_terms(events: Sequence[Event], initial_primary: int = 1) -> list[Term]:
    """Derive terms from membership events, promoting the longest-serving backup on failover.

    Versions reset under a new primary, so the remaining backups start new epochs.
    """
    members = _members_by_period(events, initial_primary)
    terms: list[Term] = []
    for primary, periods in _runs([nodes[0] for nodes in members], 0):
        prev_epochs = terms[-1].epochs if terms else []
        promoted = next(
            (epoch for epoch in reversed(prev_epochs) if epoch.node == primary), None
        )
        epochs = [
            Epoch(node, span)
            for node in sorted(
                {node for period in periods for node in members[period][1:]}
            )
            for is_member, span in _runs(
                [node in members[n] for n in periods], periods.start
            )
            if is_member
        ]
        terms.append(Term(periods, promoted, epochs))
    return terms


def _members_by_period(
    events: Sequence[Event], initial_primary: int
) -> list[list[int]]:
    if any(curr.at < prev.at for prev, curr in itertools.pairwise(events)):
        raise ValueError("events must be in the order of their times")
    members = [[initial_primary]]
    for node, action, _ in events:
        if action == JOINS and node not in members[-1]:
            members.append([*members[-1], node])
        elif action == FAILS and node in members[-1]:
            members.append([member for member in members[-1] if member != node])
        else:
            raise ValueError(
                f"'{node} {action}' cannot happen among the nodes {members[-1]}"
            )
        if not members[-1]:
            raise ValueError(f"the store is lost if node {node} fails without a backup")
    return members


def _runs(values: Sequence, start: int) -> list[tuple]:
    """Return ``(value, index range)`` for each run of equal values, indexed from ``start``."""
    runs = []
    for value, run in itertools.groupby(values):
        runs.append((value, range(start, start := start + len(list(run)))))
    return runs
