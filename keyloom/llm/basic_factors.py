"""Find maximal repetitions in symbol sequences using a dictionary of basic factors.

The dictionary (Karp, Miller and Rosenberg, 1972) labels every factor (substring) whose length is a
power of two, so that equal factors have equal labels. If a factor recurs within twice its length,
the gap is a candidate period. Inside a repetition these occurrences form arithmetic progressions,
which are merged and then extended in both directions by comparing labels.

Every run of at least three periods is found. A primitive period of q symbols, read cyclically, has
more than L distinct factors of any length L below q. For q / 2 < L <= q one of them must therefore
occur only once, and its next occurrence in the run is exactly q symbols later.
"""

from __future__ import annotations

import numpy as np

# Sentinel label for a factor that occurs only once in its sequence or extends beyond it.
_UNIQUE_LABEL = -1


def find_repetitions(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return (start, end, smallest period) rows for runs in the sequences delimited by ``bounds``.

    Every maximal run of at least three periods appears once. Some two-period runs also appear.
    """
    sequence_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    base = len(symbols) + 1
    offsets = np.arange(len(symbols))
    keys = sequence_ids * base + symbols
    levels, runs = [], [np.empty((0, 3), np.int64)]
    while len(offsets):
        length = 2 ** len(levels)
        labels, occurrences, successors = _label_factors(offsets, keys, base)
        levels.append(labels)
        starts, ends, periods = _merge_progressions(
            labels, occurrences, successors - occurrences, length
        )
        runs.append(
            np.stack(
                [*_extend_repetitions(levels, starts, ends, periods), periods], axis=1
            )
        )
        # A longer factor can repeat only if both halves do, so ordinary text is pruned quickly.
        offsets = offsets[
            (labels[offsets] != _UNIQUE_LABEL)
            & (_get_labels_at(labels, offsets + length) != _UNIQUE_LABEL)
        ]
        keys = labels[offsets].astype(np.int64) * base + labels[offsets + length]
    return np.concatenate(runs)


def _label_factors(
    offsets: np.ndarray, keys: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return labels for repeated keys, the offsets whose key recurs, and each next occurrence."""
    order = np.argsort(keys, kind="stable")
    offsets = offsets[order]
    has_next = np.diff(keys[order]) == 0
    occurrences = offsets[:-1][has_next]
    successors = offsets[1:][has_next]
    labels = np.full(size, _UNIQUE_LABEL, np.int32)
    labels[occurrences] = labels[successors] = np.cumsum(~has_next)[has_next]
    return labels, occurrences, successors


def _merge_progressions(
    labels: np.ndarray, offsets: np.ndarray, gaps: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Merge the progressions of each repetition and return their start, end and period."""
    # Both periods start with the same factor, so they are equal if their last factors also match.
    in_range = (gaps >= length) & (gaps < 2 * length)
    offsets, gaps = offsets[in_range], gaps[in_range]
    is_square = _labels_match(labels, offsets + gaps - length, gaps)
    order = np.lexsort((offsets[is_square], gaps[is_square]))
    offsets = offsets[is_square][order]
    periods = gaps[is_square][order]
    is_first = np.ones(len(offsets), bool)
    is_first[1:] = (np.diff(periods) != 0) | (np.diff(offsets) > periods[1:])
    last_offsets = offsets[np.roll(is_first, -1)]
    periods = periods[is_first]
    return offsets[is_first], last_offsets + 2 * periods, periods


def _extend_repetitions(
    levels: list[np.ndarray], starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each repetition by the partial period on either side, halving the step each time."""
    for power, labels in reversed(list(enumerate(levels))):
        length = 2**power
        starts = starts - length * _labels_match(labels, starts - length, periods)
        ends = ends + length * _labels_match(labels, ends - periods, periods)
    return starts, ends


def _labels_match(
    labels: np.ndarray, offsets: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    left_labels = _get_labels_at(labels, offsets)
    return (left_labels != _UNIQUE_LABEL) & (
        left_labels == _get_labels_at(labels, offsets + gaps)
    )


def _get_labels_at(labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Look up labels by offset. Out-of-range offsets return the trailing sentinel label."""
    return labels[np.clip(offsets, -1, len(labels) - 1)]
