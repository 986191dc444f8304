"""An Aho-Corasick automaton over word ids, stored in flat arrays.

Patterns are slices of a single sequence and are kept in sorted order. A state encodes a depth and
the first pattern with the prefix matched so far. Transitions along that pattern are implicit, so
only one branch transition per pattern is stored. Including failure links, a ten-word pattern takes
about 80 bytes, regardless of word length.
"""

from __future__ import annotations

import numpy as np

# Sentinel for a symbol that appears in no pattern.
UNKNOWN = -1

_ROOT_STATE = 0
_LANE_SYMBOLS = 64


class WordAutomaton:
    """A matcher for the patterns in ``symbols`` given by their ``starts`` and ``lengths``.

    ``finals`` holds the accepting state of each pattern. Identical patterns share a state.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._symbols = np.append(symbols, UNKNOWN).astype(np.int32)
        self._depths = int(lengths.max(initial=0)) + 1
        # The empty pattern sorts first, so the root state needs no special handling.
        self._starts = np.append(0, starts).astype(np.int32)
        self._widths = np.append(0, lengths).astype(np.int32)
        pattern_ids = np.arange(len(self._starts))
        order = np.lexsort(
            [self._label(pattern_ids, pos) for pos in reversed(range(self._depths))]
        )
        self._starts, self._widths = self._starts[order], self._widths[order]

        self._failures = np.zeros(len(order) * self._depths, np.int32)
        self._is_final = np.zeros(len(self._failures), bool)
        self._edges = np.array([np.iinfo(np.int64).max])
        self._targets = np.zeros(1, np.int32)
        states = np.full(len(order), _ROOT_STATE)
        for depth in range(self._depths - 1):
            self._add_level(states, depth)
        self.finals = states[np.argsort(order)][1:].astype(np.int32)
        self._is_final[self.finals] = True

    def width(self, states: np.ndarray) -> np.ndarray:
        return states % self._depths

    def find(
        self, texts: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last position (ascending) and state. No match crosses ``boundaries``."""
        states = self._states_after(np.insert(texts, boundaries, UNKNOWN))
        states = np.delete(states, boundaries + np.arange(len(boundaries)))
        positions = np.arange(len(texts))
        matches = [np.empty((2, 0), np.int64)]
        while len(positions):
            is_final = self._is_final[states]
            matches.append(np.stack([positions[is_final], states[is_final]]))
            states = self._failures[states]
            positions = positions[states != _ROOT_STATE]
            states = states[states != _ROOT_STATE]
        positions, states = np.concatenate(matches, axis=1)
        order = np.argsort(positions)
        return positions[order], states[order]

    def _states_after(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state depends on at most as many symbols as the longest pattern has. The text is therefore
        split into lanes that overlap by that length, and each step is vectorized across all lanes.
        """
        overlap = self._depths - 1
        num_lanes = -(-len(text) // _LANE_SYMBOLS)
        padded = np.pad(
            text,
            (overlap, num_lanes * _LANE_SYMBOLS - len(text)),
            constant_values=UNKNOWN,
        )
        states = [np.full(num_lanes, _ROOT_STATE)]
        for step in range(overlap + _LANE_SYMBOLS):
            states.append(
                self._step(states[-1], padded[step::_LANE_SYMBOLS][:num_lanes])
            )
        return np.stack(states[overlap + 1 :], axis=1).ravel()[: len(text)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until a transition exists."""
        next_states = np.full(len(states), _ROOT_STATE)
        pending = np.flatnonzero(symbols != UNKNOWN)
        states = states[pending]
        symbols = symbols[pending]
        while len(pending):
            next_states[pending] = targets = self._goto(states, symbols)
            retry = (targets == _ROOT_STATE) & (states != _ROOT_STATE)
            pending = pending[retry]
            states = self._failures[states[retry]]
            symbols = symbols[retry]
        return next_states

    def _goto(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        edge_keys = self._edge(states, symbols)
        indices = np.searchsorted(self._edges, edge_keys)
        branch_targets = np.where(
            self._edges[indices] == edge_keys, self._targets[indices], _ROOT_STATE
        )
        is_implicit_edge = self._label(*np.divmod(states, self._depths)) == symbols
        return np.where(is_implicit_edge, states + 1, branch_targets)

    def _add_level(self, states: np.ndarray, depth: int) -> None:
        """Advance the ``states`` of all patterns by one symbol in place, creating states as needed."""
        pattern_ids = np.flatnonzero(self._widths > depth)
        parents = states[pattern_ids]
        symbols = self._label(pattern_ids, depth)
        edge_keys = self._edge(parents, symbols)
        is_new = np.diff(edge_keys, prepend=-1) != 0
        new_states = pattern_ids[is_new] * self._depths + depth + 1
        states[pattern_ids] = new_states[np.cumsum(is_new) - 1]
        if depth:
            self._failures[new_states] = self._step(
                self._failures[parents[is_new]], symbols[is_new]
            )
        is_branch = new_states != parents[is_new] + 1
        edge_keys = np.append(self._edges, edge_keys[is_new][is_branch])
        targets = np.append(self._targets, new_states[is_branch].astype(np.int32))
        order = np.argsort(edge_keys, kind="stable")
        self._edges, self._targets = edge_keys[order], targets[order]

    def _label(self, pattern_ids: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return each pattern's symbol at the given depth, or ``UNKNOWN`` past its end."""
        in_bounds = depths < self._widths[pattern_ids]
        return self._symbols[
            np.where(in_bounds, self._starts[pattern_ids] + depths, -1)
        ]

    @staticmethod
    def _edge(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) << 32 | symbols
