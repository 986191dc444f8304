"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton has a state for each pair of input position and edit count.
Traversing it together with a trie of the lexicon gives the reachable trie nodes and their edit
distances after each character. These sets depend only on the prefix read, so they are memoised as
the states of a single DFA, and most words are rejected after a few dictionary lookups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Minimum term lengths that allow one edit and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
_MAX_MEMOISED_STEPS = 200_000


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in _EDIT_LENGTH_THRESHOLDS)


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False)
class _State:
    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    steps: dict[str, _State] = field(default_factory=dict)


class LexiconMatcher:
    """Finds the term with the smallest Levenshtein distance to a word."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode(budget=len(_EDIT_LENGTH_THRESHOLDS))
        for term in terms:
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, allowed_edits(term))
            node.term = term
        self._forget()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return the closest ``(edits, term)`` within its edit limit, breaking ties by sort order."""
        if self._steps > _MAX_MEMOISED_STEPS:
            self._forget()
        state = self._start
        for char in word:
            state = state.steps.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._steps = 0
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        self._steps += 1
        state.steps[char] = self._state(frontier)
        return state.steps[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _State:
        """Return the state for these nodes and those reachable by skipping characters of a term."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        matches = (
            (edits, node.term)
            for node, edits in min_edits.items()
            if node.term and edits <= allowed_edits(node.term)
        )
        state = _State(min_edits, min(matches, default=None))
        return self._states.setdefault(frozenset(min_edits.items()), state)
