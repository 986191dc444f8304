"""Probabilistic automata learned from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples form a prefix tree, and a state is
merged into an earlier one unless a Hoeffding test distinguishes their suffix distributions. Edges
are character classes, so the random parts of a format collapse into loops. Each state also counts
individual characters, so a fixed prefix keeps its own states. Loops lose length information, so
string length is modeled by a separate smoothed distribution.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

# Characters that credential formats use interchangeably. Any other character is its own class.
_CHAR_CLASSES = (
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
END_MARKER = "\n"

# Penalty for ending in a state where no training example ended.
_UNSEEN_END_PENALTY_BITS = 6
# Penalties in bits for twice and half the length of an example. They are asymmetric because
# issuers often lengthen their keys, whereas a short fragment of a key is unusable.
_DOUBLE_LENGTH_BITS, _HALF_LENGTH_BITS = 4, 24


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton whose states map each character to a next state and cost in bits.

    ``ends`` are the states in which examples ended, and ``lengths`` counts the examples by length.
    """

    moves: Sequence[dict[str, tuple[int, float]]]
    ends: frozenset[int]
    lengths: Mapping[int, int]

    @classmethod
    def learn(
        cls,
        examples: Sequence[str],
        significance: float = 0.05,
        lengths: Iterable[int] = (),
    ) -> Automaton:
        """Infer the format of one or more strings. A higher ``significance`` merges fewer states.

        Pass the full string lengths as ``lengths`` if some of the examples are only prefixes.
        """
        states = [_build_prefix_tree(examples)]
        margin = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (parent, edge)
            for parent in states
            for edge in parent.next
            if parent.next[edge] not in states
        ]:
            parent, edge = max(
                frontier, key=lambda link: link[0].next[link[1]].seen.total()
            )
            state = parent.next[edge]
            if compatible := [
                other for other in states if _are_compatible(other, state, margin)
            ]:
                parent.next[edge] = min(compatible, key=state.distance)
                _fold(parent.next[edge], state)
            else:
                states.append(state)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        final_states = frozenset(
            state_ids[state] for state in states if state.seen[END_MARKER]
        )
        lengths = Counter(lengths or map(len, examples))
        return cls([state.moves(state_ids) for state in states], final_states, lengths)

    def bits(self, value: str) -> float:
        """Return the negative log2-likelihood, infinite only for a format unlike any example."""
        state, cost = 0, 0.0
        for char in value:
            if (transition := self.moves[state].get(char)) is None:
                return math.inf
            state, cost = transition[0], cost + transition[1]
        return cost + self.end_bits(state, len(value))

    def end_bits(self, state: int, length: int) -> float:
        """Return the cost in bits of ending in ``state`` after ``length`` characters."""
        return self.length_bits(length) + (
            0 if state in self.ends else _UNSEEN_END_PENALTY_BITS
        )

    def length_bits(self, length: int) -> float:
        """Return the cost in bits of ``length`` under the smoothed length distribution.

        Each example puts half its weight on its exact length and spreads half over nearby lengths.
        """
        weight = 0.0
        for example_length, count in self.lengths.items():
            log_ratio = math.log2(length / example_length)
            shortfall = example_length / length - 1
            bits = max(_DOUBLE_LENGTH_BITS * log_ratio, _HALF_LENGTH_BITS * shortfall)
            # The smoothing weights sum to about 0.4 times the example length.
            weight += (
                count
                * ((length == example_length) + 2**-bits / (0.4 * example_length))
                / 2
            )
        return -math.log2(weight / sum(self.lengths.values())) if weight else math.inf

    def shortest_worth(
        self, min_gain: float, baseline_bits: Mapping[str, float]
    ) -> int:
        """Return a lower bound on the length of a string that saves at least ``min_gain`` bits.

        The gain is measured against the per-character costs in ``baseline_bits``.
        """
        gains = {0: 0.0}
        for length in range(1, min(self.lengths)):
            candidates = sorted(
                (gain + baseline_bits[char] - cost, target)
                for state, gain in gains.items()
                for char, (target, cost) in self.moves[state].items()
                if char in baseline_bits
            )
            gains = {target: gain for gain, target in candidates}
            if candidates and candidates[-1][0] - self.length_bits(length) >= min_gain:
                return length
        return min(self.lengths)


@dataclass(eq=False)
class _State:
    seen: Counter = field(default_factory=Counter)
    next: dict[str, _State] = field(default_factory=dict)

    def classes(self) -> Counter:
        counts = Counter()
        for char, count in self.seen.items():
            counts[_CHAR_TO_CLASS.get(char, char)] += count
        return counts

    def distance(self, other: _State) -> float:
        """Return the largest difference in relative frequency of any next character or class."""
        totals = self.seen.total(), other.seen.total()
        return max(
            abs(counts[symbol] / totals[0] - other_counts[symbol] / totals[1])
            for counts, other_counts in (
                (self.seen, other.seen),
                (self.classes(), other.classes()),
            )
            for symbol in counts.keys() | other_counts.keys()
        )

    def moves(self, state_ids: dict[_State, int]) -> dict[str, tuple[int, float]]:
        """Build the transitions, with Witten-Bell smoothing for unseen characters in a class."""
        transitions, class_counts = {}, self.classes()
        del class_counts[END_MARKER]
        for char_class, count in class_counts.items():
            n_distinct = sum(char in self.seen for char in char_class)
            for char in char_class:
                char_prob = (self.seen[char] + n_distinct / len(char_class)) / (
                    count + n_distinct
                )
                bits = -math.log2(char_prob * count / class_counts.total())
                transitions[char] = state_ids[self.next[char_class]], bits
        return transitions


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.seen[char] += 1
            edge = _CHAR_TO_CLASS.get(char, char)
            state = state.next.get(edge) or state.next.setdefault(edge, _State())
        state.seen[END_MARKER] += 1
    return root


def _are_compatible(target: _State, subtree: _State, margin: float) -> bool:
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        tolerance = margin / math.sqrt(src.seen.total())
        if tolerance >= 1:
            continue
        if dst.distance(src) > tolerance + margin / math.sqrt(dst.seen.total()):
            return False
        stack += [
            (dst.next[edge], child)
            for edge, child in src.next.items()
            if edge in dst.next
        ]
    return True


def _fold(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        dst.seen.update(src.seen)
        for edge, child in src.next.items():
            if dst.next.setdefault(edge, child) is not child:
                stack.append((dst.next[edge], child))
