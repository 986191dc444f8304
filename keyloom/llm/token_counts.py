"""Count tokens under a unigram model without materializing the tokens.

A pre-token is a word delimited by ASCII whitespace and prefixed with a word marker. The distinct
pre-tokens in each batch of texts are inserted into a trie. Each node stores the Viterbi forward
score of its prefix (the score of the most likely segmentation), so words with a common prefix share
that part of the computation. A word's terminal node holds its token count. No shuffle is required.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from keyloom.llm import corpus
from keyloom.llm.batches import text_udf

WORD_MARKER = "▁"
# Costs are fixed-point (millionths of a nat), so ties are exact and sums are order-independent.
_UNITS_PER_NAT = 10**6
_TOKEN_BITS = 32
_MAX_MEMOISED_STEPS = 500_000


@dataclass(frozen=True)
class UnigramModel:
    """Piece log-probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    log_probabilities: Mapping[str, float]
    byte_log_probability: float = -20.0

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model.

        A unigram model's scores are used unchanged. A BPE model only ranks its pieces, so their
        probabilities are derived from the ranks using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        }
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return cls(
            {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, log_probability)`` for each document.

    Uses the most likely segmentation, breaking ties in favour of fewer tokens. All metrics are zero
    for a null or blank text.
    """
    count_udf = text_udf(
        lambda: functools.partial(_count_batch_tokens, _PieceMatcher(model)),
        "struct<n_words: bigint, n_tokens: bigint, log_probability: double>",
    )
    counts = docs.select(
        corpus.doc_id(), count_udf(corpus.text_or_empty()).alias("counts")
    )
    return counts.select("doc_id", "counts.*")


def _count_batch_tokens(
    matcher: _PieceMatcher, texts: pa.Array
) -> Iterator[tuple[int, int, float]]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    order = order.filter(pc.not_equal(words.dictionary.take(order), ""))
    scores = _terminal_scores(words.dictionary.take(order).to_pylist(), matcher)
    word_stats = np.zeros((len(words.dictionary), 3), np.int64)
    word_stats[order] = np.reshape(
        [(1, *divmod(score, 2**_TOKEN_BITS)) for score in scores], (-1, 3)
    )

    prefix_sums = np.cumsum(word_stats.T.take(words.indices, axis=1), axis=1)
    n_words, costs, n_tokens = np.diff(
        np.pad(prefix_sums, ((0, 0), (1, 0)))[:, word_lists.offsets]
    )
    return zip(n_words.tolist(), n_tokens.tolist(), (-costs / _UNITS_PER_NAT).tolist())


def _terminal_scores(words: list[str], matcher: _PieceMatcher) -> Iterator[int]:
    """Insert sorted, distinct words into a trie and yield the score of each terminal node.

    Because the words are sorted, each one branches off the previous word's path and earlier
    branches are never revisited. Only the current path is stored, and every node is computed once.
    """
    marker_state = matcher.start()[WORD_MARKER]
    states = [marker_state]
    forward_scores = [0, marker_state.pieces[0][1]]
    previous_word = ""
    for word in words:
        depth = 0
        for current_char, previous_char in zip(word, previous_word):
            if current_char != previous_char:
                break
            depth += 1
        del states[depth + 1 :], forward_scores[depth + 2 :]
        state, previous_word = states[-1], word
        for character in word[depth:]:
            state, best_score = state[character], None
            for offset, score in state.pieces:
                score += forward_scores[offset]
                if best_score is None or score < best_score:
                    best_score = score
            states.append(state)
            forward_scores.append(best_score)
        yield forward_scores[-1]


class _PieceMatcher:
    """A lazily built automaton whose states list the pieces that are suffixes of the input so far.

    Each score packs the cost into its high bits and the token count into its low bits.
    """

    def __init__(self, model: UnigramModel):
        self._scores = {
            piece: _encode_token_score(value)
            for piece, value in model.log_probabilities.items()
        }
        self._starts = {
            piece[: end + 1] for piece in self._scores for end in range(len(piece))
        }
        self._byte = _encode_token_score(model.byte_log_probability)
        self._states: dict[str, _State] = {}
        self._steps = 0

    def start(self) -> _State:
        if self._steps > _MAX_MEMOISED_STEPS:
            self._states, self._steps = {}, 0
        return _State(self, "", [])

    def state_after(self, text: str) -> _State:
        """Return the state for the longest suffix of ``text`` that is a prefix of some piece."""
        self._steps += 1
        while len(text) > 1 and text not in self._starts:
            text = text[1:]
        if text not in self._states:
            char_score = self._scores.get(text[-1], self._byte * len(text[-1].encode()))
            suffix_offsets = [
                offset
                for offset in range(-len(text), -1)
                if text[offset:] in self._scores
            ]
            pieces = [
                (-1, char_score),
                *((offset, self._scores[text[offset:]]) for offset in suffix_offsets),
            ]
            self._states[text] = _State(self, text, pieces)
        return self._states[text]


class _State(dict):
    """Maps a character to the next state. ``pieces`` holds ``(-length, score)`` for each match."""

    def __init__(
        self, matcher: _PieceMatcher, suffix: str, pieces: list[tuple[int, int]]
    ):
        self._matcher = matcher
        self._ending = suffix
        self.pieces = pieces

    def __missing__(self, character: str) -> _State:
        self[character] = self._matcher.state_after(self._ending + character)
        return self[character]


def _encode_token_score(log_probability: float) -> int:
    return round(-log_probability * _UNITS_PER_NAT) << _TOKEN_BITS | 1
