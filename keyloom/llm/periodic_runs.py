"""Detect and collapse periodic word repetitions in text.

A *run* is a maximal sequence of words in which words one period apart are identical. Words are
split on ASCII whitespace and compared exactly. Collapsing keeps the first period of each run.
Detection and collapsing each take a single pass over the corpus, with no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from keyloom.llm import corpus
from keyloom.llm.basic_factors import find_repetitions
from keyloom.llm.batches import (
    TokenizedTexts,
    to_code_point_offsets,
    merge_intervals,
    not_space,
    text_udf,
)

_RUN_SCHEMA = "struct<first_word: bigint, period: bigint, words: bigint, start: bigint, end: bigint>"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length in ``words`` and minimum ``repeats`` of the period for a run to qualify."""

    words: int = 24
    repeats: int = 3

    def __post_init__(self) -> None:
        if self.repeats < 3:
            raise ValueError("a run must hold its period at least three times")


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``(doc_id, runs, collapsed)`` for every row.

    Each run has a zero-based ``first_word``, its smallest ``period``, its length in ``words``, and
    ``start`` and ``end`` code-point offsets. Runs may overlap and are sorted by first word, then
    period. ``collapsed`` is the text with every word after a run's first period removed, along with
    its preceding whitespace. A null text has no runs and collapses to ``''``.
    """
    detected = docs.select(corpus.doc_id(), _detect_runs(thresholds).alias("found"))
    return detected.select("doc_id", "found.*")


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return all rows with their text collapsed as in ``find_runs``. A null text stays null."""
    return corpus.with_text(docs, _detect_runs(thresholds).collapsed)


def _detect_runs(thresholds: RunThresholds) -> Column:
    schema = f"struct<runs: array<{_RUN_SCHEMA}>, collapsed: string>"
    return text_udf(lambda: lambda texts: _scan(texts, thresholds), schema)(
        corpus.text_or_empty()
    )


def _scan(texts: pa.Array, thresholds: RunThresholds) -> Iterator[tuple[list, bytes]]:
    words = TokenizedTexts.split(texts, not_space, fold_case=False)
    runs = find_repetitions(words.encoded().indices.to_numpy(), words.firsts)
    starts, ends, periods = runs.T
    runs = runs[
        ends - starts >= np.maximum(thresholds.words, thresholds.repeats * periods)
    ]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    run_offsets = np.searchsorted(runs[:, 0], words.firsts)
    for row, (low, high) in enumerate(itertools.pairwise(run_offsets)):
        text = words.data[words.bounds[row] : words.bounds[row + 1] - 1]
        yield (
            _describe_and_collapse(words, row, text, runs[low:high])
            if high > low
            else ([], text.tobytes())
        )


def _describe_and_collapse(
    words: TokenizedTexts, row: int, text: np.ndarray, runs: np.ndarray
) -> tuple[list, bytes]:
    """Return one document's runs, with document-relative offsets, and its collapsed text."""
    first_word, end_word = words.firsts[row : row + 2]
    word_starts = words.starts[first_word:end_word] - words.bounds[row]
    word_ends = words.ends[first_word:end_word] - words.bounds[row]
    starts, ends, periods = (runs - [first_word, first_word, 0]).T
    offsets = to_code_point_offsets(
        text, np.stack([word_starts[starts], word_ends[ends - 1]])
    )
    run_records = np.stack([starts, periods, ends - starts, *offsets], axis=1)
    dropped_ranges = merge_intervals(starts + periods, ends, end_word - first_word)
    retained_segments = np.split(text, word_ends[dropped_ranges.T.ravel() - 1])[::2]
    return (
        list(map(tuple, run_records.tolist())),
        np.concatenate(retained_segments).tobytes(),
    )
