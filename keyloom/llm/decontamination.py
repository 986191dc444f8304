"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

The corpus and the benchmark are normalized the same way: A-Z is lowercased, and a word is a run of
ASCII letters, digits and non-ASCII characters. Each word n-gram of a benchmark item is one pattern.
The automaton is built once and broadcast, and the corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.batches import (
    TokenizedTexts,
    to_code_point_offsets,
    merge_intervals,
    shared,
    text_udf,
    in_ascii_range,
)
from keyloom.llm.word_automaton import UNKNOWN, WordAutomaton

WINDOW_WORDS = 10
# For typical text, the automaton needs about 15 times the input size in every Python worker.
MAX_BENCHMARK_BYTES = 128 * 2**20

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for every document.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an
    answer. A field with fewer than ``window`` words is a single n-gram; a field that is null or has
    no words is skipped. ``n_hit`` counts the words covered by any matching n-gram, and ``spans``
    gives the merged matches as code-point offsets ``(start, end)`` into the original text.
    ``item_ids`` lists the distinct matched items as sorted strings; an item with a null id produces
    hits but is not listed.

    A benchmark larger than ``max_bytes`` is rejected before anything is broadcast. Raise the limit
    if the workers have enough memory, or split it and apply ``drop_contaminated`` for each part.
    """
    matches = _match_benchmark(benchmark, fields, window, max_bytes)
    return docs.select(corpus.doc_id(), matches.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``benchmark_overlap`` finds a match. Rows without text are kept."""
    return docs.filter(
        _match_benchmark(benchmark, fields, window, max_bytes).n_hit == 0
    )


def _match_benchmark(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    ).filter(F.col("text") != "")
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes, more than the {max_bytes} allowed"
        )
    load_scanner = shared(
        benchmark.sparkSession, _BenchmarkScanner(items.toArrow(), window)
    )
    return text_udf(load_scanner, _MATCHES_SCHEMA)(corpus.text_or_empty())


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data > 0x7F)
    )


class _BenchmarkScanner:
    """A callable that scans a slice of texts with an automaton of all benchmark n-grams."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts.split(items["text"].combine_chunks(), _is_word_byte)
        encoded = words.encoded()
        word_counts = np.diff(words.firsts)
        item_rows = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
        widths = np.minimum(word_counts, window)[item_rows]
        starts = np.flatnonzero(
            np.arange(len(item_rows)) + widths <= words.firsts[item_rows + 1]
        )
        self._vocabulary = encoded.dictionary
        self._automaton = WordAutomaton(
            encoded.indices.to_numpy(), starts, widths[starts]
        )
        order = np.argsort(self._automaton.finals)
        self._finals = self._automaton.finals[order]
        self._owners = item_rows[starts][order]
        self._item_ids = items["item_id"].combine_chunks()

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        words = TokenizedTexts.split(texts, _is_word_byte)
        encoded = words.encoded()
        word_ids = pc.index_in(encoded.dictionary, self._vocabulary).fill_null(UNKNOWN)
        last_words, states = self._automaton.find(
            word_ids.take(encoded.indices).to_numpy(), words.firsts
        )
        hit_slices = itertools.starmap(
            slice, itertools.pairwise(np.searchsorted(last_words, words.firsts))
        )
        for row, hits in enumerate(hit_slices):
            start, end = words.firsts[row : row + 2].tolist()
            if hits.start == hits.stop:
                yield end - start, 0, [], []
                continue
            hit_ends = last_words[hits] + 1 - start
            runs = merge_intervals(
                hit_ends - self._automaton.width(states[hits]), hit_ends, end - start
            )
            byte_start, byte_end = words.bounds[row : row + 2]
            offsets = np.stack(
                [words.starts[start + runs[0]], words.ends[start + runs[1] - 1]]
            )
            spans = zip(
                *to_code_point_offsets(
                    words.data[byte_start:byte_end], offsets - byte_start
                ).tolist()
            )
            yield end - start, int((runs[1] - runs[0]).sum()), self._items(
                states[hits]
            ), list(spans)

    def _items(self, states: np.ndarray) -> list[str]:
        distinct = np.unique(states).astype(self._finals.dtype)
        ranges = zip(
            *(
                np.searchsorted(self._finals, distinct, side)
                for side in ("left", "right")
            )
        )
        item_rows = np.concatenate([self._owners[low:high] for low, high in ranges])
        return sorted(self._item_ids.take(item_rows).drop_null().unique().to_pylist())
