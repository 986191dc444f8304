"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk starts at every word whose
hash is the minimum of some ``window`` consecutive words. Boundaries therefore depend only on local
content: an insertion shifts no boundary beyond the next window, and a passage is chunked the same
way at any position, except for less than a window plus 16 bytes at its start and a window at its
end. Chunks are compared by 128-bit digest and assigned to the smallest ``doc_id`` containing them.
Only the digests are sorted, not the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyloom.llm import corpus
from keyloom.llm.batches import (
    to_code_point_offsets,
    with_memory_release,
    not_space,
    iter_slices,
)
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import Frame, SlicedWindow, highest, lowest
from keyloom.sources.scratch import materialize

# One pseudo-random number per byte value. A 16-bit gear hash depends on the last 16 bytes only.
_GEAR_TABLE = np.array(
    [xxhash.xxh3_64_intdigest(bytes([value])) >> 48 for value in range(256)], np.uint16
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"struct<text: string, repeated: {_SPANS_SCHEMA}, removed: {_SPANS_SCHEMA}>"
)


class Chunks(NamedTuple):
    """Chunk boundaries as byte and word offsets, and each chunk's digest as two 64-bit halves."""

    byte_bounds: np.ndarray
    word_bounds: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunking:
    """Chunking settings: chunks average about half a ``window``; duplicate runs need ``min_words``.

    The defaults detect any repeated passage over 50 typical words and ignore phrases under 16.
    """

    window: int = 16
    min_words: int = 16

    def __post_init__(self) -> None:
        if self.window < 1 or self.window.bit_count() != 1 or self.min_words < 1:
            raise ValueError(
                "the window must be a power of two, and min_words positive"
            )

    def cut(self, text: bytes) -> Chunks:
        """Split a text into chunks from its first word. Digests exclude trailing whitespace."""
        data = np.frombuffer(text, np.uint8)
        in_word = np.concatenate([[False], not_space(data)])
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        is_boundary = np.zeros(len(word_starts) + 1, bool)
        is_boundary[[0, -1]] = is_boundary[
            self._cut_words(_gear_hashes(data)[word_starts])
        ] = True
        word_bounds = np.flatnonzero(is_boundary)
        byte_bounds = np.append(word_starts, len(text))[word_bounds]
        digests = b"".join(
            xxhash.xxh3_128_digest(text[start:end].rstrip())
            for start, end in itertools.pairwise(byte_bounds.tolist())
        )
        return Chunks(
            byte_bounds, word_bounds, np.frombuffer(digests, "<i8").reshape(-1, 2)
        )

    def runs(self, chunks: Chunks, digest_prefixes: list[int]) -> np.ndarray:
        """Return byte ranges of chunk runs matching ``digest_prefixes`` that reach ``min_words``."""
        prefix_set = set(digest_prefixes)
        is_match = np.array(
            [
                False,
                *(high in prefix_set for high in chunks.digests[:, 0].tolist()),
                False,
            ]
        )
        runs = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2)
        first_words, end_words = chunks.word_bounds[runs].T
        return chunks.byte_bounds[runs[end_words - first_words >= self.min_words]]

    def _cut_words(self, hashes: np.ndarray) -> np.ndarray:
        """Return indices of minimum-hash words, one per window where repetition causes ties."""
        indices = np.flatnonzero(self._is_least(hashes))
        is_new_hash = np.diff(hashes[indices].astype(np.int32), prepend=-1) != 0
        if is_new_hash.all():
            return indices
        window_ids = (
            indices - np.maximum.accumulate(indices * is_new_hash)
        ) // self.window
        return indices[is_new_hash | (np.diff(window_ids, prepend=0) > 0)]

    def _is_least(self, hashes: np.ndarray) -> np.ndarray:
        """Flag the minima of all full windows, using erosion then dilation with doubling steps."""
        if len(hashes) < self.window:
            return np.zeros(len(hashes), bool)
        steps = [2**power for power in range(self.window.bit_length() - 1)]
        filtered = hashes
        padding = np.zeros(self.window - 1, hashes.dtype)
        for step in steps:
            filtered = np.minimum(filtered[:-step], filtered[step:])
        filtered = np.concatenate([padding, filtered, padding])
        for step in steps:
            filtered = np.maximum(filtered[:-step], filtered[step:])
        return filtered == hashes


def find_repeated_passages(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``(doc_id, text, repeated, removed)`` per row; spans are input code-point offsets.

    ``repeated`` spans also occur in another document, and ``removed`` spans occur in one with a
    smaller id. ``text`` is the input without the ``removed`` spans. Duplicates within a document or
    among rows with the same id are kept. Rows with a null text or id pass through uncompared.
    """
    return _compute_passage_results(docs.select("doc_id", "text"), chunking).select(
        "doc_id", "outcome.*"
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return all rows with the text from ``find_repeated_passages``; full duplicates become empty."""
    results = _compute_passage_results(docs, chunking)
    return corpus.refresh_n_chars(
        corpus.unpack_row(results, {"text": F.col("outcome.text")})
    )


def _compute_passage_results(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each ``row`` with its ``outcome``. Re-chunking is cheaper than shuffling offsets."""
    sql_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(sql_type)

    def deduplicate(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in iter_slices(columns[0]):
                records = zip(*(column[row_slice].to_pylist() for column in columns))
                yield pa.array(
                    [_remove_duplicate_spans(*record, chunking) for record in records],
                    arrow_type,
                )

    packed_rows = docs.select(corpus.pack_row(), corpus.doc_id())
    joined = lookup_join(
        packed_rows, _find_shared_chunks(docs, chunking), ["doc_id"], "left"
    )
    outcome = F.arrow_udf(with_memory_release(deduplicate), sql_type)(
        "row.text", "shared", "borrowed"
    )
    return joined.withColumn("outcome", outcome)


def _find_shared_chunks(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """List each document's chunks found in another (``shared``) or an earlier one (``borrowed``)."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                texts = batch["text"][row_slice].cast(pa.large_binary()).to_pylist()
                digests = [chunking.cut(text).digests for text in texts]
                ids = np.repeat(
                    batch["doc_id"][row_slice].to_numpy(), [len(d) for d in digests]
                )
                chunks = pa.table(
                    [ids, *np.concatenate(digests).T], ["doc_id", "high", "low"]
                )
                distinct = chunks.group_by(
                    chunks.column_names, use_threads=False
                ).aggregate([])
                yield from distinct.to_batches()

    texts = corpus.select_texts(docs).dropna()
    chunks = materialize(
        texts.mapInArrow(
            with_memory_release(compute_digests),
            "doc_id bigint, high bigint, low bigint",
        ),
        "chunks",
    )
    with_id_range = SlicedWindow.fit(chunks, ["high", "low"], ["doc_id"]).scan(
        chunks,
        {
            "first": lowest("doc_id", Frame.WHOLE),
            "last": highest("doc_id", Frame.WHOLE),
        },
    )
    return (
        with_id_range.where(F.col("first") < F.col("last"))
        .groupBy("doc_id")
        .agg(
            F.collect_list("high").alias("shared"),
            F.collect_list(
                F.when(F.col("first") < F.col("doc_id"), F.col("high"))
            ).alias("borrowed"),
        )
    )


def _remove_duplicate_spans(
    text: str | None,
    shared: list[int] | None,
    seen_earlier: list[int] | None,
    chunking: Chunking,
) -> tuple[str | None, list, list]:
    if not text or not shared:
        return text, [], []
    encoded = text.encode()
    chunks = chunking.cut(encoded)
    if not len(repeated := chunking.runs(chunks, shared)):
        return text, [], []
    removed = chunking.runs(chunks, seen_earlier)
    keep_bounds = [0, *removed.ravel().tolist(), len(encoded)]
    deduped = b"".join(
        encoded[start:end] for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
    )
    data = np.frombuffer(encoded, np.uint8)
    spans = (to_code_point_offsets(data, runs).tolist() for runs in (repeated, removed))
    return deduped.decode(), *(list(map(tuple, offsets)) for offsets in spans)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, using recursive doubling."""
    hashes = _GEAR_TABLE.take(data)
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes
