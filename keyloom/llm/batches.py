"""Helpers for Arrow text batches within a task: bounded slices, byte buffers and tokenization."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target amount of text a task processes at a time. A slice can exceed it by at most one document.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 2 * SLICE_BYTES

Value = TypeVar("Value")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few slices, unless the session sets its own limit.

    Spark's default 64 MB batches would use most of the executor's memory overhead. The corpus jobs
    and queries call this; code that uses the operators directly should call it too.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _TEXT_BATCH_BYTES)


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused memory to the OS afterwards, as Python workers are reused."""

    @functools.wraps(task, updated=())
    def wrapper(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def shared(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast the arrays in ``value`` and return a function that rebuilds it inside a task.

    The arrays are sent once per executor and loaded zero-copy. The rest of the object is pickled
    into the task closure, which is how its classes must be shipped.
    """
    buffers = []
    pickled = cloudpickle.dumps(value, buffer_callback=buffers.append)
    arrays = spark.sparkContext.broadcast(
        [np.frombuffer(buf.raw(), np.uint8) for buf in buffers]
    )
    return lambda: cloudpickle.loads(pickled, buffers=arrays.value)


def text_udf(
    setup: Callable[[], Callable[[pa.Array], Iterable]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over non-null texts that returns the SQL type ``return_type``.

    ``setup`` runs once per task and returns a function that maps a slice to one value per text.
    """
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = setup()
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.array(process_slice(texts[row_slice]), arrow_type)

    return F.arrow_udf(with_memory_release(process_batches), sql_type)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row ranges that each hold about ``SLICE_BYTES`` of text."""
    _, bounds = to_byte_buffer(texts)
    start_rows = np.flatnonzero(np.diff(bounds[:-1] // SLICE_BYTES, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*start_rows.tolist(), len(texts)])
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into a zero-copy binary array. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code-point offsets in the decoded text."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def merge_intervals(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return the resulting starts and ends."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return (
        np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(-1, 2).T
    )


class TokenizedTexts(NamedTuple):
    """A slice of texts split into words. Text ``i`` has the words ``firsts[i]:firsts[i+1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        in_word: Callable[[np.ndarray], np.ndarray],
        fold_case: bool = True,
    ) -> TokenizedTexts:
        """Tokenize into runs of bytes that ``in_word`` accepts, lowercasing A-Z if ``fold_case``.

        ``data`` holds the texts delimited by ``bounds``, each followed by a space.
        """
        data, bounds = to_byte_buffer(texts)
        data = np.insert(data, bounds[1:], ord(" "))
        if fold_case:
            data |= in_ascii_range(data, "A", "Z").view(np.uint8) << 5
        bounds = bounds + np.arange(len(bounds))
        word_mask = in_word(data)
        word_bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        return cls(
            data, word_mask, starts, ends, bounds, np.searchsorted(starts, bounds)
        )

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        bounds = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return from_byte_buffer(self.data[self.inside], bounds).dictionary_encode()


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")
