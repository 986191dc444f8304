"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyloom.llm import corpus
from keyloom.llm.batches import (
    from_byte_buffer,
    with_memory_release,
    to_byte_buffer,
    iter_slices,
    in_ascii_range,
)

ID_BYTES = 4

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 32
_PUNCTUATION = ",.;:!?"
# An optional space followed by Latin or basic Cyrillic letters is always a single pre-token.
_SINGLE_PRE_TOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_INVALID_UTF8_BYTE = 0xFF


def encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0
) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` for each row, in input order and without a shuffle.

    ``token_ids`` holds little-endian unsigned 32-bit integers: the ids of the full text followed by
    ``end_id``. Null or empty text yields only ``end_id``. The vocabulary is serialized in the plan.
    """
    encode = with_memory_release(make_batch_encoder(tokenizer_path, end_id))
    return corpus.select_texts(docs).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, token_ids binary"
    )


def make_batch_encoder(
    tokenizer_path: str, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the batch encoder of ``encode_documents``, for tasks that consume the ids directly."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return functools.partial(
        _encode_batches,
        definition=definition,
        by_word=_splits_by_word(definition),
        end_id=end_id,
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: str, by_word: bool, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _CachedWordEncoder(tokenizer)
        if by_word
        else functools.partial(_encode_texts, tokenizer)
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": np.diff(offsets),
                    "token_ids": from_byte_buffer(ids, ID_BYTES * offsets).cast(
                        pa.binary()
                    ),
                }
            )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)
        for text in texts.to_pylist()
    )
    return pa.array([encoding.ids for (encoding,) in encodings], _ID_LIST_TYPE)


def _splits_by_word(definition: str) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never span two words."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    separator = chr(_INVALID_UTF8_BYTE)
    return (
        (config["normalizer"], pre_tokenizer.get("type"), model["type"])
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and [token for token in model["vocab"] if separator in token] == [separator]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
    )


class _CachedWordEncoder:
    """Produces the same ids as the tokenizer, caching them to avoid re-encoding repeated words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merges_only = Tokenizer(tokenizer.model)
        self._spelling = np.arange(256, dtype="<u2")
        non_printable = np.setdiff1d(self._spelling, _PRINTABLE_BYTES)
        self._spelling[non_printable] = 256 + np.arange(len(non_printable))
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached_words = self._known[:_REMEMBERED_WORDS]
        cached_ids = self._ids[:_REMEMBERED_WORDS]
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).cast(pa.large_string())
        is_pre_token = pc.match_substring_regex(
            new_words, _SINGLE_PRE_TOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses = np.concatenate([misses[is_pre_token], misses[~is_pre_token]])
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        merged_ids = self._merge(new_words.filter(is_pre_token))
        fallback_ids = _encode_texts(self._tokenizer, new_words.filter(~is_pre_token))
        self._known = pa.concat_arrays([cached_words, words.take(misses)])
        self._ids = pa.concat_arrays([cached_ids, merged_ids, fallback_ids])
        return self._ids.take(cache_indices)

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply only the BPE merges, batching pre-tokens with a separator byte that never merges."""
        data, offsets = to_byte_buffer(pre_tokens)
        code_points = self._spelling[np.insert(data, offsets[1:], _INVALID_UTF8_BYTE)]
        text = code_points.tobytes().decode("utf-16-le")
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist()
        chunks = [text[start:end] for start, end in zip(starts, [*starts[1:], None])]
        ids = _encode_texts(self._merges_only, pa.array(chunks)).values.to_numpy()
        is_separator = ids == self._tokenizer.token_to_id(chr(_INVALID_UTF8_BYTE))
        ends = np.flatnonzero(is_separator) - np.arange(len(pre_tokens))
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], ends]), ids[~is_separator]
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets guaranteed to be pre-token boundaries. Missing a boundary is harmless."""
    is_letter = in_ascii_range(data | 32, "a", "z")
    is_newline = data == ord("\n")
    # The lead bytes excluded below cover all non-ASCII whitespace.
    ends_non_space = data > ord(" ")
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_punctuation = functools.reduce(
        np.logical_or, (data == ord(char) for char in _PUNCTUATION)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & ((data == ord(" ")) | is_newline)[1:]
    is_boundary[2:-1] |= is_boundary[1:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
