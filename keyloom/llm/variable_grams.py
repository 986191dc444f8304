"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

This follows VGRAM (Li, Wang and Yang, 2007). The trie of all grams in the vocabulary is pruned
below its rare nodes, and each position in a word uses the longest gram left in the trie. Common
substrings therefore get long grams and rare ones get short grams, which keeps the posting lists
short.

Each gram depends only on its own characters, so an edit affects only the grams it overlaps. A
word's bound is the maximum number of grams one edit can affect: a near match appears in all its
other posting lists. The intersection of the two shortest lists unaffected by an edit is encoded as
a join key, so long lists are never scanned. Candidates missing from too many of the other lists
are pruned, and the rest are verified.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import text_udf
from keyloom.operators.skew import tiled_join
from keyloom.sources.scratch import materialize

# Pads words so that their first and last characters appear in as many grams as the others.
_BOUNDARY_CHAR = " "
_MASK_BITS = 63
# Indexing is expensive relative to input size, so partitions are sized by word count, not bytes.
_WORDS_PER_TASK = 25_000
# A hashed bitmask of the word's posting lists, its bound, and its join keys for substituting or
# deleting a character (at_letters) and for inserting one (at_gaps).
_ENTRY_SCHEMA = "struct<lists: bigint, bound: int, at_letters: array<bigint>, at_gaps: array<bigint>>"


class Gram(NamedTuple):
    """A gram and its offsets in a word. Grams sort by posting list length, shortest first."""

    frequency: int
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class GramDictionary:
    """The pruned trie, stored as counts of its ``frequent`` nodes, whose children form the leaves."""

    frequent: Mapping[str, int]
    shortest: int = 2
    longest: int = 6

    @classmethod
    def build(
        cls,
        words: DataFrame,
        shortest: int = 2,
        longest: int = 6,
        rare_count: int = 32,
        rare_share: float = 2e-5,
    ) -> GramDictionary:
        """Build the dictionary from gram counts in the ``word`` column, pruning below rare grams.

        A gram is rare if its count is at most ``rare_count`` or ``rare_share`` of the total. The
        trie therefore has at most ``1 / rare_share`` frequent nodes per length, regardless of
        vocabulary size. These parameters affect posting list lengths, never which pairs are found.
        """
        if not 1 <= shortest <= longest or rare_share <= 0:
            raise ValueError(
                "gram lengths must be positive and in order, and rare_share positive"
            )
        padding = F.lit(_BOUNDARY_CHAR * (longest - 1))
        gram_pattern = F.lit(f"(?s)(?=(.{{{longest}}})).")
        grams = F.regexp_extract_all(F.concat(padding, "word", padding), gram_pattern)
        total_grams = words.agg(F.sum(F.length("word") + longest - 1)).first()[0] or 0
        gram_counts = (
            words.select(F.explode_outer(grams).alias("gram")).groupBy("gram").count()
        )
        prefixes = F.array(
            *(F.left("gram", F.lit(length)) for length in range(shortest, longest + 1))
        )
        frequent_counts = (
            gram_counts.select(F.explode(prefixes).alias("gram"), "count")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > max(rare_count, rare_share * total_grams))
        )
        return cls(dict(frequent_counts.collect()), shortest, longest)

    def decompose(self, word: str) -> Iterator[Gram]:
        """Yield the gram at each position of the padded word."""
        pad_width = self.longest - 1
        padded = _BOUNDARY_CHAR * pad_width + word + _BOUNDARY_CHAR * pad_width
        for start in range(len(word) + pad_width):
            end = start + self.shortest
            while end < start + self.longest and padded[start:end] in self.frequent:
                end += 1
            text = padded[start:end]
            yield Gram(
                self.frequent.get(text, 0), text, start - pad_width, end - pad_width
            )

    def entry(self, word: str) -> tuple[int, int, list[int], list[int]]:
        """Return the word's index entry, matching ``_ENTRY_SCHEMA``."""
        grams = sorted(self.decompose(word))
        mask = sum({1 << zlib.crc32(gram.text.encode()) % _MASK_BITS for gram in grams})
        word_length = len(word)
        letter_keys = {
            _merge_key(grams, word_length, pos, pos + 1) for pos in range(word_length)
        }
        gap_keys = {
            _merge_key(grams, word_length, pos, pos) for pos in range(word_length + 1)
        }
        return mask, max_affected_grams(grams), list(letter_keys), list(gap_keys)


def max_affected_grams(grams: list[Gram]) -> int:
    """Return the maximum number of a word's grams that a single edit can change."""
    events = sorted(
        event for gram in grams for event in ((gram.start, 1), (gram.end, -1))
    )
    return max(itertools.accumulate(delta for _, delta in events), default=0)


def find_single_edit_pairs(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return all unordered word pairs that differ by one insertion, deletion or substitution.

    ``words`` must be materialized and deduplicated. Each result row holds the two input rows as
    the structs ``one`` and ``other``.
    """
    entry_udf = text_udf(
        lambda: lambda texts: map(dictionary.entry, texts.to_pylist()), _ENTRY_SCHEMA
    )
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = words.repartition(
        max(parallelism, words.count() // _WORDS_PER_TASK), "word"
    )
    index = repartitioned_df.select(
        F.struct("*").alias("row"), entry_udf(F.col("word")).alias("entry")
    )
    index = materialize(index.select("row", "entry.*"), "gram-index")

    def build_postings(side: str, keys: Column) -> DataFrame:
        postings = index.select(F.explode(keys), "row", "lists", "bound")
        return postings.toDF("key", side, f"{side}_lists", f"{side}_bound")

    def is_within_bound(side: str, other_side: str) -> Column:
        missing_bits = F.col(f"{side}_lists").bitwiseAND(
            F.bitwise_not(f"{other_side}_lists")
        )
        return F.bit_count(missing_bits) <= F.col(f"{side}_bound")

    left_word = F.col("one.word")
    right_word = F.col("other.word")
    length_diff = F.length(left_word) - F.length(right_word)
    candidate_pairs = tiled_join(
        build_postings("one", F.col("at_letters")),
        build_postings("other", F.concat("at_letters", "at_gaps")),
        ["key"],
    )
    return (
        candidate_pairs.filter(
            is_within_bound("one", "other") & is_within_bound("other", "one")
        )
        .filter((length_diff == 1) | ((length_diff == 0) & (left_word < right_word)))
        .filter(F.levenshtein(left_word, right_word, 1) == 1)
        .select("one", "other")
        .distinct()
    )


def _merge_key(
    grams: list[Gram], word_length: int, edit_start: int, edit_end: int
) -> int:
    """Build a join key from the two rarest non-overlapping grams unaffected by an edit.

    The edit spans ``[edit_start, edit_end)``. Grams before it use offsets from the start of the
    word and grams after it use offsets from the end, so both words get the same key.
    """
    unaffected = (
        gram for gram in grams if gram.end <= edit_start or gram.start >= edit_end
    )
    rarest = next(unaffected, None)
    non_overlapping = (
        gram
        for gram in unaffected
        if gram.end <= rarest.start or gram.start >= rarest.end
    )
    key_parts = [
        (
            f"{gram.text}<{gram.start}"
            if gram.end <= edit_start
            else f"{gram.text}>{word_length - gram.start}"
        )
        for gram in (rarest, next(non_overlapping, None))
        if gram
    ]
    return (
        xxhash.xxh3_64_intdigest(
            " ".join(key_parts).encode(), word_length - (edit_end - edit_start)
        )
        >> 1
    )
