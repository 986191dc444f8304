"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions.

Each word shingle is hashed once. The top bits of the hash select a bin, which keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a
few low-order bits of each bin are stored, and ``likeness`` corrects for random collisions (Li
and König, "b-Bit Minwise Hashing", 2010). No shuffle is required.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.successors import with_successors

_WORD_BITS = 32
_QUICK_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from shingles of lowercased words."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("shingles need a word, and bits must be 1, 2, 4, 8 or 16")
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, from {_WORD_BITS}")

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of the full text as a binary column.

        A text shorter than ``shingle_words`` words forms a single shingle. Null and blank texts
        therefore share one fingerprint, which is not similar to any other.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        shingles = _evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        return _evaluate_once(
            _evaluate_once(F.sort_array(shingles), self._minima), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two fingerprints, or return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(acc: Column, diff: Column) -> Column:
            shifted = (F.shiftright(diff, shift) for shift in range(self.bits))
            mismatch_bits = functools.reduce(Column.bitwiseOR, shifted)
            return acc + F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        def estimate_similarity(mismatches: Column) -> Column:
            random_baseline = self.bins * (1 - 2.0**-self.bits)
            return F.when(mismatches > random_baseline, 0.0).otherwise(
                1 - mismatches / random_baseline
            )

        words = (
            _evaluate_once(fingerprint, self._unpacked) for fingerprint in (left, right)
        )
        diffs = F.zip_with(*words, lambda x, y: x.bitwiseXOR(y))
        return F.aggregate(diffs, F.lit(0), count_mismatches, estimate_similarity)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(self.shingle_words))
            )

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _minima(self, sorted_hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. Sorted hashes are already grouped by bin."""
        min_hashes = F.filter(
            sorted_hashes,
            lambda hash_value, i: ~self._bin(hash_value).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )
        return F.map_from_entries(
            F.transform(
                min_hashes,
                lambda hash_value: F.struct(self._bin(hash_value), hash_value),
            )
        )

    def _densified(self, minima: Column, bin_index: Column) -> Column:
        """Return a bin's minimum hash, probing other bins if it is empty.

        A few hashed probes are tried first, followed by all bins ranked by hash. The sequence
        depends only on the bin index, so it is the same for every document, and always terminates.
        """
        probes = (
            self._bin(F.xxhash64(bin_index, F.lit(-n)))
            for n in range(1, _QUICK_PROBES + 1)
        )
        ranked_bins = F.transform(
            F.map_entries(minima),
            lambda entry: F.struct(
                F.xxhash64(bin_index, entry.key), entry.value.alias("hash")
            ),
        )
        probed_hashes = (
            F.try_element_at(minima, probe) for probe in (bin_index, *probes)
        )
        return F.coalesce(*probed_hashes, F.array_min(ranked_bins)["hash"])

    def _packed(self, minima: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append_bin(acc: Column, bin_index: Column) -> Column:
            # Salt with the bin index so collisions stay independent across bins that share a hash.
            salted_hash = F.xxhash64(self._densified(minima, bin_index), bin_index)
            return F.shiftleft(acc, self.bits).bitwiseOR(
                salted_hash.bitwiseAND(2**self.bits - 1)
            )

        def pack_hex_word(word_index: Column) -> Column:
            bin_indices = F.sequence(
                word_index * bins_per_word, (word_index + 1) * bins_per_word - 1
            )
            packed = F.aggregate(bin_indices, F.lit(0).cast("bigint"), append_bin)
            return F.lpad(F.hex(packed), _WORD_BITS // 4, "0")

        return F.unhex(
            F.array_join(F.transform(self._word_numbers(), pack_hex_word), "")
        )

    def _unpacked(self, fingerprint: Column) -> Column:
        def read_word(word_index: Column) -> Column:
            word_bytes = F.substring(
                fingerprint, word_index * (_WORD_BITS // 8) + 1, _WORD_BITS // 8
            )
            return F.conv(F.hex(word_bytes), 16, 10).cast("bigint")

        return F.transform(self._word_numbers(), read_word)

    def _word_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row. Identical texts have equal fingerprints."""
    return docs.select(
        corpus.doc_id(), fingerprinter.fingerprint(F.col("text")).alias("fingerprint")
    )


def fingerprint_neighbours(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``with_successors`` rows with ``fingerprint`` and next-row similarity ``near_next``."""
    successors_df = with_successors(
        docs, {"fingerprint": fingerprinter.fingerprint(F.col("text"))}
    )
    similarity = fingerprinter.likeness(F.col("fingerprint"), F.col("next.fingerprint"))
    return successors_df.withColumn("near_next", similarity)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
