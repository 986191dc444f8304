"""Near-duplicate document detection with min-max hashing.

Each permutation of a document's shingles yields two signature values, its minimum and its maximum.
This needs half the hashing of MinHash, and the match rate is still an unbiased estimate of Jaccard
similarity, with lower variance (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Identical shingle sets are deduplicated first. Sets whose signatures match in an LSH band join the
same candidate group, using one edge per set and band instead of all pairs. Full shingle sets are
then computed only for these candidates, and ``set_links`` verifies their similarity exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.batches import TokenizedTexts, not_space, text_udf
from keyloom.llm.set_links import assign_blocks, find_linked_components
from keyloom.operators.components import connected_components
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import SlicedWindow, top_n_per_group, lowest
from keyloom.settings import CHUNK_ROWS, setting
from keyloom.sources.scratch import materialize

_ROW_KEY = ["id_key", "text_key"]
_SHINGLE_BATCH_SIZE = 2048
# An odd constant (2**64 divided by the golden ratio) that makes shingle hashes order-sensitive.
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. Each band has ``band_permutations``
    permutations. The band count is chosen so that a pair exactly at the threshold matches in no
    band with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_permutations: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_permutations) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and bands cannot be empty, and percent must be 1 to 100"
            )

    @property
    def bands(self) -> int:
        match_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate, 1 - match_prob))
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.
    A text shorter than ``shingle_words`` words forms a single shingle; null or blank text has no
    shingles and matches nothing. Rows are linked by text only. Null ids sort last, a text hash
    breaks ties between equal ids, and exact duplicate rows all get the same result.
    """
    return _assign_groups(docs, config).drop(*_ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group, even if it has exact duplicates.

    Full rows are shuffled only if there are exact duplicates or too many dropped keys to broadcast.
    """
    is_dropped = ~F.col("kept")
    is_duplicated = F.col("count") > 1
    counts_df = _assign_groups(docs, config).groupBy(*_ROW_KEY, "kept").count()
    duplicates_df = materialize(counts_df.filter(is_dropped | is_duplicated), "copies")
    keyed_df = docs.select(corpus.pack_row(), *_row_key_columns())
    if not duplicates_df.filter(is_duplicated).isEmpty():
        keyed_df = top_n_per_group(keyed_df, _ROW_KEY, ["id_key"], 1)
    dropped_keys_df = duplicates_df.filter(is_dropped).select(*_ROW_KEY)
    if _can_broadcast(dropped_keys_df):
        dropped_keys_df = F.broadcast(dropped_keys_df)
    return corpus.unpack_row(keyed_df.join(dropped_keys_df, _ROW_KEY, "left_anti"))


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts_df = corpus.select_texts(docs).select("*", *_row_key_columns())
    signature_udf = text_udf(
        lambda: _SignatureBuilder(config),
        "struct<size: bigint, digest: binary, buckets: array<bigint>>",
    )
    signatures_df = materialize(
        texts_df.select(
            "doc_id", *_ROW_KEY, signature_udf(F.col("text")).alias("signature")
        )
        .select("*", "signature.*")
        .drop("signature"),
        "signatures",
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *_ROW_KEY)
    sets_df = materialize(
        signatures_df.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min(sort_key).alias("first"), F.first("buckets").alias("buckets"))
        .withColumn("vertex", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    neighbours_df = _group_candidates(sets_df)
    candidates_df = assign_blocks(neighbours_df).select(
        "*", *(f"first.{key}" for key in _ROW_KEY)
    )
    if _can_broadcast(neighbours_df):
        candidates_df = F.broadcast(candidates_df)
    components_df = find_linked_components(
        _with_shingles(candidates_df, texts_df, config), config.percent
    )

    labelled_df = sets_df.join(components_df, "vertex", "left").select(
        "digest", "first", F.coalesce("component", "vertex").alias("component")
    )
    canonical_df = labelled_df.groupBy("component").agg(F.min("first").alias("first"))
    digest_lookup_df = lookup_join(
        labelled_df.drop("first"), canonical_df, ["component"], like=components_df
    )
    canonical_key = F.coalesce("first", sort_key)
    return lookup_join(
        signatures_df.drop("buckets"), digest_lookup_df, ["digest"], "left"
    ).select(
        "doc_id",
        *_ROW_KEY,
        F.col("size").alias("n_shingles"),
        F.when(~canonical_key.no_id, canonical_key.id_key).alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def _can_broadcast(keys_df: DataFrame) -> bool:
    """Return whether materialized fixed-width rows can be broadcast to avoid shuffling texts."""
    return keys_df.count() <= setting(keys_df.sparkSession, CHUNK_ROWS)


def _row_key_columns() -> list[Column]:
    """Return two non-null key columns that distinguish rows unless both id and text match."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id_key"),
        F.xxhash64(doc_id, corpus.text_or_empty()).alias("text_key"),
    ]


def _group_candidates(sets_df: DataFrame) -> DataFrame:
    """Return sets that share an LSH bucket, with their connected component as ``neighbourhood``."""
    buckets_df = sets_df.select(
        F.explode("buckets").alias("bucket"), F.col("vertex").alias("src")
    )
    edges_df = SlicedWindow.fit(buckets_df, ["bucket"], ["src"]).scan(
        buckets_df, {"dst": lowest("src")}
    )
    components_df = connected_components(edges_df.filter(F.col("src") != F.col("dst")))
    members_df = sets_df.select("vertex", "size", "first").join(components_df, "vertex")
    return materialize(
        members_df.withColumnRenamed("component", "neighbourhood"), "neighbours"
    )


def _with_shingles(
    candidates_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    shingles_udf = text_udf(
        lambda: lambda texts: (
            hashes.view(np.int64)
            for hashes in _compute_shingle_sets(texts, config.shingle_words)
        ),
        "array<bigint>",
    )
    matched_df = texts_df.join(candidates_df.drop("first"), _ROW_KEY).dropDuplicates(
        _ROW_KEY
    )
    sets_df = matched_df.withColumn("shingles", shingles_udf(F.col("text"))).drop(
        *texts_df.columns
    )
    return materialize(sets_df, "shingle-sets")


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = TokenizedTexts.split(texts, not_space)
    encoded = words.encoded()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    for start, end in itertools.pairwise(words.firsts.tolist()):
        width = min(shingle_words, end - start)
        shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
        for word_index in range(start, start + width):
            shingles *= _WORD_MULTIPLIER
            shingles += word_hashes[word_index : word_index + len(shingles)]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class _SignatureBuilder:
    """Computes the size, digest and LSH band buckets of each text's shingle set."""

    def __init__(self, config: SimilarityConfig):
        self._shingle_words = config.shingle_words
        shape = (config.bands, config.band_permutations)
        seeds = [
            xxhash.xxh3_64_intdigest(b"", seed) | 1
            for seed in range(3 * math.prod(shape))
        ]
        multipliers, self._low_weights, self._high_weights = np.array(
            seeds, np.uint64
        ).reshape(3, *shape)
        # Multiplying by an odd number permutes the 32-bit integers.
        self._multipliers = multipliers.astype(np.uint32)[..., None]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
        for shingles in _compute_shingle_sets(texts, self._shingle_words):
            minima = np.full(self._low_weights.shape, 2**32 - 1, np.uint32)
            maxima = np.zeros_like(minima)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                high_bits = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                ).astype(np.uint32)
                permuted = self._multipliers * high_bits
                minima = np.minimum(minima, permuted.min(2))
                maxima = np.maximum(maxima, permuted.max(2))
            buckets = (minima * self._low_weights + maxima * self._high_weights).sum(
                axis=1
            )
            yield len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), buckets.view(np.int64)
