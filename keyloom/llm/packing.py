"""Pack tokenized documents into training sequences with best-fit vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost, the sum of its pieces' squared
lengths (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Pieces are hash-partitioned
into pools of bounded size, so no task is skewed towards one source or length. Each pool is packed
in descending order of piece length.

    limits = SequenceLimits(tokens=2048)
    pieces = split_into_pieces(encode_documents(docs, tokenizer_path), limits)
    sequences = assemble_sequences(pack_pieces(pieces, limits))
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.chunk_graphs import chunks
from keyloom.functions.integers import ceil_div
from keyloom.llm import corpus
from keyloom.llm.encoding import ID_BYTES
from keyloom.settings import task_count
from keyloom.sources.scratch import materialize

_SEQUENCES_PER_POOL = 2**36


@dataclass(frozen=True)
class SequenceLimits:
    """The capacities of a sequence. Attention cost is limited to ``tokens`` squared by default."""

    tokens: int = 2048
    pieces: int = 256
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.capacities) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.pieces, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))


@dataclass(frozen=True)
class BestFit:
    """Best-fit heuristic for assigning a piece to a sequence with enough of every capacity.

    With capacities normalized to 1, it selects the sequence whose residual capacity would have the
    smallest weighted ``norm``, or the smallest weighted ``dot`` product with the piece's demand.
    The default weights favour fewer sequences, using piece count and attention cost for near ties.
    """

    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError("the rule must be 'norm' or 'dot'")

    def place(
        self, lengths: np.ndarray, limits: SequenceLimits
    ) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return their sequence ids and offsets."""
        capacity = np.array(limits.capacities)
        weights = np.array(self.weights)
        remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        num_sequences = 0
        for i, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length**2])
            candidates = np.flatnonzero(remaining[0, :num_sequences] >= length)
            if len(candidates):
                candidates = candidates[
                    (remaining[1:, candidates] >= demand[1:, None]).all(axis=0)
                ]
            if len(candidates):
                residual = (remaining[:, candidates] - demand[:, None]) / capacity[
                    :, None
                ]
                score_factor = (
                    residual if self.rule == "norm" else (demand / capacity)[:, None]
                )
                sequence_id = candidates[np.argmin(weights @ (residual * score_factor))]
            else:
                sequence_id = num_sequences
                num_sequences = num_sequences + 1
            sequence_ids[i], offsets[i] = (
                sequence_id,
                limits.tokens - remaining[0, sequence_id],
            )
            remaining[:, sequence_id] -= demand
        return sequence_ids, offsets


def split_into_pieces(
    encoded_df: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split ``encode_documents`` output into ``(doc_id, piece, start, length, token_ids)`` rows.

    A document is split only if it cannot fit in a single sequence. Its first piece holds the
    remainder, and all later pieces have the maximum length.
    """
    max_length = limits.longest_piece
    last_piece = (ceil_div(F.col("n_tokens"), max_length) - 1).cast("int")
    end = F.col("n_tokens") - (last_piece - F.col("piece")).cast("bigint") * max_length
    start = F.greatest(end - max_length, F.lit(0))
    token_ids = F.substring("token_ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
    return encoded_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        token_ids.alias("token_ids"),
    )


def pack_pieces(
    pieces_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    strategy: BestFit = BestFit(),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` within it.

    These two columns are overwritten if present; all others are preserved. Rows with null or
    duplicate ids are packed normally, and equal-length pieces are packed in id order. A null,
    non-positive or oversized length raises an error. Each pool adds less than one sequence of waste
    beyond that of best-fit. The result depends on ``pool_pieces`` but not on input partitioning.
    """
    materialized_df = materialize(pieces_df.select(corpus.pack_row()), "pieces")
    num_pools = max(1, math.ceil(materialized_df.count() / pool_pieces))

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_id = key[0].as_py() * _SEQUENCES_PER_POOL
        for chunk in chunks(batches, 2 * pool_pieces):
            rows = chunk["row"].combine_chunks()
            table = pa.table(
                {name: rows.field(name) for name in ("length", "doc_id", "piece")}
            )
            table = table.append_column("row", rows).sort_by(
                [
                    ("length", "descending"),
                    ("doc_id", "ascending"),
                    ("piece", "ascending"),
                ]
            )
            lengths = table["length"].fill_null(0).to_numpy()
            if lengths.min() < 1 or lengths.max() > limits.longest_piece:
                raise ValueError(f"pieces must have 1 to {limits.longest_piece} tokens")
            sequence_ids, offsets = strategy.place(lengths, limits)
            assignments = {
                "row": table["row"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
            yield from pa.table(assignments).to_batches()
            base_id += len(lengths)

    pool_id = F.pmod(
        F.xxhash64("row.doc_id", "row.piece", "row.length"), F.lit(num_pools)
    )
    schema = (
        StructType(materialized_df.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = (
        materialized_df.withColumn("pool", pool_id)
        .repartition(min(num_pools, task_count(pieces_df.sparkSession)), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return corpus.unpack_row(
        packed_df, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into ``(sequence_id, doc_ids, lengths, token_ids)``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            token_ids.alias("token_ids"),
        )
    )
