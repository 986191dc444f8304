from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from keyloom.llm import queries
from keyloom.llm.corpus import BYTE_VOCABULARY, get_tokenizer_path
from keyloom.llm.encoding import encode_documents
from keyloom.llm.packing import (
    BestFit,
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.brute_force import expected_pieces
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    read_records,
    with_conflicting_columns,
)
from tests.support import frame, rows

_PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def sequence_lengths(placements: list[tuple]) -> list[list[int]]:
    """Return piece lengths per sequence from ``(sequence_id, offset, length)`` rows, asserting no gaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, small_dir):
    packed_rows = rows(queries.packed_sequences(spark, small_dir))
    pieces = expected_pieces(
        read_records(small_dir, "documents", "doc_id", "text"), 2048
    )
    assert [row[:5] for row in packed_rows] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    token_counts = [
        sum(lengths)
        for lengths in sequence_lengths([(*row[5:], row[3]) for row in packed_rows])
    ]
    assert max(token_counts) <= 2048
    assert len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1


def test_edge_case_documents_are_split_and_assembled_without_loss(spark):
    limits = SequenceLimits(tokens=512)
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(BYTE_VOCABULARY)
    )
    packed_df = pack_pieces(split_into_pieces(encoded_df, limits), limits)
    packed_rows = rows(packed_df)
    assert [row[:5] for row in packed_rows] == expected_pieces(EDGE_CASE_ROWS, 512)
    sequences = dict(
        rows(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    assert sum(map(len, sequences.values())) == sum(len(row[4]) for row in packed_rows)
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for *_, ids, sequence_id, offset in packed_rows
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_sequence_limits_are_respected_in_every_pool(spark, rule):
    limits = SequenceLimits(tokens=100, pieces=5, attention=3600)
    rng = random.Random(1)
    records = [(n, 0, rng.choice([1, 2, rng.randint(1, 60)])) for n in range(600)]
    records += [(None, 0, 7)] * 300
    pieces_df = with_conflicting_columns(frame(spark, records, _PIECES_SCHEMA))
    packed_df = pack_pieces(
        pieces_df, limits, BestFit(rule, (1, 0.5, 0.5)), pool_pieces=64
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    packed_rows = rows(packed_df)
    assert [row[:3] for row in packed_rows] == in_order(records)
    for lengths in sequence_lengths([(*row[-2:], row[2]) for row in packed_rows]):
        assert (
            sum(lengths) <= 100
            and len(lengths) <= 5
            and sum(n * n for n in lengths) <= 3600
        )


def test_result_does_not_depend_on_partitioning(spark):
    pieces_df = frame(
        spark, [(n, 0, 1 + n * n % 2048) for n in range(400)], _PIECES_SCHEMA
    )
    single_partition, multi_partition = (
        rows(pack_pieces(pieces_df.repartition(n), pool_pieces=100)) for n in (1, 7)
    )
    assert single_partition == multi_partition


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize(("weights", "chosen"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_select_best_fit_dimension(rule, weights, chosen):
    sequence_ids, _ = BestFit(rule, weights).place(
        np.array([70, 45, 45, 5]), SequenceLimits(100)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


@pytest.mark.parametrize("length", [None, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="pieces must have 1 to 2048 tokens"):
        pack_pieces(frame(spark, [(1, 0, length)], _PIECES_SCHEMA)).collect()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_placement_matches_brute_force(rule):
    limits = SequenceLimits(64, 4, 2048)
    weights = (1.0, 0.5, 0.25)
    lengths = random.Random(0).choices(range(1, limits.longest_piece + 1), k=300)

    def compute_utilisation(pieces):
        usage = sum(pieces), len(pieces), sum(length**2 for length in pieces)
        return [used / capacity for used, capacity in zip(usage, limits.capacities)]

    def compute_cost(pieces, length):
        residual = [1 - fraction for fraction in compute_utilisation([*pieces, length])]
        return sum(
            map(
                math.prod,
                zip(
                    weights,
                    residual,
                    residual if rule == "norm" else compute_utilisation([length]),
                ),
            )
        )

    sequences, expected = defaultdict(list), []
    for length in lengths:
        candidates = [
            n
            for n, pieces in sequences.items()
            if max(compute_utilisation([*pieces, length])) <= 1
        ]
        best_id = min(
            candidates,
            key=lambda n: compute_cost(sequences[n], length),
            default=len(sequences),
        )
        expected.append((best_id, sum(sequences[best_id])))
        sequences[best_id].append(length)
    assert (
        list(zip(*BestFit(rule, weights).place(np.array(lengths), limits))) == expected
    )
