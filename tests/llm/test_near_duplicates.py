from __future__ import annotations

import random

import pyarrow as pa
import pytest

from keyloom.llm import near_duplicates, queries, set_links
from keyloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from keyloom.settings import CHUNK_ROWS, MIN_HOT_ROWS, TILE_ROWS
from tests.llm.brute_force import duplicate_groups, jaccard, shingles
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    edited,
    in_order,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import rows


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_query_matches_brute_force(spark, medium_dir):
    records = read_records(medium_dir, "documents", "doc_id", "text")
    assert rows(queries.near_duplicates(spark, medium_dir)) == duplicate_groups(
        records, 3, 85
    )


def test_dense_clusters_match_brute_force(spark, settings, monkeypatch):
    settings({TILE_ROWS: 8, MIN_HOT_ROWS: 50})
    passage = generate_text(3, 70)
    tile_dfs = []
    original_open_tiles = set_links._open_tiles
    texts = [
        *(edited(generate_text(1, 120), seed, seed % 7) for seed in range(150)),
        # A cluster with no central document, a chain, texts sharing only a passage, and exact duplicates.
        *(edited(generate_text(2, 70), seed, 1) for seed in range(40)),
        *(numbered_words(5 * step, 5 * step + 70) for step in range(40)),
        *(f"{passage} {generate_text(seed, 4 + seed % 9)}" for seed in range(100, 130)),
        *[
            generate_text(4, 20),
            generate_text(4, 20).replace(" ", "\n"),
            "Two words",
            "two WORDS",
            "",
            None,
        ]
        * 20,
        # One pair exactly at the similarity threshold and one just below it.
        *(numbered_words(1000, end) for end in (1022, 1019)),
        *(numbered_words(2000, end) for end in (2021, 2018)),
    ]
    records = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]

    def spy_open_tiles(*args):
        tile_dfs.append(original_open_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(set_links, "_open_tiles", spy_open_tiles)
    result_df = find_near_duplicate_groups(
        documents(spark, records), SimilarityConfig(3, 85)
    )
    assert rows(result_df) == duplicate_groups(records, 3, 85)
    largest_group_unpruned_rows = 150 * 150 / 8
    assert 0 < tile_dfs[0].count() < largest_group_unpruned_rows / 2


def test_overlapping_templates_with_shared_edits_match_brute_force(spark, settings):
    settings({TILE_ROWS: 12, MIN_HOT_ROWS: 200})
    rng, records = random.Random(5), []
    templates = [generate_text(1, 60), f"{generate_text(1, 48)} {generate_text(2, 14)}"]
    for doc_id in range(500):
        words = templates[doc_id % 5 < 2].split()
        for _ in range(rng.randint(1, 5)):
            position = rng.randrange(0, len(words), 6)
            words[position : position + rng.randrange(3)] = ["the"] * rng.randrange(2)
        records.append((doc_id, " ".join(words[: rng.choice([52, 70, 70])])))
    expected = duplicate_groups(records, 3, 85)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    assert (
        rows(
            find_near_duplicate_groups(
                documents(spark, records), SimilarityConfig(3, 85)
            )
        )
        == expected
    )


def test_near_duplicates_are_shuffled_per_shared_edit_not_per_block(
    spark, settings, monkeypatch
):
    settings({TILE_ROWS: 16})
    records = [(n, edited(generate_text(1, 200), n, 1 + n % 8)) for n in range(1_000)]
    shuffled_row_counts = []
    original_tile_links = set_links._tile_links

    def spy_tile_links(visitors, percent):
        shuffled_row_counts.append(visitors.count())
        return original_tile_links(visitors, percent)

    monkeypatch.setattr(set_links, "_tile_links", spy_tile_links)
    result_df = find_near_duplicate_groups(
        documents(spark, records), SimilarityConfig(3, 85)
    )
    assert rows(result_df) == duplicate_groups(records, 3, 85)
    assert sum(shuffled_row_counts) < 8 * len(records)


def test_keeps_one_row_per_duplicate_group(spark):
    long_duplicate = (30, edited(EDGE_CASE_ROWS[5][1], 0, 100))
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, long_duplicate, (None, generate_text(10, 80)), (31, "ONE")],
    )
    expected = set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[-1]}
    result_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert rows(result_df) == in_order(
        (*record, *CONFLICTING_COLUMNS) for record in expected
    )


@pytest.mark.parametrize("room, shuffled", [(20, False), (19, True)])
def test_texts_are_shuffled_only_when_duplicates_exceed_chunk_size(
    spark, settings, capsys, room, shuffled
):
    settings({CHUNK_ROWS: room, "spark.sql.autoBroadcastJoinThreshold": -1})
    records = [(doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(25)]
    result_df = drop_near_duplicates(documents(spark, records))
    result_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
    assert rows(result_df) == in_order(records[:5])


def test_band_collision_rate_matches_expected_probability():
    config = SimilarityConfig(3, 50, band_permutations=1)
    pairs = [
        (generate_text(seed, 300), edited(generate_text(seed, 300), seed, 20))
        for seed in range(100)
    ]
    build_signatures = near_duplicates._SignatureBuilder(config)
    bucket_pairs = [
        [buckets for *_, buckets in build_signatures(pa.array(pair))] for pair in pairs
    ]
    actual = sum((left == right).mean() for left, right in bucket_pairs)
    expected = sum(
        jaccard(shingles(left, 3), shingles(right, 3)) ** 2 for left, right in pairs
    )
    assert actual == pytest.approx(expected, rel=0.05)


def test_grouping_preserves_null_ids_and_duplicate_rows(spark):
    records = [(None, "a b"), (7, "A  b"), (7, "A  b"), (None, "c"), (8, None)]
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, records))
    )
    assert rows(result_df) == [
        (None, 1, None, True),
        (None, 1, 7, False),
        (7, 1, 7, True),
        (7, 1, 7, True),
        (8, 0, 8, True),
    ]
