"""Tests that top-k profile search stays exact when blocks are pruned."""

from __future__ import annotations

import random

import pytest

from keyloom.operators import profile_search
from keyloom.operators.profile_search import top_matches_per_profile, promising_blocks
from keyloom.settings import TILE_ROWS
from keyloom.sources.scratch import materialize
from tests.support import rows

CANDIDATES_SCHEMA = "profile array<int>, other string"


def search(spark, candidates, k):
    candidates_df = materialize(
        spark.createDataFrame(candidates, CANDIDATES_SCHEMA), "offered"
    )
    queries = materialize(candidates_df.select("profile").distinct(), "asking")
    matches = top_matches_per_profile(queries, candidates_df, k)
    return rows(matches.select("profile", "place", "other", "similarity"))


def brute_force_search(candidates, k):
    matches = []
    for query in {frozenset(profile) for profile, _ in candidates}:
        scores = sorted(
            (-len(query.intersection(profile)), name) for profile, name in candidates
        )
        top_k = enumerate(scores[:k], 1)
        matches += [
            (sorted(query), n, name, -neg_sim)
            for n, (neg_sim, name) in top_k
            if neg_sim
        ]
    return sorted(matches)


def generate_profiles(lengths, num_columns):
    rng = random.Random(5)
    names = rng.sample(range(10_000), len(lengths))
    profiles = (sorted(rng.sample(range(num_columns), length)) for length in lengths)
    return [(profile, f"é{name}") for profile, name in zip(profiles, names)]


@pytest.mark.parametrize(
    ("lengths", "columns"),
    [([], 1), ([2], 3), ([3] * 100, 6), ([1, 2] * 30, 200)],
    ids=["nobody", "one", "many ties", "lists that never fill"],
)
def test_top_k_matches_brute_force_search(spark, settings, lengths, columns):
    settings({TILE_ROWS: 1})
    candidates = generate_profiles(lengths, columns)
    assert search(spark, candidates, 4) == brute_force_search(candidates, 4)


def test_prunes_most_blocks_for_long_tail_distribution(
    spark, split_everything, monkeypatch
):
    request_counts, unpruned_counts = [], []

    def spy_promising_blocks(queries, kth_matches, candidates):
        requests = promising_blocks(queries, kth_matches, candidates)
        request_counts.append(requests.count())
        unpruned_counts.append(
            queries.count() * candidates.select("block").distinct().count()
        )
        return requests

    monkeypatch.setattr(profile_search, "promising_blocks", spy_promising_blocks)
    candidates = generate_profiles(
        [min(36, 1 + 1500 // rank) for rank in range(1, 1000)], 40
    )
    assert search(spark, candidates, 3) == brute_force_search(candidates, 3)
    assert len(request_counts) > 1 and sum(request_counts) < sum(unpruned_counts) / 2


def test_block_with_tied_upper_bound_is_searched_only_if_it_can_win_tie_break(spark):
    records = [([1, 2, 3], "m", 2)]
    kth_matches = spark.createDataFrame(
        records, f"{CANDIDATES_SCHEMA}, similarity bigint"
    )
    blocks = [([7, 8, 9], "z", 1), ([7, 8], "a", 2), ([7, 8], "n", 3), ([7], "b", 4)]
    candidates = spark.createDataFrame(blocks, f"{CANDIDATES_SCHEMA}, block bigint")
    requests = promising_blocks(kth_matches.select("profile"), kth_matches, candidates)
    assert rows(requests.select("block")) == [(1,), (2,)]
