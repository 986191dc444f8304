"""Spelling variant tests. All words and misspellings are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.spelling import group_spellings, extract_letter_runs
from keyloom.llm.variable_grams import (
    GramDictionary,
    max_affected_grams,
    find_single_edit_pairs,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_records,
    with_conflicting_columns,
)
from tests.support import frame, rows

_LETTERS = "ab é😀"


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text(_LETTERS, min_size=1, max_size=3), st.integers(1, 3), max_size=60
    ),
    st.text(_LETTERS, max_size=6),
    st.sampled_from(_LETTERS),
    st.sampled_from(["", *_LETTERS]),
    st.text(_LETTERS, max_size=6),
)
def test_single_edit_respects_gram_bound_and_shares_join_key(
    frequent_grams, prefix, old_char, new_char, suffix
):
    dictionary = GramDictionary(frequent_grams, shortest=1, longest=4)
    word = prefix + old_char + suffix
    edited_word = prefix + new_char + suffix
    for source, target in itertools.permutations([word, edited_word]):
        source_grams, target_grams = list(
            dictionary.decompose(source)
        ), dictionary.decompose(target)
        assert len(
            {g.text for g in source_grams} - {g.text for g in target_grams}
        ) <= max_affected_grams(source_grams)
    *_, letter_keys, gap_keys = dictionary.entry(edited_word)
    assert set(dictionary.entry(word)[2]) & set(letter_keys if new_char else gap_keys)


def test_only_frequent_grams_are_extended(spark):
    words_df = frame(spark, [(f"the{letter}xq",) for letter in "abcdef"], "word string")
    dictionary = GramDictionary.build(words_df, longest=4, rare_count=5)
    inner_grams = [
        gram.text for gram in dictionary.decompose("theaxq") if gram.start >= 0
    ]
    assert inner_grams == ["thea", "hea", "ea", "ax", "xq  ", "q   "]


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize(
    ("longest", "rare_count"), [(1, 0), (3, 20), (6, 2), (6, 10_000)]
)
def test_single_edit_pairs_match_brute_force_for_any_dictionary(
    spark, longest, rare_count
):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("aé😀", k=rng.randint(0, 9))) for _ in range(300)}
    )
    words_df = frame(spark, [(word,) for word in words], "word string")
    pairs_df = find_single_edit_pairs(
        words_df, GramDictionary.build(words_df, 1, longest, rare_count)
    )
    assert sorted(
        tuple(sorted(pair)) for pair in rows(pairs_df.select("one.word", "other.word"))
    ) == [
        pair
        for pair in itertools.combinations(words, 2)
        if brute_force.edit_distance(*pair) == 1
    ]


def test_variants_link_to_parent_twice_as_frequent_and_resolve_to_root(spark):
    counts = {
        "house": 24,
        "mouse": 24,
        "Douse": 12,
        "dousé": 6,
        "douséd": 3,
        "louse": 13,
    }
    counts |= {"hous": 9, "horse": 2}
    text = " ".join(f"{word}," * count for word, count in counts.items())
    assert rows(
        group_spellings(extract_letter_runs(documents(spark, [(1, text)])))
    ) == [
        ("douse", "house", "house", 12, 4, 24),
        ("dousé", "douse", "house", 6, 2, 12),
        ("douséd", "dousé", "house", 3, 1, 6),
        ("house", None, "house", 24, 3, None),
        ("louse", None, "louse", 13, 3, None),
        ("mouse", None, "mouse", 24, 3, None),
    ]


def test_long_variant_chain_resolves_to_root(spark):
    chain = [("a" * (5 + step),) for step in range(11) for _ in range(3 * 2**step)]
    groups_df = group_spellings(frame(spark, [*chain, *[(None,)] * 3], "word string"))
    assert rows(groups_df.groupBy("root").count()) == [("a" * 15, 11)]


@pytest.mark.parametrize("is_empty", [False, True])
def test_spelling_groups_match_brute_force(spark, small_dir, is_empty):
    long_word_rows = [(20, f"ÉCOLE École école {'xy' * 5_000} {'xy' * 5_000}z " * 3)]
    records = (
        read_records(small_dir, "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
        + long_word_rows
    )
    records = [] if is_empty else records
    groups_df = group_spellings(
        extract_letter_runs(with_conflicting_columns(documents(spark, records)))
    )
    runs = [run for _, text in records for run in brute_force.letter_runs(text)]
    assert rows(groups_df) == brute_force.spelling_groups(runs)
