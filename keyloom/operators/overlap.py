"""Set similarity joins: find item pairs whose feature sets meet a Jaccard similarity threshold.

``approx_overlaps`` finds nearly all such pairs from bottom-k sketches, in little more than one
pass. ``exact_overlaps`` finds all of them. Neither scores every pair sharing a very common feature.

``members`` is a materialized table as described in ``sparse_similarity``.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import ceil_div, truncating_div
from keyloom.operators.components import connected_components
from keyloom.operators.skew import SaltedJoin, lookup_join, tiled_join
from keyloom.operators.sparse_similarity import feature_columns
from keyloom.operators.windows import Frame, SlicedWindow, lowest, row_count
from keyloom.settings import TILE_ROWS, setting
from keyloom.sources.scratch import materialize

HALF = Fraction(1, 2)

# Features are sparse if the average self-join fan-out is at most this fraction of a tile's rows.
_SPARSE_SHARE_OF_TILE = 1 / 8
# Extend the prefix by a few features so that one or two chance matches do not produce a candidate.
_EXTRA_FEATURES = 2
# Maximum set size, in tiles, for comparing sets as arrays. Larger sets are compared with a join.
_HELD_TILES = 8
_FINGERPRINT_COLUMNS = ["size", "high", "low"]


def approx_overlaps(
    members: DataFrame, threshold: Fraction = HALF, miss_rate: float = 0.015
) -> DataFrame:
    """Return similar pairs as ``(item, other, jaccard)``, with ``item < other``.

    Each member is hashed once. Two sets are candidates if they share two of their k smallest
    hashes, or one if a single shared feature can meet the threshold. ``jaccard`` is then computed
    from the full sets.

    The false negative rate is at most ``miss_rate`` for pairs exactly at the threshold, much lower
    for more similar pairs, and zero for pairs of small sets.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must be between 0 and 1")
    num_hashes = next(
        k
        for k in itertools.count(2)
        if (1 - threshold) ** (k - 1) * (1 + (k - 1) * threshold) <= miss_rate
    )
    sketch_size = max(
        num_hashes, _HELD_TILES * setting(members.sparkSession, TILE_ROWS)
    )
    sketches = materialize(_build_sketches(members, sketch_size), "sketches")
    buckets = _assign_buckets(sketches, threshold, num_hashes)
    pairs = _join_candidates(buckets, buckets, ["bucket"], threshold)
    candidates = materialize(
        pairs.select("item", "other", "size", "sizes").distinct(), "candidates"
    )

    small_pairs = candidates.filter(F.col("size") <= sketch_size)
    for side in ("item", "other"):
        hash_sets = sketches.select(
            F.col("item").alias(side), F.col("hashes").alias(f"of_{side}")
        )
        small_pairs = lookup_join(small_pairs, hash_sets, [side], like=candidates)
    intersection_size = F.size(F.array_intersect("of_item", "of_other"))
    matches = _filter_by_jaccard(
        small_pairs.withColumn("shared", intersection_size), threshold
    )
    large_pairs = candidates.filter(F.col("size") > sketch_size).drop("size")
    if large_pairs.isEmpty():
        return matches
    return matches.union(
        _verify_candidates(large_pairs, members, feature_columns(members), threshold)
    )


def exact_overlaps(members: DataFrame, threshold: Fraction = HALF) -> DataFrame:
    """Return similar pairs like ``approx_overlaps``, but with no false negatives.

    ``members`` must also include each item's set ``size``.

    If features have few items each, all co-occurrences are counted. Otherwise prefix filtering is
    used (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007): with each set
    sorted by ascending feature frequency, two sufficiently similar sets must share a feature in
    their prefixes, so the frequent features in the suffixes are never used as join keys.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    features = feature_columns(members.drop("size"))
    frequency = F.col("frequency")
    frequencies = members.groupBy(*features).agg(F.count("*").alias("frequency"))
    avg_fanout = frequencies.agg(F.sum(frequency**2) / F.sum(frequency)).first()[0] or 0
    if avg_fanout <= setting(members.sparkSession, TILE_ROWS) * _SPARSE_SHARE_OF_TILE:
        pairs = _join_candidates(members, members, features, threshold).groupBy(
            "item", "other", "sizes"
        )
        return _filter_by_jaccard(pairs.agg(F.count("*").alias("shared")), threshold)

    with_frequency = materialize(
        lookup_join(members, frequencies, features), "frequencies"
    )
    window = SlicedWindow.fit(with_frequency, ["item"], ["frequency", *features])
    ranked = materialize(window.scan(with_frequency, {"place": row_count()}), "ranked")

    def get_prefix(min_overlap_ratio: Fraction) -> DataFrame:
        max_suffix = _ceil(F.col("size"), min_overlap_ratio) - 1
        suffix_length = max_suffix - F.least(
            truncating_div(max_suffix, 3), F.lit(_EXTRA_FEATURES)
        )
        return ranked.filter(F.col("place") <= F.col("size") - suffix_length).select(
            *features, "item", "size", suffix_length.alias("skipped")
        )

    upper_bound = F.count("*") + F.max(F.greatest("skipped", "other_skipped"))
    candidates = (
        _join_candidates(
            get_prefix(threshold),
            get_prefix(2 * threshold / (1 + threshold)),
            features,
            threshold,
        )
        .groupBy("item", "other", "sizes")
        .agg(upper_bound.alias("at_most"))
        .filter(F.col("at_most") >= _min_intersection_size(threshold))
    )
    return _verify_candidates(candidates.drop("at_most"), members, features, threshold)


def overlap_clusters(members: DataFrame, threshold: Fraction = HALF) -> DataFrame:
    """Return the connected components of similar items as ``(item, cluster, cluster_size)``.

    Each cluster is labelled with its first item in sort order. Items with identical sets are
    deduplicated into one vertex by a 128-bit fingerprint before pairs are generated.
    """
    features = feature_columns(members)
    high, low = (F.bit_xor(F.xxhash64(F.lit(seed), *features)) for seed in (1, 2))
    fingerprints = (
        members.groupBy("item")
        .agg(F.count("*"), high, low)
        .toDF("item", *_FINGERPRINT_COLUMNS)
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sets = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(F.min("item").alias("item"))
    # Materialize immediately: the generated IDs are nondeterministic and may change on recompute.
    sets = materialize(
        sets.withColumn("vertex", F.monotonically_increasing_id()), "sets"
    )
    set_members = lookup_join(members, sets, ["item"]).select(
        F.col("vertex").alias("item"), "size", *features
    )
    edges = exact_overlaps(materialize(set_members, "members"), threshold).toDF(
        "src", "dst", "jaccard"
    )
    components = sets.join(connected_components(edges), "vertex", "left").select(
        *_FINGERPRINT_COLUMNS, F.coalesce("component", "vertex").alias("component")
    )
    items = lookup_join(fingerprints, components, _FINGERPRINT_COLUMNS).select(
        "item", "component"
    )
    items = materialize(items, "items")
    aggs = {
        "cluster": lowest("item", Frame.WHOLE),
        "cluster_size": row_count(Frame.WHOLE),
    }
    return (
        SlicedWindow.fit(items, ["component"], ["item"])
        .scan(items, aggs)
        .drop("component")
    )


def _build_sketches(members: DataFrame, sketch_size: int) -> DataFrame:
    """Return each item's ``size`` and its ``sketch_size`` smallest ``hashes``.

    Hot items are salted and aggregated in two stages.
    """
    hashed = members.select("item", F.xxhash64(*feature_columns(members)).alias("hash"))
    salted = SaltedJoin.fit(members, ["item"]).clustered(hashed)

    def take_bottom_k(hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, sketch_size).alias("hashes")

    return (
        salted.groupBy(*salted.drop("hash").columns)
        .agg(F.count("*").alias("size"), take_bottom_k(F.collect_list("hash")))
        .groupBy("item")
        .agg(
            F.sum("size").alias("size"),
            take_bottom_k(F.flatten(F.collect_list("hashes"))),
        )
    )


def _assign_buckets(
    sketches: DataFrame, threshold: Fraction, num_hashes: int
) -> DataFrame:
    """Emit a ``bucket`` for each pair of hashes in an item's sketch prefix.

    The prefix holds the smallest hashes that could be the first two shared with a similar item.
    """
    min_overlap = _ceil(F.col("size"), threshold)
    prefix_length = F.least(F.col("size") - min_overlap + 2, F.lit(num_hashes)).cast(
        "int"
    )
    prefixes = sketches.select(
        "item", "size", F.slice("hashes", 1, prefix_length).alias("front")
    )
    # A hash paired with itself represents a single shared feature.
    paired_hashes = F.slice(
        "front", F.col("pos") + F.when(min_overlap > 1, 2).otherwise(1), num_hashes
    )
    return (
        prefixes.select("*", F.posexplode("front"))
        .withColumn("second", F.explode(paired_hashes))
        .select("item", "size", F.xxhash64("col", "second").alias("bucket"))
    )


def _join_candidates(
    larger_sets: DataFrame,
    smaller_sets: DataFrame,
    join_keys: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Join each ``item`` to every smaller ``other`` that passes the Jaccard size filter."""
    renames = {"item": "other", "size": "other_size", "skipped": "other_skipped"}
    size = F.col("size")
    other_size = F.col("other_size")
    is_smaller = (other_size < size) | (
        (other_size == size) & (F.col("other") < F.col("item"))
    )
    return (
        tiled_join(larger_sets, smaller_sets.withColumnsRenamed(renames), join_keys)
        .filter(is_smaller & (other_size >= _ceil(size, threshold)))
        .withColumn("sizes", size + other_size)
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, features: list[str], threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs by looking up each feature of the smaller set in the larger set."""
    candidates = materialize(candidates, "candidates")
    items = candidates.select(
        F.explode(F.array("item", "other")).alias("item")
    ).distinct()
    members = materialize(lookup_join(members, items, ["item"], "left_semi"), "members")
    smaller_sets = members.select(F.col("item").alias("other"), *features)
    pair_counts = (
        tiled_join(candidates, smaller_sets, ["other"])
        .join(members, ["item", *features], "left_semi")
        .groupBy("item", "other", "sizes")
        .agg(F.count("*").alias("shared"))
    )
    return _filter_by_jaccard(pair_counts, threshold)


def _filter_by_jaccard(pair_counts: DataFrame, threshold: Fraction) -> DataFrame:
    intersection_size = F.col("shared")
    return pair_counts.filter(
        intersection_size >= _min_intersection_size(threshold)
    ).select(
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
        (intersection_size / (F.col("sizes") - intersection_size)).alias("jaccard"),
    )


def _min_intersection_size(threshold: Fraction) -> Column:
    """Return the minimum intersection size that meets the threshold, given the summed ``sizes``."""
    return _ceil(F.col("sizes"), threshold / (1 + threshold))


def _ceil(count: Column, factor: Fraction) -> Column:
    return ceil_div(count * factor.numerator, factor.denominator)
