"""Item similarity for sparse data, measured as the number of shared features.

``item_features`` has one distinct row per ``item`` and feature, where all other columns form the
feature key. For titles, a feature is ``(user_id, rating)``. The input is read several times and
should be materialized. Items with no shared features are never paired.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.chunk_graphs import local_weights
from keyloom.functions.integers import ceil_div
from keyloom.functions.tiles import best_in_lists
from keyloom.operators.profile_search import top_matches_per_profile
from keyloom.operators.skew import SaltedJoin, lookup_join, tiled_join
from keyloom.operators.windows import SlicedWindow, top_n_per_group, row_count
from keyloom.settings import CHUNK_ROWS, TILE_ROWS, setting, task_count_for_rows
from keyloom.sources.scratch import materialize

# Matrix multiplication is cheaper than a join for features in at least this fraction of items.
_COMMON_SHARE = 1 / 64
_MAX_COMMON_FEATURES = 1024
# Approximate number of posting list entries that take the same space as one ordinary row.
_ENTRIES_PER_ROW = 32


def feature_columns(item_features: DataFrame) -> list[str]:
    return [name for name in item_features.columns if name != "item"]


def count_shared_features(item_features: DataFrame) -> DataFrame:
    """Return ``(item, other, similarity)`` for all pairs sharing a feature (``item < other``)."""
    other_features = item_features.withColumnRenamed("item", "other")
    return (
        tiled_join(item_features, other_features, feature_columns(item_features))
        .filter(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("similarity"))
    )


def similarity_changes(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deltas to add to ``count_shared_features(previous)`` after inserts and deletes.

    ``changes`` has the columns of ``previous`` plus a ``sign`` of +1 or -1. ``previous`` only needs
    to cover the changed features. If D is the change matrix and S is the sum of the old and new
    item-feature matrices, the delta is (D S^T + S D^T) / 2, so unchanged rows are never paired
    with each other.
    """
    feature_cols = feature_columns(previous)
    old_and_new = (
        previous.withColumn("sign", F.lit(2))
        .unionByName(changes)
        .select(
            *feature_cols, F.col("item").alias("other"), F.col("sign").alias("weight")
        )
    )
    num_changes = F.count_if(F.col("weight") != 2)
    num_previous = F.count_if(F.col("weight") == 2)
    pair_counts = old_and_new.groupBy(*feature_cols).agg(
        (num_changes * (num_previous + num_changes / 2)).alias("pairs")
    )
    estimated_pairs = int(pair_counts.agg(F.sum("pairs")).first()[0] or 0)
    pairs = (
        tiled_join(changes, old_and_new, feature_cols)
        .filter(F.col("item") != F.col("other"))
        .select(
            F.least("item", "other").alias("item"),
            F.greatest("item", "other").alias("other"),
            (F.col("sign") * F.col("weight")).cast("bigint").alias("weight"),
        )
    )
    combiner = functools.partial(
        local_weights, chunk_rows=setting(previous.sparkSession, CHUNK_ROWS)
    )
    return (
        SaltedJoin.fit(old_and_new.withColumnRenamed("other", "item"), ["item"])
        .grouped(
            pairs.mapInArrow(combiner, pairs.schema.toNullable()),
            ["other"],
            estimated_pairs,
        )
        .agg(F.shiftright(F.sum("weight"), 1).alias("similarity"))
        .filter(F.col("similarity") != 0)
        .select("item", "other", "similarity")
    )


def nearest_items(item_features: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's ``k`` nearest neighbors as ``(item, place, other, similarity)``.

    Ties are broken by ``other``. The result is exact, but only top candidate pairs are emitted as
    rows. Common features form a ``profile`` per item, and ``profile_search`` finds the top matches
    for each distinct profile. Rare features are scored by joining each feature's posting list to
    its items and counting co-occurrences.
    """
    feature_cols = feature_columns(item_features)
    common = _common_features(item_features)
    if common is None:
        return top_k_per_item(
            _score_by_posting_lists(item_features, feature_cols, k), k
        )
    profile = F.array_sort(F.collect_list("column")).alias("profile")
    profiles = (
        item_features.join(F.broadcast(common), feature_cols)
        .groupBy("item")
        .agg(profile)
    )
    profiles = materialize(profiles, "profiles")
    rare = item_features.join(F.broadcast(common), feature_cols, "left_anti")
    rare = materialize(
        lookup_join(rare, profiles, ["item"], "left", like=item_features), "rare"
    )
    candidates = (
        _score_by_posting_lists(rare, feature_cols, k)
        .unionByName(_top_matches_by_profile(profiles, k))
        .groupBy("item", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_per_item(candidates, k)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair twice: unchanged, and with ``item`` and ``other`` swapped."""
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    extra_cols = [name for name in pairs.columns if name not in ("item", "other")]
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), swapped)), *extra_cols
    )


def top_k_per_item(scores: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` scores, ranked in ``place`` with ties broken by ``other``."""
    ranked = top_n_per_group(scores, ["item"], [F.desc("similarity"), "other"], k)
    return ranked.select("item", "place", "other", "similarity")


def _common_features(item_features: DataFrame) -> DataFrame | None:
    """Return a bounded set of features too frequent to join on, each with a ``column`` index."""
    spark = item_features.sparkSession
    frequent = (
        item_features.groupBy(*feature_columns(item_features))
        .count()
        .filter(F.col("count") > setting(spark, TILE_ROWS))
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_FEATURES)
        .toArrow()
    )
    if frequent.num_rows:
        num_items = item_features.agg(F.approx_count_distinct("item")).first()[0]
        frequent = frequent.filter(
            frequent["count"].to_numpy() >= num_items * _COMMON_SHARE
        )
    if not frequent.num_rows:
        return None
    indices = pa.array(range(frequent.num_rows), pa.int32())
    return spark.createDataFrame(
        frequent.drop_columns("count").append_column("column", indices)
    )


def _score_by_posting_lists(
    item_features: DataFrame, feature_cols: list[str], k: int
) -> DataFrame:
    """Score items that share features, returning a superset of each item's top ``k`` matches.

    If there is a ``profile`` column, the profile overlap is added to the score. An item with too
    many posting list entries for one task is sharded by candidate, with a top ``k`` per shard.
    """
    spark = item_features.sparkSession
    chunk_rows = setting(item_features.sparkSession, CHUNK_ROWS)
    item_features = item_features.filter(F.col("item").isNotNull())
    extra_cols = [
        name for name in item_features.columns if name not in ("item", *feature_cols)
    ]
    list_sizes = (
        item_features.groupBy(*feature_cols)
        .agg(F.count("*").alias("_size"))
        .filter("_size > 1")
    )
    postings = materialize(
        lookup_join(item_features, list_sizes, feature_cols), "sized"
    )
    entry_counts = materialize(
        postings.groupBy("item").agg(F.sum("_size").alias("load")), "loads"
    )
    num_items, num_entries = (
        entry_counts.agg(F.count("*"), F.sum("load")).fillna(0).first()
    )
    item_ids = SlicedWindow.fit(entry_counts, [], ["item"]).scan(
        entry_counts, {"number": row_count()}
    )
    item_id = F.col("number").cast("int" if num_items < 2**31 else "bigint")
    item_ids = item_ids.select(
        "item", item_id, ceil_div(F.col("load"), chunk_rows).alias("shards")
    )
    item_ids = materialize(item_ids, "numbers")
    indexed = materialize(lookup_join(postings, item_ids, ["item"]), "numbered")

    page = F.pmod(
        F.xxhash64("number"), ceil_div(F.col("_size"), setting(spark, TILE_ROWS))
    )
    posting_list = F.collect_list(F.struct("number", *extra_cols)).alias("listed")
    pages = materialize(
        indexed.groupBy(*feature_cols, page.alias("page")).agg(posting_list), "pages"
    )
    array_cols = {"others": F.col("listed.number")}
    if extra_cols:
        array_cols["in_common"] = F.transform(
            "listed.profile",
            lambda other: F.coalesce(
                F.array_size(F.array_intersect("profile", other)), F.lit(0)
            ),
        )
    sharded = _shard_lists(
        tiled_join(indexed, pages, feature_cols).withColumns(array_cols),
        list(array_cols),
    )

    num_partitions = task_count_for_rows(spark, num_entries // _ENTRIES_PER_ROW)
    block = F.pmod(
        F.xxhash64("number", "shard"), num_entries // chunk_rows + 4 * num_partitions
    ).alias("block")
    item_type = item_features.schema["item"].dataType.simpleString()
    top_matches = (
        sharded.select(block, "item", "number", *array_cols)
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: best_in_lists(table, k),
            f"item {item_type}, other bigint, similarity bigint",
        )
    )
    item_lookup = item_ids.select(F.col("number").cast("bigint"), "item").toDF(
        "other", "name"
    )
    decoded = lookup_join(
        materialize(top_matches, "best"), item_lookup, ["other"], "left"
    )
    return decoded.select("item", F.col("name").alias("other"), "similarity")


def _shard_lists(df: DataFrame, array_cols: list[str]) -> DataFrame:
    """Split equal-length ``array_cols`` into a row per non-empty ``shard``, hashing ``others``."""
    num_shards = F.col("shards")
    is_single_shard = F.col("shards") == 1
    hash_buckets = F.transform(
        "others", lambda other: F.pmod(F.xxhash64(other), num_shards)
    )
    shard_ids = F.when(is_single_shard, F.array(F.lit(0))).otherwise(hash_buckets)
    sharded_arrays = {
        name: F.when(is_single_shard, F.col(name)).otherwise(
            F.filter(name, lambda _, index: F.get("places", index) == F.col("shard"))
        )
        for name in array_cols
    }
    with_shard_ids = df.withColumn("places", shard_ids)
    return with_shard_ids.withColumn(
        "shard", F.explode(F.array_distinct("places"))
    ).withColumns(sharded_arrays)


def _top_matches_by_profile(profiles: DataFrame, k: int) -> DataFrame:
    """Return each item's top matches based on common features only.

    Items with identical profiles tie, so only the first ``k + 1`` per profile can be top matches,
    and all items with a profile share one result list. A candidate that is not on that list and
    shares no rare feature also falls outside the overall top ``k``.
    """
    representatives = materialize(
        top_n_per_group(profiles, ["profile"], ["item"], k + 1), "leading"
    )
    queries = representatives.filter(F.col("place") == 1).select("profile")
    candidates = representatives.select("profile", F.col("item").alias("other"))
    return (
        lookup_join(
            profiles, top_matches_per_profile(queries, candidates, k + 1), ["profile"]
        )
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", "similarity")
    )
