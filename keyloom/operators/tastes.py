"""Rating prediction by biased matrix factorization, fitted with alternating least squares (ALS).

The normal equations are plain sums, so they are partially aggregated before the shuffle and a
title with a third of all ratings causes no skew. Titles and 64-bit user ids are used directly,
without mapping them to integer indices.
"""

from __future__ import annotations

import functools
import itertools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import SaltedJoin, lookup_join
from keyloom.sources.scratch import ScratchDirectory, materialize

# Bounds of the rating scale.
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """The global mean rating and a ``profile`` (bias, then latent factors) per user and title."""

    mean: float
    users: DataFrame
    titles: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``(title, user_id)`` rows. Unseen users and titles contribute 0."""
        joined = lookup_join(
            pairs, self.users.toDF("user_id", "taste"), ["user_id"], "left"
        )
        joined = lookup_join(
            joined, self.titles.toDF("title", "traits"), ["title"], "left", like=pairs
        )
        user_profile = F.col("taste")
        title_profile = F.col("traits")
        products = F.slice(
            F.zip_with(user_profile, title_profile, lambda a, b: a * b),
            2,
            F.size(user_profile),
        )
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        prediction = sum(
            (
                F.coalesce(term, F.lit(0.0))
                for term in (user_profile[0], title_profile[0], dot_product)
            ),
            start=F.lit(self.mean),
        )
        clipped = F.least(
            F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return joined.select(*pairs.columns, clipped.alias("predicted"))


def fit_matrix_factorization(
    ratings: DataFrame, rank: int = 4, iterations: int = 4, shrinkage: float = 3.0
) -> MatrixFactorizationModel:
    """Fit an ALS model to a materialized table of ``(title, user_id, rating)``."""
    if iterations < 1 or shrinkage <= 0:
        raise ValueError("the sweeps and the shrinkage must be positive")
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    mean = ratings.agg(F.coalesce(F.avg("rating"), F.lit(midpoint))).first()[0]
    centered = ratings.select(
        "title", "user_id", (F.col("rating") - mean).alias("amount")
    )
    initial_profile = F.array(
        F.lit(0.0), *(_uniform("title", seed) for seed in range(rank))
    )
    fit_profiles = functools.partial(_fit_profiles, rank=rank, shrinkage=shrinkage)
    with (
        SaltedJoin.fit(ratings, ["title"]).repeatedly(centered) as join_titles,
        SaltedJoin.fit(ratings, ["user_id"]).repeatedly(centered) as join_users,
        ScratchDirectory(ratings.sparkSession, "tastes") as scratch,
    ):
        users = fit_profiles(centered.withColumn("profile", initial_profile), "user_id")
        for _ in range(iterations):
            titles = scratch.store(fit_profiles(join_users(users), "title"))
            users = fit_profiles(join_titles(titles), "user_id")
        return MatrixFactorizationModel(
            mean, materialize(users, "users"), materialize(titles, "titles")
        )


def _fit_profiles(
    ratings: DataFrame, key: str, rank: int, shrinkage: float
) -> DataFrame:
    """Fit a ridge regression of ``amount`` on the fixed side's ``profile`` for each ``key``."""
    fixed_profile = F.col("profile")
    features = [F.lit(1.0), *(fixed_profile[i + 1] for i in range(rank))]
    gram = [
        F.sum(features[min(row, col)] * features[max(row, col)])
        + shrinkage * (row == col)
        for row, col in itertools.product(range(rank + 1), repeat=2)
    ]
    moments = [
        F.sum(feature * (F.col("amount") - fixed_profile[0])) for feature in features
    ]
    solve_udf = F.arrow_udf(_solve_linear_systems, "array<double>")
    return ratings.groupBy(key).agg(
        solve_udf(F.array(gram), F.array(moments)).alias("profile")
    )


def _uniform(key: str, seed: int) -> Column:
    """Return a deterministic pseudorandom number between -1 and 1 for each key."""
    return F.xxhash64(key, F.lit(seed)) / float(2**63)


def _solve_linear_systems(grams: pa.Array, moments: pa.Array) -> pa.Array:
    """Solve one small linear system per row."""
    rhs = moments.flatten().to_numpy().reshape(len(moments), -1, 1)
    size = rhs.shape[1]
    solutions = np.linalg.solve(grams.flatten().to_numpy().reshape(-1, size, size), rhs)
    return pa.FixedSizeListArray.from_arrays(solutions.ravel(), size).cast(
        pa.list_(pa.float64())
    )
