"""Title ratings adjusted for user bias.

The model is ``rating = mean + user bias + title bias``, fitted by ridge regression. Given the title
biases, the optimal user biases have a closed form. Substituting it leaves a symmetric, diagonally
dominant system in the title biases alone, which preconditioned conjugate gradient solves in about
ten passes over the ratings. All vectors are DataFrames; only a few aggregates per pass are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import ConvergenceError
from keyloom.operators.skew import SaltedJoin
from keyloom.sources.scratch import ScratchDirectory, materialize


def bias_adjusted_ratings(
    ratings: DataFrame,
    shrinkage: float = 10.0,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Compute ``(title, ratings, adjusted_rating)`` from a materialized table of current ratings.

    Every adjusted rating is within ``tolerance`` of the exact optimum.
    """
    if shrinkage <= 0:
        raise ValueError("the shrinkage must be positive")
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    title_user_pairs = ratings.select("title", "user_id")
    with (
        SaltedJoin.fit(title_user_pairs, ["title"]).repeatedly(
            title_user_pairs
        ) as join_titles,
        SaltedJoin.fit(title_user_pairs, ["user_id"]).repeatedly(
            title_user_pairs
        ) as join_users,
    ):

        def add_user_bias_sums(titles: DataFrame, amounts: DataFrame) -> DataFrame:
            """Add the sum of optimal user biases to each title, given an ``amount`` per rating."""
            bias = F.sum("amount") / (F.count("*") + shrinkage)
            user_biases = join_users(amounts.groupBy("user_id").agg(bias.alias("bias")))
            bias_sums = user_biases.groupBy("title").agg(
                F.sum("bias").alias("absorbed")
            )
            return titles.join(bias_sums, "title")

        def matvec(state: DataFrame) -> DataFrame:
            amounts = join_titles(
                state.select("title", F.col("direction").alias("amount"))
            )
            product = F.col("diagonal") * F.col("direction") - F.col("absorbed")
            return (
                add_user_bias_sums(state, amounts)
                .withColumn("product", product)
                .drop("absorbed")
            )

        centred_ratings = ratings.withColumn("amount", F.col("rating") - global_mean)
        title_totals = centred_ratings.groupBy("title").agg(
            F.count("*").alias("ratings"), F.sum("amount").alias("sum")
        )
        linear_system = add_user_bias_sums(title_totals, centred_ratings).select(
            "title",
            "ratings",
            (F.col("ratings") + shrinkage).alias("diagonal"),
            (F.col("sum") - F.col("absorbed")).alias("residual"),
        )
        # The matrix is diagonally dominant by a margin of the shrinkage, which bounds the error.
        solution_df = _solve_conjugate_gradient(
            linear_system, matvec, tolerance * shrinkage, max_passes
        )
    return solution_df.select(
        "title", "ratings", (F.col("solution") + global_mean).alias("adjusted_rating")
    )


def _solve_conjugate_gradient(
    linear_system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    max_residual: float,
    max_passes: int,
) -> DataFrame:
    """Solve the system whose right-hand side is in ``residual``, adding a ``solution`` column.

    ``matvec`` sets ``product`` to the matrix times ``direction``, and ``diagonal`` is the
    preconditioner.
    """
    diagonal, residual, direction, product = map(
        F.col, ("diagonal", "residual", "direction", "product")
    )
    with ScratchDirectory(linear_system.sparkSession, "gradients") as scratch:
        initial_columns = {"solution": F.lit(0.0), "direction": residual / diagonal}
        state = scratch.store(linear_system).withColumns(initial_columns)
        for _ in range(max_passes):
            state = scratch.store(matvec(state))
            stats = state.agg(
                F.max(F.abs(residual)).alias("worst"),
                F.sum(residual * residual / diagonal).alias("norm"),
                F.sum(direction * product).alias("curvature"),
                F.sum(residual * product / diagonal).alias("cross"),
                F.sum(product * product / diagonal).alias("square"),
            ).first()
            if (stats.worst or 0.0) <= max_residual:
                return materialize(state, "solution")
            step_size = stats.norm / stats.curvature
            next_norm = max(
                stats.norm - 2 * step_size * stats.cross + step_size**2 * stats.square,
                0.0,
            )
            state = (
                state.withColumn("solution", F.col("solution") + step_size * direction)
                .withColumn("residual", residual - step_size * product)
                .withColumn(
                    "direction",
                    residual / diagonal + next_norm / stats.norm * direction,
                )
            )
    raise ConvergenceError(f"the biases have not settled after {max_passes} passes")
