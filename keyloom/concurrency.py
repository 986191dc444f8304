"""Run independent Spark actions concurrently to make use of idle executor cores."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order.

    Failures are raised only after all actions finish, so none is still writing during a retry. Each
    action inherits the caller's job group (for cancellation) and ``temporary_tables`` context.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]
