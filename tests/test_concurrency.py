"""Tests that concurrent actions behave as if they ran on the calling thread."""

from __future__ import annotations

import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from keyloom.concurrency import run_concurrently
from keyloom.sources.scratch import materialize, temporary_tables


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_exception_propagates_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_action_inherits_callers_temporary_table_scope(spark):
    with temporary_tables():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "numbers")
        )
        data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert data_file.exists()
    assert not data_file.exists()
