"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from keyloom.session import build_session
from keyloom.settings import CHUNK_ROWS, MIN_HOT_ROWS, TILE_ROWS
from tests import awkward_tables
from tests.stream_support import RoomStreamFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "keyloom tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Thousands of small plans would fill the default heap and code cache, slowing tests.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use UTC+05:30 to expose accidental dependencies on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark configuration for the duration of a test."""
    overridden_keys = []

    def set_conf(overrides):
        overridden_keys.extend(overrides)
        for name, value in overrides.items():
            spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def split_everything(settings):
    """Lower the hot key and split thresholds so small inputs exercise large-input code paths."""
    settings({MIN_HOT_ROWS: 4, TILE_ROWS: 4, CHUNK_ROWS: 40})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write during the test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def campus(spark, tmp_path):
    return RoomStreamFixture(spark, tmp_path)


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def all_cases_at_once(request, outcomes):
    """Run all selected cases of a parametrized test concurrently and report this case's result.

    Small Spark jobs spend most of their time waiting, so running several at once is much faster.
    """

    def run(check):
        if request.node not in outcomes:
            with ThreadPoolExecutor(4) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        outcomes[case] = pool.submit(check, **case.callspec.params)
        outcomes[request.node].result()

    return run


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), seed=1
    )
