"""Tests that every query handles empty tables without failing or returning spurious rows."""

from __future__ import annotations

import pytest

from keyloom import plans
from keyloom.cli import discover_public_functions
from tests.support import rows, write_data_dir

QUERIES = discover_public_functions(plans)
EXPECTED_TOTALS = {
    "total_ratings": [(0,)],
    "operation_stats": [(0, 0, None, None)],
    "history_audit": [(0, 0, 0, True)],
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, all_cases_at_once, name):
    def check_query(name):
        assert rows(QUERIES[name](spark, empty_dir)) == EXPECTED_TOTALS.get(name, [])

    all_cases_at_once(check_query)
