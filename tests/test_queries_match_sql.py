"""Tests that each query with reference SQL returns exactly the same rows, columns and types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tidyforce.queries import all_queries
from tidyforce.session import using

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
INPUT_SCENARIOS = {
    "sample": ("small_folder", {}),
    "awkward_with_hot_keys": ("awkward_folder", LARGE_DATA_CONF),
    "empty": ("empty_folder", {}),
}


@pytest.fixture(scope="module", params=INPUT_SCENARIOS)
def comparisons(spark, request):
    """Run a scenario's selected comparisons concurrently, since one query leaves cores idle."""
    fixture_name, conf = INPUT_SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), folder, REFERENCE_SQL[name])

    with using(spark, conf), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_folder, name
):
    assert QUERIES[name](spark, empty_folder).isEmpty()
