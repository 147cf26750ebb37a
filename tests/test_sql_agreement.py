"""Test that each query matches its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from playledger.cli import public_functions
from playledger.operators.skew import MIN_SPLIT_ROWS_SETTING
from tests.support import assert_results_equal, run_duckdb_query, get_physical_plan

PACKAGES = (
    "quality",
    "sampling",
    "subscriptions",
    "engagement",
    "journeys",
    "plans",
    "streaming",
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for package in PACKAGES
    for name, query in public_functions(f"{package}.queries").items()
    if (
        sql := getattr(
            import_module(f"playledger.{package}.duckdb_sql"), name.upper(), None
        )
    )
}


def compare(name, session, data_dir):
    query, sql = QUERIES_WITH_SQL[name]
    result = query(session, data_dir)
    assert_results_equal(result, run_duckdb_query(data_dir, sql))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since query planning leaves most cores idle."""
    # Treat even small groups in the edge-case tables as skewed to exercise the skew handling.
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_SPLIT_ROWS_SETTING, "1")
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (skew_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
