"""Test that each query with a SQL equivalent returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows, session_settings, sql_table
from tillstone.catalog import all_queries, equivalent_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
SETTINGS = {"sample_data": {}, "awkward_data": LARGE_DATA_CONF, "empty_data": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Run the selected queries concurrently and return the data directory and futures by name."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(runs, name):
    data_dir, futures = runs
    actual = futures[name].result()
    expected = sql_table(data_dir, equivalent_sql(QUERIES[name]))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


# Row counts for queries with no SQL equivalent that return fixed rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_all_sources": 3,
    "type_dimensions": 2,
    "export_warehouse": 5,
    "macro_enrichment": 2,
    "cashout_controlled_regression": 4,
    "fraud_logistic_fit": 7,
}
