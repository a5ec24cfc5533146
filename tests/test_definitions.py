"""Test that every query matches its reference SQL definition, if it has one, and handles empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import (
    assert_rows_equal,
    connect,
    get_expected_columns,
    get_expected_rows,
)
from tunelake import definitions
from tunelake.catalog import get_all_queries

QUERIES = get_all_queries()

# These queries describe tables or steps, so they return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "create_staging_tables": 72,
    "warehouse_full_build": 7,
    "upgrade_funnel": 4,
    "star_key_integrity": 5,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases. Queries run concurrently because no single query uses all cores."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.dtypes, df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    data_dirs = {
        tables: request.getfixturevalue(f"{tables}_dir") for _, tables in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, data_dirs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium", "odd"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in definitions.names()]
)
def test_query_matches_sql_definition(request, results, name, tables):
    columns, rows = results[name, tables].result()
    connection = connect(request.getfixturevalue(f"{tables}_dir"))
    assert columns == get_expected_columns(connection, name)
    assert_rows_equal(rows, get_expected_rows(connection, name))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, tables):
    _, rows = results[name, tables].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
