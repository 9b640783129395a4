"""Test that each query with a SQL definition returns the same result as that definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quotemill.definitions import has_sql_definition, sql_definition
from quotemill.registry import discover_queries
from tests.awkward import force_large_data_paths
from tests.comparing import assert_tables_equal, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if has_sql_definition(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, tables) -> str:
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query on so few rows leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if tables == "awkward":
            force_large_data_paths(patch)
        return {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(reversed(query_names))
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, tables, data_dir, name):
    expected = run_sql(sql_definition(QUERIES[name]), data_dir)
    assert expected.num_rows > 0 or tables == "empty"
    assert_tables_equal(results[name].result(), expected)
