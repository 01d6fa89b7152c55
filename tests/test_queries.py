"""Tests that compare built-in queries with their reference SQL on realistic, edge-case (sliced) and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.catalog import REFERENCE_SQL
from tests.support.compare import assert_same_rows, run_sql
from tests.support.inputs import write_tables
from tickloom import plans

QUERIES_WITHOUT_SQL = [
    query for query in plans.all_queries().values() if query not in REFERENCE_SQL
]


@pytest.fixture(scope="module")
def folders(spark, sample, awkward, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample,
        "awkward": awkward,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, slicing_spark, folders):
    """Yield a future for each selected test's query result, keyed by (query, tables).

    Queries on such small tables spend most of their time waiting, so they run concurrently.
    """

    def run_query(query, tables):
        return query(
            slicing_spark if tables == "awkward" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): executor.submit(run_query, **case)
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, tables, folders, results):
    expected = run_sql(REFERENCE_SQL[query], folders[tables])
    assert len(expected) > 0 or tables == "empty"
    assert_same_rows(results[query, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    query, tables, results
):
    assert len(results[query, tables].result()) == 0
