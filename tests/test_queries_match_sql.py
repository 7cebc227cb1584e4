"""Test that every query with reference SQL returns the same rows on realistic and edge-case data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stakeline.queries import (
    audits,
    contacts,
    facts,
    ingest,
    jobs,
    labels,
    models,
    reports,
    sql,
    streams,
)
from tests.support import assert_same_rows, records, run_sql

QUERIES = {
    name: function
    for module in (
        ingest,
        facts,
        labels,
        jobs,
        contacts,
        audits,
        reports,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in sql.names()
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries' rows. Planning dominates small queries, so they run concurrently."""

    def run_query(name, data_dir):
        return records(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, request, name, data):
    expected = run_sql(request.getfixturevalue(data), sql.build_statement(name))
    assert expected
    assert_same_rows(results[name, data].result(), expected)
