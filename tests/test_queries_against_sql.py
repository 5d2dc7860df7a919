"""Check that every query with an equivalent SQL statement returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetledger.registry import all_queries, equivalent_sql
from tests.helpers import LARGE_SCALE_SETTINGS, assert_rows_equal, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}

# The edge-case ("awkward") dataset also exercises the large-scale code paths, in a time zone with DST.
SETTINGS = {
    "sample": {},
    "awkward": LARGE_SCALE_SETTINGS
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Running queries serially would leave most cores idle."""

    def run_query(name, tables):
        session = spark.newSession()
        for key, value in SETTINGS[tables].items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(name, tables, folders, results):
    expected = run_sql(folders[tables], equivalent_sql(QUERIES[name]))
    actual = results[name, tables].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)
    assert tables == "empty" or len(expected) > 0
