"""Test each deterministic query against its DuckDB reference SQL, using the sample tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from filingtone.plans.catalog import named_queries
from tests.compare import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons in a thread pool, since one query on these small tables leaves most cores idle."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
