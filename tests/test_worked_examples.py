"""Tests that compare query output with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filingtone.plans.catalog import named_queries
from tests.compare import assert_rows_equal
from tests.worked import companies, filings, results, study, text

EXAMPLES = {
    name: example
    for example in (companies, filings, results, study, text)
    for name in example.EXPECTED
}


@pytest.fixture(scope="module")
def comparisons(request, spark, table, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        example: str(tmp_path_factory.mktemp("example"))
        for example in set(EXAMPLES.values())
    }
    for example, data_dir in data_dirs.items():
        for name, rows in example.TABLES.items():
            table(filings.SCHEMAS.get(name, name), *rows).coalesce(1).write.parquet(
                f"{data_dir}/{name}.parquet"
            )

    def check_query(name):
        condition, columns, expected_rows = EXAMPLES[name].EXPECTED[name]
        result_df = named_queries()[name](spark, data_dirs[EXAMPLES[name]])
        assert_rows_equal(
            result_df.filter(condition).select(columns.split()), expected_rows
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_expected_result(comparisons, name):
    comparisons[name].result()
