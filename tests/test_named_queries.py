"""Compare every exact query with DuckDB on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillstream.plans.index import load_expected_sql, get_named_queries

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if load_expected_sql(name)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def runs(spark, data_dir, request):
    """Return a future per selected query. They run concurrently because each uses few cores."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    tests = (test for test in request.session.items if "runs" in test.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(data_dir, runs, name, capsys):
    result_df, actual = runs[name].result()
    assert_same_rows(actual, run_sql(data_dir, load_expected_sql(name)))

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
