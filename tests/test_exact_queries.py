"""Check that exact queries return the same results as their reference SQL statements."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from hitmill.catalogue import get_named_queries
from hitmill.statements import build_statement
from hitmill.visits.cutting import LONG_VISIT_SETTING
from tests.comparison import assert_tables_equal, run_sql

QUERIES = get_named_queries()

# These queries have no single correct result. Other modules test their error bounds and accuracy.
APPROXIMATE_QUERIES = {
    *get_named_queries("estimates", "models"),
    "host_panel_sample",
    "page_importance",
    "proxy_visitor_split",
    "publish_pseudonymous_log",
    "similar_hosts",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


def expected(name, data_dir):
    return run_sql(build_statement(inspect.getmodule(QUERIES[name]), name), data_dir)


@pytest.fixture(scope="module")
def result(spark):
    """Yield a function that returns the query result for a test parametrized by ``name``.

    Planning dominates the runtime of small queries, so the first call submits all selected
    cases of that test to a thread pool.
    """
    futures = {}

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(request, data_dir):
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        for case in cases:
            if case not in futures:
                futures[case] = executor.submit(
                    run_query, case.callspec.params["name"], data_dir
                )
        return futures[request.node].result()

    executor = ThreadPoolExecutor(4)
    yield get_result
    executor.shutdown(cancel_futures=True)
    spark.catalog.clearCache()


@pytest.mark.parametrize(
    "name", ["page_engagement", "page_funnel", "page_transitions", "top_page_trails"]
)
@pytest.mark.parametrize("long_lines", [12, 55])
def test_splitting_long_visits_into_blocks_preserves_results(
    spark, awkward_tables, settings, name, long_lines
):
    settings(LONG_VISIT_SETTING, long_lines)
    assert_tables_equal(
        QUERIES[name](spark, awkward_tables), expected(name, awkward_tables)
    )
