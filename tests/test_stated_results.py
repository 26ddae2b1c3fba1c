"""Tests that every query with reference SQL matches it on both regular and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_queries_with_reference_sql
from wardlens.operators import sizing
from wardlens.sources.scratch import scratch_scope

QUERIES_WITH_SQL = get_queries_with_reference_sql()

# Physical plan nodes that compare all pairs of rows or run row-at-a-time Python UDFs.
SLOW_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, shuffling, data_dir, awkward_dir):
    """Yield a future of (rows, plan, input directory) for each selected test case.

    Queries run concurrently because a single small job leaves cores idle.
    """
    datasets = {"ordinary": (spark, data_dir), "awkward": (shuffling, awkward_dir)}

    def run_query(name: str, tables: str):
        session, input_dir = datasets[tables]
        with scratch_scope():
            df = QUERIES_WITH_SQL[name][0](session, input_dir)
            return (
                df.toArrow(),
                df._jdf.queryExecution().executedPlan().toString(),
                input_dir,
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        # Force hot-key splitting so these small tables exercise the large-table code path.
        patch.setattr(sizing, "LEAST_ROWS_TO_DIVIDE", 0)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_query_matches_reference_sql(outcomes, name, tables):
    actual, plan, input_dir = outcomes[name, tables].result()
    assert_matches_sql(actual, QUERIES_WITH_SQL[name][1], input_dir)
    assert not [node for node in SLOW_PLAN_NODES if node in plan]
