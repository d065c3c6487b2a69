"""Compare each query with its reference SQL and check its plan for operators that do not scale."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earmark.catalog import queries
from earmark.statements import has_statement
from tests.support.results import assert_same_rows, run_reference_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# The messy dataset always has a hot key, so these queries also run on the sample dataset, which has none.
SAMPLE_DATA_QUERIES = [
    "commitment_report",
    "commitment_windows",
    "commitment_monthly_progress",
    "stream_attributed_sales",
]
CASES = [
    *((name, "messy") for name in queries()),
    *((name, "sample") for name in SAMPLE_DATA_QUERIES),
]


@pytest.fixture(scope="module")
def sources(messy, data_dir):
    return {"messy": messy, "sample": f"{data_dir}/sf0.001"}


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    """Submit the selected cases to a thread pool up front, since one small query leaves most cores idle."""

    def run_query(name, source):
        result_df = queries()[name](spark, sources[source])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["source"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "source"), CASES)
def test_query_has_scalable_plan_and_matches_reference_sql(runs, sources, name, source):
    arrow_table, plan = runs[name, source].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert arrow_table.num_rows > 0
    if has_statement(name):
        assert_same_rows(arrow_table, run_reference_sql(sources[source], name))
