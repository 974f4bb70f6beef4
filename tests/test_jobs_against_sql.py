"""Compare each job with its reference SQL query, if it has one, and check that jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchup_analytics.plans.catalog import JOBS
from tests.compare import STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases' jobs in a thread pool, since a single job leaves most cores idle on data this small."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).checkpoint()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(), request.getfixturevalue(data), STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - STATEMENTS.keys() - {"schema_check"})
)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().collect() == []
