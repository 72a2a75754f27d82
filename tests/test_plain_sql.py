"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starwright.jobs import discover_jobs
from starwright.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if plain_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since query planning dominates jobs this small."""

    def compare(job, input_dir):
        assert_matches_sql(job(spark, input_dir), input_dir, plain_sql(job))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, JOBS[case["name"]], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
