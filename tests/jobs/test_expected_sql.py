"""Check that every job with a reference SQL query returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from quayside.jobs.listing import discover_jobs, read_expected_sql
from tests.support.tables import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if read_expected_sql(job)}


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Run all selected jobs on a dataset concurrently, since on small tables they mostly wait for Spark."""
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(4)
    yield cache(
        lambda data_dir: {
            name: pool.submit(JOBS[name], spark, data_dir) for name in job_names
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(started_jobs, data_dir, name):
    assert_matches_sql(
        started_jobs(data_dir)[name].result(), data_dir, read_expected_sql(JOBS[name])
    )
