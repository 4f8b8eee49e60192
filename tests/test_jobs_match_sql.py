"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from porchlight.plans.catalog import discover_jobs
from porchlight.plans.sql import load_statement, list_statement_names
from tests.support import assert_matches_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently in separate Spark sessions, since small jobs leave most cores idle."""

    def compare(session, name):
        assert_matches_sql(
            JOBS[name](session, data_dir), load_statement(name), data_dir
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(compare, spark.newSession(), name)
        for name in sorted(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS.keys() & set(list_statement_names())))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
