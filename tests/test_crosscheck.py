"""Every job that has cross-check SQL must return exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starledger.crosscheck import get_crosscheck_sql
from starledger.jobs import JOBS
from tests.support import assert_same_rows, compute_expected_result, large_scale_session

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_crosscheck_sql(job)]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Run the selected jobs concurrently, since a single job on small data leaves most cores idle.

    The edge-case dataset uses the large-scale query plans, which salt and split hot keys.
    """
    source_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]

    def run_job(name):
        is_edge_case = request.param == "awkward_dir"
        session = large_scale_session(spark) if is_edge_case else spark.newSession()
        return JOBS[name](session, source_dir).toArrow(), compute_expected_result(
            JOBS[name], source_dir
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_crosscheck_sql(results, name):
    actual, expected = results[name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
