"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fitsync.catalog import discover_jobs
from fitsync.sql_checks import load_check_sql, sql_files
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, session_settings

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(sql_files()))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def location(request, spark, samples):
    if request.param == "sample":
        yield str(samples / "sf0.001")
    else:
        with session_settings(
            spark, LARGE_DATA_CONF if request.param == "awkward" else {}
        ):
            yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, location):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})
    pool = ThreadPoolExecutor(5)
    yield {
        n: pool.submit(lambda job: job(spark, location).toArrow(), JOBS[n])
        for n in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, location, name):
    assert_same_rows(results[name].result(), run_sql(location, load_check_sql(name)))


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward):
    assert [
        name
        for name in JOBS_WITH_SQL
        if not run_sql(awkward, load_check_sql(name)).num_rows
    ] == []
