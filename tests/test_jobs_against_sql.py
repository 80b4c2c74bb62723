"""Tests that every job with a SQL equivalent returns the same rows as its DuckDB query.

Spark overhead dominates on tables this small, so the selected cases run concurrently and
each test waits for its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.settings import LARGE_DATA_CONF, NON_DEFAULT_SESSION_CONF
from tests.support.tables import assert_same_rows, collect_sorted_rows, run_sql
from viewtally.catalog import JOBS
from viewtally.twin_sql import load_equivalent_sql


@pytest.fixture(scope="module")
def cases(data_dir, awkward_dir, empty_dir):
    """Map each case name to its tables directory and session configuration."""
    return {
        "sample": (str(data_dir / "sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_DATA_CONF | NON_DEFAULT_SESSION_CONF),
        "empty": (empty_dir, {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, cases):
    def run_job(case, job):
        tables_dir, conf = cases[case]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return job(session, tables_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    # Streaming jobs share one callback channel to Python, so they run serially.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)

    def submit_job(case, job):
        return (stream_pool if "streaming" in job.__module__ else batch_pool).submit(
            run_job, case, job
        )

    yield {
        (params["case"], params["job"]): submit_job(**params)
        for params in selected_params
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if load_equivalent_sql(job)])
@pytest.mark.parametrize("case", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(cases, results, case, job):
    actual = results[case, job].result()
    expected = run_sql(cases[case][0], load_equivalent_sql(job))
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@pytest.mark.parametrize("job", [job for job in JOBS if not load_equivalent_sql(job)])
@pytest.mark.parametrize("case", ["empty"])
def test_job_without_equivalent_sql_returns_no_rows_for_empty_input(results, case, job):
    assert results[case, job].result().num_rows == 0
