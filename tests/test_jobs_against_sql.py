"""Check that every job with a reference SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.cli import all_jobs
from forecourt.statements import list_statement_names
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    run_reference_sql,
    session_settings,
)

JOBS = {name: job for name, job in all_jobs().items() if name in list_statement_names()}

# Job results must not depend on these session settings.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "awkward_as_if_large"])
def results(request, spark, samples, market_dir):
    """Submit the selected jobs to a thread pool and yield the data directory and their futures."""
    data_dir = str(samples / "sf0.001") if request.param == "sample" else market_dir
    conf = (
        LARGE_DATA_CONF | NON_DEFAULT_SESSION_CONF
        if request.param.endswith("large")
        else {}
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["results"] == request.param]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with session_settings(spark, conf), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_tables_equal(futures[name].result(), run_reference_sql(data_dir, name))
