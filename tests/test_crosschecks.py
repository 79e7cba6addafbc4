"""Tests that compare each job that has cross-check SQL against its DuckDB result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.crosscheck import get_crosscheck_sql
from tallyhouse.jobs import JOBS
from tallyhouse.session import changed_settings
from tests.support import LARGE_SCALE_CONFIG, assert_matches_sql

JOBS_WITH_CROSSCHECK_SQL = [
    name for name, job in JOBS.items() if get_crosscheck_sql(job)
]

# Maps each export fixture name to its Spark config overrides.
EXPORT_SCENARIOS = {"realistic": {}, "messy": LARGE_SCALE_CONFIG, "empty": {}}


@pytest.fixture(scope="module", params=EXPORT_SCENARIOS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Submit the selected cross-checks for one scenario. They run concurrently because small jobs are mostly idle."""
    source = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def run_crosscheck(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, source), source, get_crosscheck_sql(JOBS[name])
        )

    with changed_settings(spark, EXPORT_SCENARIOS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {name: pool.submit(run_crosscheck, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_CROSSCHECK_SQL)
def test_job_matches_crosscheck_sql(comparisons, name):
    comparisons[name].result()
