"""Test each job against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meterbook import catalog
from meterbook.schema import LANDED_SCHEMAS
from tests import awkward
from tests.builders import LandingZoneBuilder
from tests.support import assert_matches_sql, get_reference_sql

JOBS = catalog.jobs()
JOBS_WITHOUT_REFERENCE_SQL = {
    "approx_distinct_usage",
    "approx_request_quantiles",
    "missing_cost_estimate",
}


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    empty_tables = {name: [] for name in LANDED_SCHEMAS}
    return {
        "sample": sample_dir,
        "awkward": LandingZoneBuilder(tmp_path_factory.mktemp("awkward")).add(
            **awkward.EDGE_CASE_TABLES
        ),
        "empty": LandingZoneBuilder(tmp_path_factory.mktemp("empty")).add(
            **empty_tables
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected cases. Small jobs are latency-bound, so run them concurrently."""

    def run_job(job_name: str, dataset: str):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_REFERENCE_SQL))
def test_job_matches_reference_sql(results, folders, name, tables):
    assert_matches_sql(
        results[name, tables].result(), folders[tables], get_reference_sql(JOBS[name])
    )


def test_only_approximate_jobs_lack_reference_sql():
    assert {
        name for name, job in JOBS.items() if get_reference_sql(job) is None
    } == JOBS_WITHOUT_REFERENCE_SQL
