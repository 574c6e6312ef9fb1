"""Fixtures for the Spark session and the three end-to-end test sites: sample, edge-case and empty."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rooftally.jobs import JOBS
from rooftally.schema import TABLE_SCHEMAS
from rooftally.session import start_session
from tests.support.made_up import append_rows
from tests.support.odd_site import write_edge_case_site
from tests.support.plans import instrument_actions
from tests.support.site import Site

_SITES = ("sample", "odd", "empty")
_MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries need little memory and finish too soon to benefit from the optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        # Tests search query plans for paths and columns, so avoid truncating them.
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        instrument_actions(session, patch)
        yield session
    session.stop()


def _get_site_and_jobs(test: pytest.Function) -> tuple[str | None, list[str]]:
    """Return the site a test uses and the jobs referenced in its body or parameters."""
    params = test.callspec.params if hasattr(test, "callspec") else {}
    site_name = params.get("site") or next(
        (name for name in _SITES if f"{name}_site" in test.fixturenames), None
    )
    return site_name, [
        name
        for name in (*test.function.__code__.co_names, params.get("job"))
        if name in JOBS
    ]


@pytest.fixture(scope="session")
def sites(request, spark, tmp_path_factory):
    """Yield the sites by name. Required jobs run concurrently, as single-threaded planning dominates on small data."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_site(edge_case_dir)
    for table in TABLE_SCHEMAS:
        append_rows(empty_dir, table, [])
    input_dirs = {"odd": edge_case_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        input_dirs["sample"] = f"{os.environ['TEST_DATA_DIR']}/sf0.01"

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    sites_by_name = {
        name: Site(spark, str(path), pool, note_plans=name == "odd")
        for name, path in input_dirs.items()
    }
    for site_name, jobs in map(_get_site_and_jobs, request.session.items):
        for job in jobs if site_name in sites_by_name else ():
            sites_by_name[site_name].start(JOBS[job])
    yield sites_by_name
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=_SITES)
def site(request, sites):
    return sites.get(request.param) or request.getfixturevalue("sample_site")


@pytest.fixture
def sample_site(sites):
    return sites.get("sample") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False
    )


@pytest.fixture
def odd_site(sites):
    return sites["odd"]
