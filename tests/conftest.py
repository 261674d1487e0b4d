"""Shared fixtures.

A test marked ``job(function)`` receives the job's ``result`` for a dataset, and the same dataset as
plain-Python ``logs``. Small Spark jobs spend most of their time waiting, so the marked jobs run in
the background, concurrently with the other tests.

``--data awkward-3,sf0.1`` runs the marked tests on other seeds and on the sample tables.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bookend.session import SETTINGS
from tests.support.awkward import write_edge_case_data
from tests.support.build import write_data
from tests.support.model import Logs
from tests.support.results import Result, collect_rows

MAX_CONCURRENT_JOBS = 5


def pytest_addoption(parser):
    parser.addoption(
        "--data", help="data folders for the job tests, separated by commas"
    )


def pytest_generate_tests(metafunc):
    marker = metafunc.definition.get_closest_marker("job")
    if marker:
        datasets = marker.kwargs.get("data") or metafunc.config.getoption(
            "--data", None
        )
        metafunc.parametrize("data", (datasets or "awkward-0").split(","))


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Return a path resolver for ``awkward-<seed>``, ``empty``, or a sample such as ``sf0.01``."""

    @cache
    def resolve_path(name: str) -> str:
        if name.startswith("awkward-"):
            return write_edge_case_data(
                tmp_path_factory.mktemp(name), int(name.split("-")[1])
            )
        if name == "empty":
            return write_data(tmp_path_factory.mktemp(name))
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return resolve_path


def _run(spark, job, data_dir: str, output: Path, twice: bool) -> Result:
    session = spark.newSession()
    writes_output = "output_dir" in inspect.signature(job).parameters
    args = (session, data_dir, output) if writes_output else (session, data_dir)
    rows = collect_rows(job(*args))
    return Result(rows, collect_rows(job(*args)) if twice else None, output)


def _job_and_data(item) -> tuple:
    params = item.callspec.params
    return params.get("job") or item.get_closest_marker("job").args[0], params["data"]


@pytest.fixture(scope="session", autouse=True)
def _started_jobs(request, spark, data_folder, tmp_path_factory):
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}
    for item in request.session.items:
        marker = item.get_closest_marker("job")
        if marker and _job_and_data(item) not in futures:
            job, data = _job_and_data(item)
            output = tmp_path_factory.mktemp(job.__name__)
            twice = marker.kwargs.get("twice", False)
            futures[job, data] = pool.submit(
                _run, spark, job, data_folder(data), output, twice
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, data, _started_jobs) -> Result:
    job_result = _started_jobs[_job_and_data(request.node)].result()
    assert job_result.rows or not data.startswith(
        "awkward"
    ), "the input does not exercise this job"
    return job_result


_read_logs = cache(Logs)


@pytest.fixture
def logs(data, data_folder) -> Logs:
    return _read_logs(data_folder(data))
