"""Shared pytest fixtures for Spark sessions and test datasets."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward_study import generate_edge_case_tables, write_tables
from tests.support import TIGHT_LIMITS, ResultFutures, settings, get_shared_data_dir
from vitalspark.cli import discover_jobs
from vitalspark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with size limits lowered so that small tables exercise the large-table code paths."""
    with settings(spark, TIGHT_LIMITS):
        yield spark


@pytest.fixture(params=["spark", "tight"], ids=["usual limits", "tight limits"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the session with default limits and with tight limits."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(awkward: str, empty: str) -> dict[str, str]:
    """Map each job comparison case to its input data directory."""
    return {
        "shared": get_shared_data_dir("sf0.001"),
        "awkward": awkward,
        "chunked": awkward,
        "empty": empty,
    }


@pytest.fixture(scope="session", autouse=True)
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[ResultFutures]:
    """Submit the jobs for tests marked ``runs_ahead`` and yield their futures.

    Jobs on small tables spend most of their time waiting, so they run in the background during other tests.
    """
    default_session = spark.newSession()
    chunked_session = spark.newSession()
    default_session.conf.set("spark.sql.shuffle.partitions", 2)
    for key, value in {**TIGHT_LIMITS, "spark.sql.shuffle.partitions": 3}.items():
        chunked_session.conf.set(key, value)

    def run_job(name: str, case: str) -> pa.Table:
        return discover_jobs()[name](
            chunked_session if case == "chunked" else default_session, folders[case]
        ).toArrow()

    job_params = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("runs_ahead")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["case"]): pool.submit(run_job, **params)
        for params in job_params
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: item.get_closest_marker("runs_ahead") is not None)
