"""Shared SparkSession and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cellreel.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, build_session
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import settings

# These settings make a few hundred rows exercise the code paths for very large tables.
LOW_LIMIT_CONF = {
    MAX_BROADCAST_BYTES_KEY: -1,
    ROWS_PER_TASK_KEY: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("cellreel-tests", local_conf)
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LOW_LIMIT_CONF):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    populated_tables = ("start_centroids", "known_centroids", "trial_starts")
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default limits, then the edge-case tables with low limits."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
