"""Shared pytest fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import edge_case_tables
from tests.support import LARGE_DATA_CONF, session_settings, write_tables
from tillstone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(edge_case_tables(), [])
    )


@pytest.fixture(params=["sample", "awkward as if large"])
def data(request):
    """Parametrize a test over the sample data and the edge-case data (with large-data settings)."""
    if request.param == "sample":
        return request.getfixturevalue("sample_data")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data")
