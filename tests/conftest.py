"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.tables import Lakehouse
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    """A Spark session with a large UTC offset to expose time zone dependencies. Each task gets two attempts."""
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample extracts at scale factor 0.01."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the sample extracts at scale factor 0.1, which have enough history for model evaluation."""
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to small edge-case extracts in which nearly every row is duplicated, incomplete or malformed."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to extracts with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
