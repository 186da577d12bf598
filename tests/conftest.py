"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from clickloom.session import create_session, session_settings
from clickloom.sizing import BLOCK_RATINGS, SEGMENT_ROWS, SHARD_ITEMS
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(spark):
    """Lower size limits so a few hundred rows exercise the hot-key and large-catalog code paths."""
    limits = {SEGMENT_ROWS.name: 20, SHARD_ITEMS.name: 16, BLOCK_RATINGS.name: 100}
    with session_settings(spark, limits):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    """Use a session time zone with a fractional-hour UTC offset."""
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield
