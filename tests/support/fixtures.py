"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.frames import DataFrameFactory
from wardledger.operators.joins import HOT_KEY_ROWS_SETTING
from wardledger.session import build_session, session_settings
from wardledger.storage.folders import Folder

# The tests run thousands of tiny jobs, so code compilation and memory allocation dominate the runtime.
FAST_TEST_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving, which must not affect wall-clock timestamps."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with build_session(settings | FAST_TEST_CONF) as session:
        yield session


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an empty temporary folder."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def make(spark: SparkSession) -> DataFrameFactory:
    """Return a factory for small test DataFrames."""
    return DataFrameFactory(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast and partition coalescing, and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "5",
    }
    with session_settings(spark, settings):
        yield


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about two thousand patients."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a dataset with enough patients to evaluate estimates and models."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset with nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
