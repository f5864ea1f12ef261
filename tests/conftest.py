"""Shared fixtures for the local Spark session and sample tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.joins import BROADCAST_LIMIT
from holdfast.operators.ordering import ROWS_PER_SLICE
from holdfast.sources.files import Folder
from tests.odd_tables import write_edge_case_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/ and sf0.01/",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tiny_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs by slicing groups and disabling broadcast joins."""
    with session_settings(spark, {ROWS_PER_SLICE: 2, BROADCAST_LIMIT: -1}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
