"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from costloom.session import build_session
from tests.awkward_data import write_edge_case_data, write_empty_data


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with AQE partition coalescing disabled, so groups span partitions."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("costloom-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_data(data_dir)
    return str(data_dir)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a job output path that doesn't exist yet."""
    return str(tmp_path / "output")
