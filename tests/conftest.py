"""Shared fixtures: a local Spark session and the test data directories."""

import os

import pytest

from loanlens.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Keep small shuffles in multiple partitions so that tests exercise partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        # Use a non-UTC time zone to catch code that assumes a UTC session.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)
