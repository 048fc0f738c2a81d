"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from eventloom.session import build_session
from eventloom.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session with a non-UTC time zone, to catch code that assumes UTC."""
    session = build_session(
        "eventloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_data() -> str:
    """Path to a dataset with two months of shop events."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop_data() -> str:
    """Path to a dataset ten times the size, for estimates and models that need more samples."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Path to a small edge-case dataset with many ties, boundary values and invalid records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse at a temporary path that does not exist yet."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
