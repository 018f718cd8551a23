"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterbook import Settings
from meterbook.session import build_session
from tests.builders import NOW, LandingZoneBuilder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A Spark session in a non-UTC time zone with DST, to catch time-zone-dependent results."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """The directory of the smallest sample dataset."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def landing(tmp_path: Path) -> LandingZoneBuilder:
    """A builder that writes test inputs to an empty landing directory."""
    return LandingZoneBuilder(tmp_path / "landing")


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Default settings with a fixed current time and a temporary per-test warehouse."""
    return Settings(now=NOW, warehouse=str(tmp_path / "warehouse"))
