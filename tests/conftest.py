"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridlake.operators.ordered import MAX_GROUP_ROWS_SETTING
from gridlake.session import build_session, scoped_settings
from gridlake.tables.database import Database
from gridlake.tables.lakehouse import Lakehouse
from tests import archives


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory that holds the sample archive for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """A sample archive that is large enough to populate every report."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small edge-case archive with many nulls, duplicates, ties and gaps."""
    return archives.write(
        tmp_path_factory.mktemp("awkward"), **archives.make_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An archive in which every table is empty."""
    return archives.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse.scratch(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(lake: Lakehouse) -> Database:
    return lake.processed


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Simulate large data by splitting groups of over three rows and disabling auto-broadcast."""
    settings = {
        MAX_GROUP_ROWS_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield
