"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkloom.session import build_session, clone_session
from linkloom.settings import BYTES_PER_BATCH, HOT_KEY_ROWS, LINKS_PER_TASK
from tests import made_up


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    with build_session("linkloom tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths and uses a UTC+05:45 time zone."""
    settings = {
        HOT_KEY_ROWS.name: "25",
        LINKS_PER_TASK.name: "150",
        BYTES_PER_BATCH.name: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture
def table(request: pytest.FixtureRequest) -> str:
    """Return a catalog table name unique to the current test."""
    return f"links_{made_up.page_id(request.node.nodeid)}"
