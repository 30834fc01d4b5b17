"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from taskfolio import TableFolder, read_portfolio, start_session
from tests import awkward, small
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST gap (02:00 to 03:00 on 2024-03-10), which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of the generated exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("small"), small.TABLES)


@pytest.fixture(scope="session")
def small_portfolio(spark, small_export):
    return read_portfolio(spark, small_export)


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    """Return an empty table folder."""
    return TableFolder(spark, str(tmp_path / "tables"))
