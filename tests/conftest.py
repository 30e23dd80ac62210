from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stintworks.session import build_session
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sf0.01 dataset with additional data quality issues injected."""
    return write_dirty_copy(f"{data_root}/sf0.01", tmp_path_factory.mktemp("rough"))
