"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from streetpulse.session import create_session
from streetpulse.settings import Setting
from tests.support.awkward import write_edge_case_tables
from tests.support.results import SqlTables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A half-hour offset with daylight saving exposes any dependence on the session time zone.
    config = {
        "spark.driver.memory": "4g",
        # Skipping checksum files halves the file operations for the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return create_session("streetpulse-tests", "local[*]", config)


@pytest.fixture(scope="session")
def sample() -> SqlTables:
    """Sample dataset covering four days in a small town."""
    return SqlTables(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> SqlTables:
    """Small edge-case tables: ties, boundary values, similar ids, hot keys, malformed payloads."""
    return SqlTables(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> SqlTables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Setting | str, object], None]]:
    """Yield a function that overrides a session setting until the end of the test."""
    original_values = {}

    def set_config(setting: Setting | str, value: object) -> None:
        key = setting.key if isinstance(setting, Setting) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
