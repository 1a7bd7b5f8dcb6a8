"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from perigee.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST to expose time-zone-dependent behaviour."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts() -> str:
    """Return the directory of realistic extracts with about 16,000 stored facts."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_extracts() -> str:
    """Return the directory of a dataset one tenth the size of `extracts`."""
    return _data_folder("sf0.001")


@pytest.fixture
def session_conf(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of test data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
