from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spokemart.session import build_session
from tests import odd_rows
from tests.support import get_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # UTC+05:45 shifts both day and hour boundaries, exposing reliance on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
