"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mixlake.session import build_session
from mixlake.sources.lake import Lake
from tests.odd_rows import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a daylight saving time zone, since results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_groups(configure: Callable[[dict], None]) -> None:
    """Treat every group with more than two rows as skewed, and disable AQE partition coalescing."""
    configure(
        {
            "spark.mixlake.maxGroupRows": 2,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def datasets() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(datasets: Path) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(datasets: Path) -> str:
    return str(datasets / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the small dataset with edge-case values and duplicate rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir, str(output_dir))
    return str(output_dir)
