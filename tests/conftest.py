"""Shared Spark session and data directories for the test suite."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import create_session
from tallyhouse.sources.scratch import shared_folder
from tallyhouse.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = create_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not shared_folder(session):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


class DataDirs(dict):
    """Data directories by dataset name. TEST_DATA_DIR is required only for generated datasets."""

    GENERATED = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"set TEST_DATA_DIR to the folder that holds {', '.join(self.GENERATED.values())}"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], self.GENERATED[name]))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution at scale."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
