"""Shared fixtures for Spark sessions and bank datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cashweir.operators.skew import ROWS_PER_SLICE_SETTING
from cashweir.session import build_session
from cashweir.sources.location import Location
from cashweir.sources.scratch import SHARED_FOLDER_SETTING
from tests.banks import EdgeCaseBank, write_bank

# Performance tuning only: these options speed up the suite's many short queries.
JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xms3g",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries a failed task once and treats keys with a few dozen rows as hot keys."""
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        ROWS_PER_SLICE_SETTING: "20",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast joins and partition coalescing disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_bank() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_bank() -> str:
    """Return the path of a dataset large enough to measure the accuracy of estimates and models."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseBank(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bank(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a bank dataset with the given rows per table and returns its directory."""
    return lambda **tables: write_bank(tmp_path_factory.mktemp("bank"), **tables)


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "out"))
