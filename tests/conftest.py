"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from wardcast.plans.features.matrix import build_matrix, build_labelled_examples
from wardcast.session import build_session
from wardcast.sources.parquet import ParquetTables
from wardcast.sources.workspace import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "wardcast-tests",
        master="local[*]",
        shuffle_partitions=8,
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "4m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of sample tables with about 200 members."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def ample_dir() -> str:
    """Return the directory of sample tables with enough labelled rows to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables containing nulls, duplicates and corrupt values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def matrix(spark: SparkSession, ample_dir: str) -> DataFrame:
    """Build the flat feature matrix from ``ample_dir`` once per test session."""
    return materialize(build_matrix(ParquetTables(spark, ample_dir)), "matrix")


@pytest.fixture(scope="session")
def examples(matrix: DataFrame) -> DataFrame:
    return materialize(build_labelled_examples(matrix), "examples")
