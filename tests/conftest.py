"""Shared fixtures for the Spark session and test directories."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from wharfline.lake import Lake
from wharfline.session import build_session
from wharfline.sources.catalog import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The tests run many small jobs, which don't benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A snapshot of the smallest sample tables plus the edge-case rows from ``odd_rows``."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    odd_rows.write_snapshot(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Lake:
    return Lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture
def database(lake: Lake) -> Database:
    return lake.database(f"db_{uuid.uuid4().hex}")
