"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import TABLE_TYPES, generate_edge_case_tables, write_table
from tests.support import session_settings
from txrisk.jobs.training import TrainingJob, train
from txrisk.operators.activity import BUSY_ROWS_SETTING, CROWDED_DATE_SETTING
from txrisk.session import session_builder
from txrisk.sources.tables import read_table, table_path
from txrisk.sources.tracking import TrackingStore


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The tests are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("txrisk-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the data sets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        write_table(dataset_dir, table, rows)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_TYPES:
        write_table(dataset_dir, table, [])
    return str(dataset_dir)


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: no broadcast joins, multiple range partitions and customer skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BUSY_ROWS_SETTING: "12",
        CROWDED_DATE_SETTING: "4",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def features(spark, data_dir):
    return read_table(spark, data_dir, "tx_features")


@pytest.fixture(scope="session")
def production_store(spark, tmp_path_factory) -> TrackingStore:
    return TrackingStore(spark, str(tmp_path_factory.mktemp("tracking")))


@pytest.fixture(scope="session")
def trained(spark, data_dir, production_store):
    """Run the production training job once and share the result across read-only tests."""
    return train(
        spark,
        TrainingJob(table_path(data_dir, "tx_features"), auto_register=True),
        production_store,
    )
