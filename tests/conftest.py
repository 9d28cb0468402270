"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dockclock import Store, build_session
from dockclock.operators.skew import SKEW_THRESHOLD_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces the large-data code paths and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "results"))


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrame and output path of every Parquet write during the test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        recorded_writes.append((writer._df, path))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes
