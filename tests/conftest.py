"""Shared fixtures: one local Spark session, the test data folders, small table builders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.session import build_session
from tidemark.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables with the declared schemas into a fresh folder; returns the folder."""

    def make(**rows_by_table) -> str:
        folder = tmp_path / "data"
        folder.mkdir(exist_ok=True)
        for name, rows in rows_by_table.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
                .parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return make
