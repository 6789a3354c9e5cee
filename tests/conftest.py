"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("census_records", "scoring_requests", "label_updates", "survey_files", "survey_lines", "areas")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("incomelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="incomelens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="incomelens-test-")
