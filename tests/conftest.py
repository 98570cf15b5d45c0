"""Shared fixtures: one local Spark session and the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "yellow_tripdata", "green_tripdata", "fhv_tripdata", "taxi_zones", "trip_codes",
    "replen_demand", "replen_supply", "run_results", "run_log", "trip_pages",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch_root():
    return tempfile.mkdtemp(prefix="faregrid-tests-")


@pytest.fixture(scope="session")
def spark(scratch_root):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("faregrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch_root, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch_root, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse_root(scratch_root):
    return tempfile.mkdtemp(prefix="warehouse-", dir=scratch_root)


def duck_over(source_dir: str):
    """A DuckDB connection with each input table as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
