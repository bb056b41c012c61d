"""Shared fixtures: a local Spark session and DuckDB views over the feeds.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets (and ``odd``)
comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cellarlake.schemas import FEEDS
from cellarlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def feeds_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cellarlake-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellarlake-test-ckpt-"))
    yield session
    session.stop()


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each feed of a data set as a view."""
    con = duckdb.connect()
    for feed in FEEDS:
        path = os.path.join(feeds_dir(name), f"{feed}.parquet")
        con.sql(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    return con
