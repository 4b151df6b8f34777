"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

PROJECT_TABLES = ["trip_records", "trip_deliveries", "model_runs", "model_versions"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="strata-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from strata.session import build_session

    session = build_session(
        "local[4]",
        app_name="strata-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__driver__memory="6g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with one view per project table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
