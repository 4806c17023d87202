"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from boxline.session import build_session

TABLES = ["box_scores", "games", "teams", "player_stat", "seasons"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="boxline-tests", shuffle_partitions=4)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxline-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_for():
    """Factory: a DuckDB connection with the five inputs of one folder as views."""
    cache = {}

    def make(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]

    return make


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    return value


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    """Compare two row multisets after rounding floats; return (equal, message)."""
    a = sorted((tuple(normalise(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(normalise(v, digits) for v in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:2]}; only duckdb {list(sb - sa)[:2]}"
