"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from boardlens.session import BASE_CONF

TABLES = ["tasks", "transitions", "board_columns", "users", "risk_requests", "plan_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("boardlens-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        ckpt = tempfile.mkdtemp(prefix="boardlens-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), places)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, sql: str, base_dir: str, places: int = 9, ordered: bool = False,
                     columns=None):
    """Compare a Spark result with DuckDB's result of ``sql``, as multisets of rows."""
    columns = columns or df.columns
    got = [tuple(_norm(v, places) for v in row) for row in spark_rows(df, columns)]
    con = duck(base_dir)
    rel = con.sql(sql)
    names = rel.columns
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(row[i], places) for i in idx) for row in want_rows]
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        got.sort(key=key)
        want.sort(key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"spark {g} != duckdb {w}"
