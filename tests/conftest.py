"""Shared fixtures: one local Spark session, the test tables and DuckDB for SQL checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers started by Spark import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)

TABLES = (
    "athlete_bio",
    "athlete_event_results",
    "result_messages",
    "landing_csv",
    "enriched_stats",
    "games",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("podium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir: str):
    """DuckDB connection with the tables of `tables_dir` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(actual, expected, limit: int = 10):
    """Multiset equality of row tuples, floats compared to 9 digits."""
    a, e = normalize(actual), normalize(expected)
    if a != e:
        missing = list((e - a).items())[:limit]
        extra = list((a - e).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum((e - a).values())} missing, {sum((a - e).values())} extra\n"
            f"missing: {missing}\nextra: {extra}"
        )


def check_against_sql(df, tables_dir: str, sql: str, columns=None):
    """Compare a DataFrame with a DuckDB query over the same tables."""
    cols = columns or df.columns
    expected = duck(tables_dir).execute(sql).fetchall()
    desc = [c for c in duck(tables_dir).execute(sql).description]
    names = [d[0] for d in desc]
    idx = [names.index(c) for c in cols]
    expected = [tuple(row[i] for i in idx) for row in expected]
    assert_same_rows(spark_rows(df, cols), expected)
