"""Shared fixtures: one local Spark session and helpers that compare a
DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from logloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("logloom-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    inside = os.path.join(data_root, "odd")
    if os.path.isdir(inside):
        return inside
    if os.path.isdir(path):
        return path
    pytest.skip("no table copy with odd rows next to the test data")


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="logloom-test-")


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.replace(tzinfo=None).isoformat() if hasattr(value, "tzinfo") else value.isoformat()
    return value


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(normalise(v) for v in r) for r in cur.fetchall()]


def spark_rows(df):
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_same_as_sql(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert sorted(got, key=repr) == sorted(want, key=repr)
