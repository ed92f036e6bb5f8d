"""Shared fixtures: one local Spark session and the test tables.

The session runs in a non-UTC time zone on purpose: every job must give the
same text and numbers whatever the session zone.  Test tables come from the
folder named by TEST_DATA_DIR (holding sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint_dir = tempfile.mkdtemp(prefix="event-tally-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("event_tally_tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(_data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _canon(df: pd.DataFrame, zone: str) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT")
            df[c] = s.dt.tz_convert("UTC").dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        elif str(s.dtype).startswith(("float", "Float", "int", "Int", "UInt", "uint")):
            v = s.astype("Float64")
            df[c] = v.astype("Int64") if ((v.dropna() % 1) == 0).all() else v
        elif s.dtype == object:
            df[c] = s.map(lambda v: v.hex() if isinstance(v, (bytes, bytearray)) else v)
    df = df.astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, zone: str = "America/New_York") -> None:
    """Equal as multisets of rows, with equal column names in order."""
    assert list(got.columns) == list(expected.columns)
    a, b = _canon(got, zone), _canon(expected, zone)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"].head(20)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differences:\n{diff.to_string()}")
