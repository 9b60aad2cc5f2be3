"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = ("activity_events", "event_lines", "tagged_lines", "text_lines",
                  "prep_layouts", "prep_actions")


def tables(sf: str) -> str:
    """Folder of Parquet tables for one scale (e.g. 'sf0.01') or the odd-rows copy ('odd')."""
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]")
               .appName("tallyweave-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value):
    """Canonical, hashable, order-insensitive-for-maps form of a result value."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck(sql: str, tables_dir: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def rows_of(df) -> list:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(actual: list, expected: list, columns=None):
    """Compare two lists of row dicts as multisets, on ``columns`` (default: actual's keys)."""
    if columns is None:
        columns = list(actual[0].keys()) if actual else (list(expected[0].keys()) if expected else [])
    a = sorted((tuple(normalise(r[c]) for c in columns) for r in actual), key=repr)
    e = sorted((tuple(normalise(r[c]) for c in columns) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n  got      {x}\n  expected {y}"
