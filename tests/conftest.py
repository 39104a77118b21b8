"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "communes parcels buildings addresses trenches cables chambers places opportunities "
    "opportunity_changes import_lines view_deps"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="layerforge-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("layerforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.{digits}g}")
    if isinstance(v, (int, Decimal)):
        return (2, f"{float(v):.{digits}g}") if isinstance(v, Decimal) else (3, str(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "asDict"):
        return (5, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (5, tuple(_norm(x, digits) for x in v.values()))
    return (6, str(v))


def normalised(rows, digits: int = 9):
    return sorted(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a = normalised(spark_rows, digits)
    b = normalised(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
