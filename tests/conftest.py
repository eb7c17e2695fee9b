"""Shared fixtures: one local Spark session, DuckDB views over the same tables, and an
order-insensitive result comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types", "transactions_raw", "product_feeds"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tollgate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def small_dir(request) -> str:
    """The sf0.01 tables, and a small copy with NULLs, repeated rows and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck(small_dir):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows; doubles compared to 1e-9 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_same(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df: DataFrame, duck, sql: str) -> None:
    expected = [tuple(_norm(v) for v in r) for r in duck.sql(sql).fetchall()]
    assert_same_rows(rows_of(df), expected)
