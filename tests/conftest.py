"""Shared fixtures: one local Spark session, the sample folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="rentwise-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rentwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.rentwise.warehouseDir", f"{work}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the three sources registered as views under their names."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("rent_roll", "competition", "pricing_requests"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def rows_equal(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row multisets are equal, comparing floats with a relative tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert _norm(u) == _norm(v), (x, y)


def spark_rows(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        record = dict(zip(names, r))
        out.append(tuple(_plain(record[c]) for c in columns))
    return out


def _plain(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value
