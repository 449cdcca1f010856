"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from claimlens.session import build_session

TABLES = ["policy_records", "policy_feed", "quote_requests", "column_catalog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimlens-test-")
    session = build_session(
        "local[4]", "claimlens-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_frames_match(spark_df, expected: pd.DataFrame, check_names: bool = True):
    got = spark_df.toPandas()
    if check_names:
        assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got), rows_of(expected)
    for x, y in zip(a, b):
        assert x == y, (x, y)


def assert_matches_sql(spark_df, data_dir: str, sql: str):
    assert_frames_match(spark_df, duck(data_dir, sql))
