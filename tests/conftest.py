"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from eventlens.session import local_session

TABLES = [
    "user_actions",
    "ride_events",
    "order_messages",
    "order_changes",
    "customer_dim",
    "order_status_dim",
    "payments",
    "text_lines",
    "tick_lines",
    "gate_csv",
    "item_feed",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("eventlens-tests", cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Small scan blocks, so the tables here are split into many blocks as large ones would be.
    session.conf.set("eventlens.scan.rowsPerBlock", "300")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-ckpt-", dir="/tmp"))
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
    return os.path.join(data_root(), "odd")


def canon(v):
    """A hashable, comparable form of one result value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def duck_rows(sql: str, base_dir: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return sorted((tuple(canon(r[i]) for i in idx) for r in rows), key=_sort_key)


def assert_same_rows(df, sql: str, base_dir: str, columns=None):
    """The Spark result and the DuckDB query hold the same multiset of rows."""
    got = spark_rows(df, columns)
    want = duck_rows(sql, base_dir, columns or df.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs duckdb {w}"
