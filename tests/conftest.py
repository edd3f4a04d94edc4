"""Shared fixtures: one local session and the landed test tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from peakcast.session import OUTPUT_CONF, build_session
from peakcast.sources.tables import TABLES, table_path


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="peakcast-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session("local[4]", "peakcast-tests", 4, {
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        OUTPUT_CONF: f"{scratch}/out",
    })
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def rows_of(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(df, con, sql, cols=None, tol=1e-6):
    cols = cols or df.columns
    got = rows_of(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
