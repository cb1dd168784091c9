"""Compare a Spark DataFrame with a DuckDB query over the same monthly files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(got_rows, want_rows, rel=1e-9):
    got = sorted((tuple(_plain(v) for v in r) for r in got_rows), key=_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=rel, abs=1e-12), (g, w)
            else:
                assert a == b, (g, w)
