"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

SKIP_COLUMNS = {"processed_ts", "ingestion_ts"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(columns, rows, digits):
    keep = [i for i, c in enumerate(columns) if c not in SKIP_COLUMNS]
    return Counter(tuple(_norm(r[i], digits) for i in keep) for r in rows), [columns[i] for i in keep]


def assert_matches(df, sql: str, tables_dir: str, digits: int = 6):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert got_cols == want_cols, (got_cols, want_cols)
    g, _ = rows_of(got_cols, got, digits)
    w, _ = rows_of(want_cols, want, digits)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]} "
        f"extra {list(extra.items())[:5]}")
