"""Compare a Spark result with a DuckDB result of an SQL statement over the same tables.

Rows are compared as multisets.  Doubles match within a relative and absolute
tolerance, because sums in a different order differ in the last bits.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "edge_lines",
    "matrix_lines",
    "matrix_jobs",
    "point_lines",
    "centroid_lines",
    "text_lines",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def sql_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in res.fetchall()]


def assert_rows_match(got, want, rel=1e-9, abs_=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    want = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    diff = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel, abs_) for a, b in zip(g, w))]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_same(df, con, sql, rel=1e-9, abs_=1e-9):
    assert_rows_match(spark_rows(df), sql_rows(con, sql, df.columns), rel, abs_)
