"""Compare a Spark result with a SQL text run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    """Equal column names and equal rows (as bags unless ``ordered``)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows), s_rows[:5], d_rows[:5])
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
