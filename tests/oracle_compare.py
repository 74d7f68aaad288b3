"""Compare a DataFrame with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("students", "payments", "lessons", "payment_csv_lines")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, columns=None):
    """The multiset of rows must match, floats to 1e-9."""
    cols, duck_rows = duck(data_dir, sql)
    columns = list(columns or spark_df.columns)
    index = [cols.index(c) for c in columns]
    left = sorted(rows_of(spark_df, columns), key=_sort_key)
    right = sorted(
        (tuple(_norm(r[i]) for i in index) for r in duck_rows), key=_sort_key
    )
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = []
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
