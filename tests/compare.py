"""Helpers to compare Spark results with DuckDB SQL over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEEDS = ("policyholders", "policies", "claims", "payouts", "iot_telematics")


def run_duckdb(sql: str, raw_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{raw_dir}/{feed}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 4))) for v in row)


def rows_match(s_rows, d_rows, rel: float = 1e-9) -> bool:
    """Multiset equality, floats compared with a relative tolerance."""
    if len(s_rows) != len(d_rows):
        return False
    a = sorted((tuple(_norm(v, 17) for v in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(v, 17) for v in r) for r in d_rows), key=_sort_key)
    return all(_close(x, y, rel) for x, y in zip(a, b))


def diff(spark_df, sql: str, raw_dir: str, digits: int = 6, limit: int = 5) -> str:
    """Empty string when equal as multisets; else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = run_duckdb(sql, raw_dir)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    if rows_match(s_rows, d_rows):
        return ""
    a, b = multiset(s_rows, digits), multiset(d_rows, digits)
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
