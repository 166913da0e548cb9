"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "loan_portfolio",
    "loan_positions",
    "collections",
    "profit_loss",
    "risk_metrics",
    "rate_anchors",
    "portfolio_csv_lines",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, ordered=False):
    """Human-readable differences, or '' when the row multisets match."""
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = sql_rows if ordered else sorted(sql_rows, key=_key)
    if a == b:
        return ""
    out = [f"spark {len(a)} rows, sql {len(b)} rows"]
    sa, sb = set(a), set(b)
    out += [f"  only spark: {r}" for r in list(sa - sb)[:5]]
    out += [f"  only sql:   {r}" for r in list(sb - sa)[:5]]
    if sa == sb:
        out.append("  same rows, different order or multiplicity")
    return "\n".join(out)
