"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

INPUT_TABLES = ["order_changes", "change_appends", "raw_change_lines", "change_batches", "dw_customer", "dw_product",
                "dw_date", "dw_order", "dw_audit", "customer", "part", "orders", "lineitem"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        # Sums of doubles depend on the order of their terms in the last digits.
        return format(Decimal(f"{v:.12g}").normalize(), "f") if v != 0 else "0"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return str(v)


def rows_of_spark(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql: str, columns=None) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in data)


def assert_same(spark_df, con, sql: str, columns=None, label: str = "") -> None:
    cols = columns or spark_df.columns
    got = rows_of_spark(spark_df, cols)
    want = rows_of_sql(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"  columns {cols}\n  unexpected {extra}\n  missing {missing}")
