"""Run a plain-SQL statement on DuckDB over the same parquet tables and compare."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("sales_report", "flat_sales", "usd_invoices", "fx_rates", "product_costs")


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(rows, digits=10):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, base, sql, digits=10):
    """Spark result and DuckDB result hold the same multiset of rows."""
    cols, drows = duckdb_rows(base, sql)
    srows = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalised(srows, digits), normalised(drows, digits)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in DuckDB\n"
            f"spark: {only_s}\nduckdb: {only_d}"
        )
    return len(srows)
