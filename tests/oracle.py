"""Run reference SQL in DuckDB over the input tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("tax_filings", "filing_corrections", "kpi_catalog", "sectors", "arc_rules")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp(), 3) if v.tzinfo else round(v.replace(tzinfo=__import__("datetime").timezone.utc).timestamp(), 3)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_rows, duck_rows, digits: int = 12):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark     {x}\n reference {y}"
