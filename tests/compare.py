"""Helpers to compare a Spark result with DuckDB reference SQL over the same source files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("taxi_trips", "taxi_trips_legacy", "weather_payloads", "ingest_log", "landed_files")


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in (table for table in SOURCE_TABLES if table in sql):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 15) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 15, show: int = 5) -> str | None:
    """None when both sides hold the same rows (doubles to ``digits`` significant digits)."""
    a, b = multiset(spark_rows, digits), multiset(ref_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
