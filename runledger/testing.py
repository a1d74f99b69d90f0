"""Helpers to compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("runs", "evaluations", "latest_experiments", "ticket_evaluations", "target_dates")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str):
    """Run reference SQL in DuckDB over the Parquet tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, ref_rows, digits: int = 9, show: int = 5) -> str:
    a, b = normalize(spark_rows, digits), normalize(ref_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )
