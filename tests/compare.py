"""Order-insensitive row comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def register_views(con, tables_dir: str, names=("ev_raw", "stage_files", "run_audit_log", "dq_metric_log", "refresh_log")):
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
