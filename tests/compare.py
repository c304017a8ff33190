"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = ("case_party", "case_party_backup", "alert_messages", "case_messages", "job_execution",
          "processing_information", "party_live", "party_dim", "case_x_party",
          "report_live", "report_version", "report_attribute", "report_comment")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, sort_lists: bool = False, as_json: bool = False):
    if v is None:
        return None
    if as_json and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), sort_lists)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, sort_lists)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        items = [norm(x, sort_lists) for x in v]
        if sort_lists:
            items = sorted(items, key=lambda x: (x is not None, repr(x)))
        return tuple(items)
    return v


def spark_rows(df, sort_lists=False, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[c], sort_lists, c in json_cols) for c in cols))
    return Counter(out)


def duck_rows(con, sql, sort_lists=False, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(norm(v, sort_lists, c in json_cols) for c, v in zip(cols, r)))
    return Counter(out)


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
