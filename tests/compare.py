"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

MAIL_TABLES = [
    "mail_messages",
    "mail_folders",
    "watched_folders",
    "email_store",
    "response_store",
    "shipment_sheet",
    "triage_log",
    "domain_reviews",
    "model_outputs",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MAIL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # doubles must agree exactly: both engines compute them with the same operations
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a description."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark={df.columns} sql={cols}"
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    if got_s == exp_s:
        return None
    gs, es = set(got_s), set(exp_s)
    only_g = [r for r in got_s if r not in es][:limit]
    only_e = [r for r in exp_s if r not in gs][:limit]
    return f"rows spark={len(got)} sql={len(expected)}; only spark: {only_g}; only sql: {only_e}"
