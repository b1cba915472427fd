"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("security_logs", "order_feed", "pipeline_logs", "admin_events", "api_token_events",
          "warehouse_exports", "query_history", "playbooks")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns matched by name), else a short report."""
    cols, want = duck_rows(con, sql)
    got_df = df.select(*cols)
    got = spark_rows(got_df)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return None
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return (f"spark {len(got)} rows, duckdb {len(want)} rows\n extra: {extra}\n"
            f" missing: {missing}")
