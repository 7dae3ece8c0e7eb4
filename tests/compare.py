"""Compare a Spark DataFrame with the result of expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "accounts", "contacts", "leads", "campaigns", "campaign_members", "opportunities",
    "subscriptions", "invoices", "product_companies", "product_users", "product_events", "tickets",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows, columns):
    out = [tuple(_norm(r[i]) for i in range(len(columns))) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return a list of differences (empty when equal as multisets of rows)."""
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        problems.append(f"columns differ: {got_cols} vs {want_cols}")
        return problems
    got_rows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got = [tuple(_norm(x) for x in r) for r in got_rows]
        want = [tuple(_norm(x) for x in r) for r in want_rows]
    else:
        got = normalise(got_rows, got_cols)
        want = normalise(want_rows, want_cols)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    from collections import Counter

    got_c, want_c = Counter(got), Counter(want)
    missing = list((want_c - got_c).elements())
    extra = list((got_c - want_c).elements())
    if missing or extra:
        problems.append(f"{len(missing)} expected rows missing, e.g. {missing[:2]}")
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:2]}")
    return problems
