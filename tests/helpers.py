"""Comparison helpers: Spark results against DuckDB reference SQL on the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from saleslane.operators.versions import current_transactions, parsed_with_envelope
from saleslane.plans.tables import messages

RAW_TABLES = ["tx_messages", "tx_documents", "customer_profiles", "disputes", "delivery_reports", "producer_runs"]


def duck(spark, folder: str):
    """DuckDB connection with the raw tables plus Spark-parsed views of the topic."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    msgs = messages(spark, folder)
    cur = current_transactions(msgs).toArrow()
    parsed = parsed_with_envelope(msgs).toArrow()
    con.register("current_transactions", cur)
    con.register("parsed_messages", parsed)
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("o", v)


def _key(row):
    def sortable(kind, value):
        if kind == "f" and value is not None:
            return math.inf if math.isnan(value) else round(value, 6)
        return "" if value is None else str(value)

    return tuple((kind, sortable(kind, value)) for kind, value in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None, rel: float = 1e-9):
    """Multiset equality of rows, floats within a relative tolerance."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    rel_ = con.sql(sql)
    names = [d[0] for d in rel_.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel_.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n got  {g}\n want {w}"
