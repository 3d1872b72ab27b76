"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("shipments", "po_lines", "po_links", "freight_orders", "cost_items", "tracker", "date_changes",
          "ledger_entries", "invoices", "journal", "manager_changes", "fx_rates", "carriers", "transit_targets",
          "customs_declarations", "sla_rules")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, float):
        return None if math.isnan(v) else ("num", round(v, 9))
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    cols = spark_df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return f"columns missing in SQL: {missing}"
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
    if got == want:
        return None
    extra, lacking = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())}; only in Spark: {list(extra.items())[:limit]}; "
            f"only in SQL: {list(lacking.items())[:limit]}")
