"""Compare a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "bar_requests",
    "landed_bodies",
    "stored_bars",
    "archived_bars",
    "month_progress",
    "upload_attempts",
    "collection_runs",
    "tracked_assets",
    "watchlist",
    "store_listing",
    "trade_ticks",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def compare(df, con, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets (after dropping ``ignore`` columns), else a short report."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} sql={dcols}"
    if ignore:
        keep = [i for i, c in enumerate(scols) if c not in ignore]
        srows = Counter(tuple(r[i] for i in keep) for r in srows.elements())
        drows = Counter(tuple(r[i] for i in keep) for r in drows.elements())
    if srows == drows:
        return None
    extra = list((srows - drows).elements())[:3]
    missing = list((drows - srows).elements())[:3]
    return (
        f"rows differ: spark={sum(srows.values())} sql={sum(drows.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
