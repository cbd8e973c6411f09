"""Helpers: run expected-result SQL with DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("road_links", "trajectory_log", "position_messages", "stored_positions", "stored_link_stats")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, int):
        return float(v) + 0.0
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def sql_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"expected-result SQL lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in query ({sum((a - b).values())}): {only_a}\nonly in expected ({sum((b - a).values())}): {only_b}"


def coarse(rows: Counter, digits: int = 6) -> Counter:
    """The same rows with floats kept to fewer significant digits (for last-bit noise)."""
    out = Counter()
    for row, n in rows.items():
        out[tuple(_norm(v, digits) for v in row)] += n
    return out


def same(a: Counter, b: Counter) -> bool:
    """Equal as multisets, allowing floating-point noise beyond six significant digits."""
    return a == b or coarse(a) == coarse(b)
