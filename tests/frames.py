"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from paysift.sources.tables import TABLES, table_path


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(v):
    """Comparable form: integral numbers exact, other floats kept for tolerance matching."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat(sep=" ") if isinstance(v, datetime.datetime) else v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    return v


def _coarse(v, numbers: tuple = (float,)):
    """Grouping key: exact values with the given numeric types masked."""
    if isinstance(v, numbers) and not isinstance(v, bool):
        return "<number>"
    if isinstance(v, tuple):
        return tuple(_coarse(x, numbers) for x in v)
    return v


def _match(a: list[tuple], b: list[tuple], numbers: tuple) -> tuple[list[tuple], list[tuple]]:
    groups: dict = {}
    for row in sorted(b, key=repr):
        groups.setdefault(_coarse(row, numbers), []).append(row)
    unmatched = []
    for row in sorted(a, key=repr):
        bucket = groups.get(_coarse(row, numbers), [])
        hit = next((i for i, other in enumerate(bucket) if _close(row, other)), None)
        if hit is None:
            unmatched.append(row)
        else:
            bucket.pop(hit)
    return unmatched, [row for bucket in groups.values() for row in bucket]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duckdb_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets of rows; numbers match within a relative 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    unmatched, leftover = _match(a, b, (float,))
    if unmatched or leftover:
        unmatched, leftover = _match(unmatched, leftover, (int, float))
    if not unmatched and not leftover:
        return True, ""
    return False, f"{len(a)} vs {len(b)} rows; only spark: {unmatched[:5]}; only duckdb: {leftover[:5]}"
