"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("fx_quotes", "quote_lines", "quote_feed", "windowed_lines", "events")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def _close(a, b, rel) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, float_key: bool = True) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"

    def key(row):
        # Exact columns order the rows first; floats, rounded, only break ties,
        # so rows whose means differ in the last bits still pair up.
        exact = tuple(v for v in row if not isinstance(v, float))
        rough = tuple(round(v, 6) for v in row if isinstance(v, float) and float_key)
        return (_sort_key(exact), _sort_key(rough))

    a, b = sorted(left, key=key), sorted(right, key=key)
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return f"first difference: {x} != {y}"
    return None
