"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("quote_pages", "ticks", "minute_bars", "five_minute_bars", "symbols", "trading_sessions", "pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def same_rows(got, want, ordered: bool = False) -> bool:
    got, want = rows(got), rows(want)
    if ordered:
        return got == want
    return sorted(got, key=_key) == sorted(want, key=_key)
