"""Comparison of a Spark query with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = [
    "cadastro_versions",
    "cadastro_csv",
    "cliente_silver",
    "cliente_snapshot",
    "cliente_cdc",
    "cliente_lojas",
    "perfil_colunas",
    "perfil_paises",
]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, rows_of(cur.fetchall())


def compare(df, tables_dir: str, sql: str) -> list[str]:
    """Problems found (empty when the query equals the SQL as a multiset)."""
    columns, expected = duckdb_rows(tables_dir, sql)
    got = rows_of(df.collect())
    problems = []
    if list(df.columns) != columns:
        problems.append(f"columns {df.columns} != {columns}")
    if got != expected:
        missing = expected - got
        extra = got - expected
        problems.append(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
            f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
        )
    return problems
