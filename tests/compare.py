"""Comparing a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "order_headers",
    "products",
    "sellers",
    "product_category_name_translation",
)


def duckdb_rows(source_dir: str, sql: str, tables: tuple[str, ...] = RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        path = Path(source_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", "") for v in row)


def assert_same_rows(df: DataFrame, columns: list[str], expected: list[tuple], ordered: bool = False) -> None:
    assert df.columns == columns, (df.columns, columns)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
