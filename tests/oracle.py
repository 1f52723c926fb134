"""Comparing a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ("customers", "products", "shop_orders", "order_items", "smoke_rows", "shipments")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = f"{folder}/{table}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def canon(value):
    if isinstance(value, Decimal):
        return ("d", str(value.quantize(Decimal("0.000001"))))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    if value is None:
        return ("n", "")
    return ("s", str(value))


def canon_rows(rows) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in rows]


def assert_same_rows(spark_rows, duck, ordered: bool = False) -> None:
    left = canon_rows(spark_rows)
    right = canon_rows(duck)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if ordered:
        mismatches = [(i, a, b) for i, (a, b) in enumerate(zip(left, right)) if a != b]
        assert not mismatches, f"first ordered mismatches: {mismatches[:3]}"
    else:
        ls, rs = sorted(left), sorted(right)
        mismatches = [(a, b) for a, b in zip(ls, rs) if a != b]
        assert not mismatches, f"first mismatches: {mismatches[:3]}"


def compare(spark, folder: str, query, sql: str, ordered: bool = False) -> list:
    """Runs ``query(spark, folder)`` and the reference SQL; asserts equal rows and returns Spark's."""
    rows = query(spark, folder).collect()
    assert_same_rows(rows, duck_rows(folder, sql), ordered=ordered)
    return rows
