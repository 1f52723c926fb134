"""Stale stock on built rows: window edges, NULL times, unavailable and empty stock."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators.inventory import stale_inventory
from shoplens.schemas import ORDER_ITEMS, PRODUCTS

T = dt.datetime
AS_OF = T(2025, 9, 1)


def product(pid, available, stock, price="2.00"):
    # Made-up catalog rows.
    return (pid, None, "Tools", None, "A", Decimal(price), None, None, None, None, None, None, None, available, stock,
            None, None)


def line(pid, created):
    # A made-up order line of product ``pid`` created at ``created``.
    return (1, 1, pid, 1, Decimal("2.00"), Decimal("2.00"), None, created)


def test_stale_inventory_edges(spark):
    products = spark.createDataFrame(
        [product(1, True, 5), product(2, True, 5), product(3, True, 5), product(4, False, 5), product(5, True, 0),
         product(6, True, 5, "3.00"), product(7, True, 1)],
        PRODUCTS.struct(),
    )
    lines = spark.createDataFrame(
        [
            line(1, T(2025, 6, 3)),   # exactly at the window start: recent, not stale
            line(2, T(2025, 6, 2, 23, 59)),  # just before the window: stale
            line(3, T(2025, 9, 1)),   # at the run instant: not before it, so never sold
            line(7, None),            # unknown time: not a sale before the run instant
            line(None, T(2025, 8, 1)),
        ],
        ORDER_ITEMS.struct(),
    )
    got = [(r.product_id, r.stock_value, r.last_sold_at) for r in stale_inventory(products, lines, AS_OF).collect()]
    assert got == [
        (6, Decimal("15.00"), None),
        (2, Decimal("10.00"), T(2025, 6, 2, 23, 59)),
        (3, Decimal("10.00"), None),
        (7, Decimal("2.00"), None),
    ]
