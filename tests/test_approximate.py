"""Approximate queries stay within their error bounds of the exact answer."""

from __future__ import annotations

import math

import pytest

from shoplens.plans import orders as plans
from shoplens.plans.sqlparts import latest_orders_cte
from tests.conftest import data_root
from tests.oracle import duck_rows


def _within(estimate: int, exact: int, tolerance: float = 0.05) -> bool:
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_summary_counts(spark, folder_name):
    folder = f"{data_root()}/{folder_name}"
    row = plans.approx_summary_counts(spark, folder).collect()
    assert len(row) == 1
    exact = duck_rows(
        folder,
        "SELECT (SELECT count(DISTINCT country) FROM customers), (SELECT count(DISTINCT category) FROM products),"
        " (SELECT count(DISTINCT customer_id) FROM customers), (SELECT count(DISTINCT product_id) FROM products)",
    )[0]
    for estimate, truth in zip(row[0], exact):
        assert _within(estimate, truth), (estimate, truth)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_monthly_buyers(spark, folder_name):
    folder = f"{data_root()}/{folder_name}"
    got = {r.month: r.buyers for r in plans.approx_monthly_buyers(spark, folder).collect()}
    exact = dict(
        duck_rows(
            folder,
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) FROM shop_orders"
            " WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1",
        )
    )
    assert set(got) == set(exact)
    for month, truth in exact.items():
        assert _within(got[month], truth), (month, got[month], truth)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_order_amount_quantiles(spark, folder_name):
    folder = f"{data_root()}/{folder_name}"
    rows = plans.approx_order_amount_quantiles(spark, folder).collect()
    values = {}
    for currency, amount in duck_rows(
        folder,
        f"WITH {latest_orders_cte()} SELECT currency, total_amount FROM current_orders WHERE total_amount IS NOT NULL",
    ):
        values.setdefault(currency, []).append(amount)
    assert {r.currency for r in rows} == set(values)
    for r in rows:
        group = sorted(values[r.currency])
        n = len(group)
        assert r.order_count == n
        for q, answer in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == answer]
            assert ranks, f"{answer} is not a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 0), (r.currency, q, answer)
