"""Physical plans: scans read only needed columns, and no query evaluates Python."""

from __future__ import annotations

import re

import pytest

from shoplens.plans import inventory, orders, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = {
    **{name: getattr(reports, name) for name in (
        "customer_profile", "product_profile", "customer_segmentation", "category_inventory",
        "segment_category_matrix", "monthly_trends", "data_quality", "summary_report",
    )},
    **{name: getattr(orders, name) for name in (
        "orders_latest_state", "order_total_reconciliation", "orphan_order_items", "orphan_orders",
        "orders_quality", "duplicate_ids", "segment_category_sales", "product_sales_summary",
        "monthly_active_buyers", "top_products_by_units", "approx_order_amount_quantiles",
    )},
    "stale_inventory": inventory.stale_inventory,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_in_plans(spark, sf0001, name):
    plan = plan_text(QUERIES[name](spark, sf0001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.customer_segmentation(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<country:string,is_active:boolean,customer_segment:string>"]
    plan = plan_text(orders.top_products_by_units(spark, sf0001))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<product_id:bigint,quantity:int>"]


def test_order_feed_collapse_shuffles_only_needed_columns(spark, sf0001):
    plan = plan_text(orders.monthly_order_revenue(spark, sf0001))
    shuffled = plan[plan.index("partial_max(") :].split("\n")[0]
    assert "customer_id, customer_id#" in shuffled
    assert "shipping_address, shipping_address#" not in shuffled


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(orders.discount_by_category(spark, sf0001))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_aggregates_reduce_before_the_shuffle(spark, sf0001):
    plan = plan_text(orders.product_monthly_units(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan
