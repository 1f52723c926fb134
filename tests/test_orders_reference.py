"""Order, order-line and quality queries against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import orders as plans
from tests.conftest import data_root
from tests.oracle import compare

CASES = [
    ("orders_latest_state", False),
    ("order_version_history", False),
    ("products_bought_together", False),
    ("fulfilment_times", False),
    ("order_book_by_month", False),
    ("customer_current_view", False),
    ("product_current_view", False),
    ("order_total_reconciliation", False),
    ("orphan_order_items", False),
    ("orphan_orders", False),
    ("order_items_quality", False),
    ("orders_quality", False),
    ("duplicate_ids", False),
    ("repeat_customer_rate", True),
    ("registration_cohort_orders", True),
    ("return_rate_by_category", True),
    ("discount_by_category", True),
    ("monthly_order_revenue", True),
    ("revenue_by_country_month", True),
    ("payment_method_mix", True),
    ("order_status_breakdown", True),
    ("customer_order_summary", False),
    ("segment_revenue", True),
    ("product_sales_summary", False),
    ("category_sales", True),
    ("segment_category_sales", False),
    ("top_products_by_units", True),
    ("monthly_active_buyers", True),
    ("product_monthly_units", False),
    ("order_line_gap", True),
    ("customer_lifetime_value", False),
]


@pytest.mark.parametrize("name,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_reference(spark, folder_name, name, ordered):
    query = getattr(plans, name)
    sql = getattr(plans, f"{name.upper()}_SQL")
    compare(spark, f"{data_root()}/{folder_name}", query, sql, ordered=ordered)
