"""The eight reports against their reference SQL, on clean-ish and odd data."""

from __future__ import annotations

import pytest

from shoplens.plans import reports as plans
from tests.oracle import compare

CASES = [
    (plans.customer_profile, plans.CUSTOMER_PROFILE_SQL, False),
    (plans.product_profile, plans.PRODUCT_PROFILE_SQL, False),
    (plans.customer_segmentation, plans.CUSTOMER_SEGMENTATION_SQL, True),
    (plans.category_inventory, plans.CATEGORY_INVENTORY_SQL, True),
    (plans.segment_category_matrix, plans.SEGMENT_CATEGORY_MATRIX_SQL, True),
    (plans.monthly_trends, plans.MONTHLY_TRENDS_SQL, False),
    (plans.data_quality, plans.DATA_QUALITY_SQL, False),
    (plans.data_quality_metrics, plans.DATA_QUALITY_METRICS_SQL, False),
    (plans.summary_report, plans.SUMMARY_REPORT_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_matches_reference(spark, folder_name, query, sql, ordered):
    from tests.conftest import data_root

    compare(spark, f"{data_root()}/{folder_name}", query, sql, ordered=ordered)


def test_monthly_trends_order_and_null_months(spark, odd_dir):
    rows = plans.monthly_trends(spark, odd_dir).collect()
    months = [r.month for r in rows]
    non_null = [m for m in months if m is not None]
    assert non_null == sorted(non_null)
    assert months[: len(non_null)] == non_null, "NULL months come last"
    assert sum(1 for m in months if m is None) <= 2


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["brand_inventory", "stale_inventory"])
def test_inventory_matches_reference(spark, folder_name, name):
    from shoplens.plans import inventory as inventory_plans
    from tests.conftest import data_root

    query = getattr(inventory_plans, name)
    sql = getattr(inventory_plans, f"{name.upper()}_SQL")
    compare(spark, f"{data_root()}/{folder_name}", query, sql, ordered=True)
