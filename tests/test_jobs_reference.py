"""Loading, partitioning, report-store and merge jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import loading, orders, partitions, report_jobs
from tests.conftest import data_root
from tests.oracle import compare

CASES = [
    ("load_warehouse", loading.run_load_warehouse, loading.LOAD_WAREHOUSE_SQL),
    ("load_warehouse_overwrite", loading.run_load_warehouse_overwrite, loading.LOAD_WAREHOUSE_OVERWRITE_SQL),
    ("catalog_inventory", loading.run_catalog_inventory, loading.CATALOG_INVENTORY_SQL),
    ("ingest_customers", loading.run_ingest_customers, loading.INGEST_CUSTOMERS_SQL),
    ("ingest_products", loading.run_ingest_products, loading.INGEST_PRODUCTS_SQL),
    ("ingest_shop_orders", loading.run_ingest_shop_orders, loading.INGEST_SHOP_ORDERS_SQL),
    ("verified_load", loading.run_verified_load, loading.VERIFIED_LOAD_SQL),
    ("partition_customers", partitions.partition_customers, partitions.PARTITION_CUSTOMERS_SQL),
    ("partition_products", partitions.partition_products, partitions.PARTITION_PRODUCTS_SQL),
    ("partition_orders", partitions.partition_orders, partitions.PARTITION_ORDERS_SQL),
    ("partition_order_items", partitions.partition_order_items, partitions.PARTITION_ORDER_ITEMS_SQL),
    ("pruned_orders_read", partitions.run_pruned_orders_read, partitions.PRUNED_ORDERS_READ_SQL),
    ("report_suite", report_jobs.run_report_suite, report_jobs.REPORT_SUITE_SQL),
    ("report_suite_rerun", report_jobs.run_report_suite_rerun, report_jobs.REPORT_SUITE_RERUN_SQL),
    ("export_reports", report_jobs.run_export_reports, report_jobs.EXPORT_REPORTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference(spark, folder_name, name, query, sql):
    compare(spark, f"{data_root()}/{folder_name}", query, sql)


def test_runs_leave_no_catalog_entries(spark, sf0001):
    before = {d.name for d in spark.catalog.listDatabases()}
    loading.run_load_warehouse(spark, sf0001).collect()
    partitions.partition_order_items(spark, sf0001).collect()
    assert {d.name for d in spark.catalog.listDatabases()} == before


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_order_analytics_suite_matches_reference(spark, folder_name):
    from shoplens.plans import order_analytics

    compare(
        spark,
        f"{data_root()}/{folder_name}",
        order_analytics.run_order_analytics_suite,
        order_analytics.ORDER_ANALYTICS_SUITE_SQL,
    )


def test_order_analytics_suite_stores_exact_results(spark, sf001, scratch):
    from shoplens.plans import order_analytics
    from shoplens.sources import raw
    from tests.oracle import assert_same_rows, duck_rows

    order_analytics.order_analytics_suite(
        spark,
        raw.customers(spark, sf001),
        raw.products(spark, sf001),
        raw.shop_orders(spark, sf001),
        raw.order_items(spark, sf001),
        f"{scratch}/suite",
    ).collect()
    for name in ("segment_category_sales", "orphan_orders", "monthly_active_buyers"):
        stored = spark.read.parquet(f"{scratch}/suite/{name}").collect()
        assert_same_rows(stored, duck_rows(sf001, getattr(orders, f"{name.upper()}_SQL")))
