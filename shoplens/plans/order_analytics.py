"""The order analytics as one batch job over materialized current state.

Each order analytic starts from the collapsed order feed, and several also
need the current customer or product record. Computing those collapses once
per query repeats the largest shuffle of the day for every report. This job
writes the current orders and both current views once, as Parquet tables in
its output folder (which also cuts their lineage, so a lost executor never
re-runs the collapse), then computes every analytic from those tables
concurrently and stores each under its own folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import current as cur
from shoplens.operators import orders, sales
from shoplens.plans import orders as order_plans
from shoplens.schemas import CUSTOMERS, ORDERS, PRODUCTS
from shoplens.session import new_run_folder
from shoplens.sources import raw

SUITE_SCHEMA = "report_name string, row_count bigint"

# Analytic name -> function of (current orders, customer view, product view, customers, order lines).
ANALYTICS = {
    "monthly_order_revenue": lambda o, cv, pv, c, i: orders.monthly_order_revenue(o),
    "revenue_by_country_month": lambda o, cv, pv, c, i: orders.revenue_by_country_month(o),
    "payment_method_mix": lambda o, cv, pv, c, i: orders.payment_method_mix(o),
    "order_status_breakdown": lambda o, cv, pv, c, i: orders.order_status_breakdown(o),
    "customer_order_summary": lambda o, cv, pv, c, i: orders.customer_order_summary(o),
    "monthly_active_buyers": lambda o, cv, pv, c, i: orders.monthly_active_buyers(o),
    "segment_revenue": lambda o, cv, pv, c, i: orders.segment_revenue(o, cv),
    "repeat_customer_rate": lambda o, cv, pv, c, i: orders.repeat_customer_rate(o, cv),
    "registration_cohort_orders": lambda o, cv, pv, c, i: orders.registration_cohort_orders(o, cv),
    "orphan_orders": lambda o, cv, pv, c, i: orders.orphan_orders(o, c),
    "order_total_reconciliation": lambda o, cv, pv, c, i: orders.order_total_reconciliation(o, i),
    "product_sales_summary": lambda o, cv, pv, c, i: sales.product_sales_summary(i, o),
    "category_sales": lambda o, cv, pv, c, i: sales.category_sales(i, o, pv),
    "segment_category_sales": lambda o, cv, pv, c, i: sales.segment_category_sales(i, o, cv, pv),
    "return_rate_by_category": lambda o, cv, pv, c, i: sales.return_rate_by_category(i, o, pv),
}


def order_analytics_suite(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    order_items: DataFrame,
    out: str,
) -> DataFrame:
    """Materializes current state under ``out``, stores every analytic there, and returns
    the rows stored per analytic."""
    out = out.rstrip("/")
    states = {
        "current_orders": (cur.orders_latest_state(shop_orders), ORDERS),
        "customer_view": (cur.customer_current_view(customers), CUSTOMERS),
        "product_view": (cur.product_current_view(products), PRODUCTS),
    }
    for name, (frame, _) in states.items():
        frame.write.mode("errorifexists").parquet(f"{out}/{name}")
    # Joins shuffle them: Spark guesses their size from compressed files, and the analytics that
    # run together would each send millions of rows through the driver for a broadcast.
    current_orders, customer_view, product_view = (
        spark.read.schema(layout.struct()).parquet(f"{out}/{name}").hint("merge") for name, (_, layout) in states.items()
    )

    def store(item) -> tuple[str, int]:
        name, build = item
        path = f"{out}/{name}"
        build(current_orders, customer_view, product_view, customers, order_items).write.mode(
            "errorifexists"
        ).parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(store, ANALYTICS.items()))
    return spark.createDataFrame(counts, SUITE_SCHEMA)


def run_order_analytics_suite(spark: SparkSession, folder: str) -> DataFrame:
    return order_analytics_suite(
        spark,
        raw.customers(spark, folder),
        raw.products(spark, folder),
        raw.shop_orders(spark, folder),
        raw.order_items(spark, folder),
        new_run_folder(spark, "order_analytics_suite"),
    )


ORDER_ANALYTICS_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({getattr(order_plans, name.upper() + '_SQL')})) AS row_count"
    for name in ANALYTICS
)
