"""Run one query or job over a landing folder from the command line.

    python -m shoplens QUERY LANDING_FOLDER [--output PATH] [--warehouse PATH] [--master URL] [--show N]

With ``--output`` the result is written there as Parquet (the folder must not
exist); otherwise the first ``--show`` rows are printed. Jobs that write keep
their own files under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from shoplens.plans import (
    inventory,
    lasting_warehouse,
    loading,
    marts,
    memory_reports,
    order_analytics,
    orders,
    partitions,
    report_jobs,
    reports,
)
from shoplens.session import build_session

COMMANDS = {
    "customer_profile": reports.customer_profile,
    "product_profile": reports.product_profile,
    "customer_segmentation": reports.customer_segmentation,
    "category_inventory": reports.category_inventory,
    "segment_category_matrix": reports.segment_category_matrix,
    "monthly_trends": reports.monthly_trends,
    "data_quality": reports.data_quality,
    "data_quality_metrics": reports.data_quality_metrics,
    "summary_report": reports.summary_report,
    "orders_latest_state": orders.orders_latest_state,
    "order_version_history": orders.order_version_history,
    "products_bought_together": orders.products_bought_together,
    "customer_current_view": orders.customer_current_view,
    "product_current_view": orders.product_current_view,
    "order_total_reconciliation": orders.order_total_reconciliation,
    "orphan_order_items": orders.orphan_order_items,
    "orphan_orders": orders.orphan_orders,
    "order_items_quality": orders.order_items_quality,
    "orders_quality": orders.orders_quality,
    "duplicate_ids": orders.duplicate_ids,
    "repeat_customer_rate": orders.repeat_customer_rate,
    "registration_cohort_orders": orders.registration_cohort_orders,
    "return_rate_by_category": orders.return_rate_by_category,
    "discount_by_category": orders.discount_by_category,
    "monthly_order_revenue": orders.monthly_order_revenue,
    "revenue_by_country_month": orders.revenue_by_country_month,
    "payment_method_mix": orders.payment_method_mix,
    "order_status_breakdown": orders.order_status_breakdown,
    "customer_order_summary": orders.customer_order_summary,
    "segment_revenue": orders.segment_revenue,
    "product_sales_summary": orders.product_sales_summary,
    "category_sales": orders.category_sales,
    "segment_category_sales": orders.segment_category_sales,
    "top_products_by_units": orders.top_products_by_units,
    "monthly_active_buyers": orders.monthly_active_buyers,
    "product_monthly_units": orders.product_monthly_units,
    "order_line_gap": orders.order_line_gap,
    "customer_lifetime_value": orders.customer_lifetime_value,
    "approx_summary_counts": orders.approx_summary_counts,
    "approx_monthly_buyers": orders.approx_monthly_buyers,
    "approx_order_amount_quantiles": orders.approx_order_amount_quantiles,
    "brand_inventory": inventory.brand_inventory,
    "stale_inventory": inventory.stale_inventory,
    "load_warehouse": loading.run_load_warehouse,
    "load_warehouse_overwrite": loading.run_load_warehouse_overwrite,
    "ingest_customers": loading.run_ingest_customers,
    "ingest_products": loading.run_ingest_products,
    "ingest_shop_orders": loading.run_ingest_shop_orders,
    "verified_load": loading.run_verified_load,
    "catalog_inventory": loading.run_catalog_inventory,
    "report_suite": report_jobs.run_report_suite,
    "report_suite_rerun": report_jobs.run_report_suite_rerun,
    "export_reports": report_jobs.run_export_reports,
    "partition_customers": partitions.partition_customers,
    "partition_products": partitions.partition_products,
    "partition_orders": partitions.partition_orders,
    "partition_order_items": partitions.partition_order_items,
    "pruned_orders_read": partitions.run_pruned_orders_read,
    "memory_table": memory_reports.run_memory_table,
    "fulfilment_times": orders.fulfilment_times,
    "order_book_by_month": orders.order_book_by_month,
    "category_demand_forecast": marts.category_demand_forecast,
    "order_analytics_suite": order_analytics.run_order_analytics_suite,
}

# Jobs on a warehouse that stays where --warehouse says.
WAREHOUSE_COMMANDS = {
    "load_partitioned_warehouse": lasting_warehouse.run_load_partitioned_warehouse,
    "reports_from_warehouse": lasting_warehouse.run_reports_from_warehouse,
    "sales_mart": marts.sales_mart,
    "standardize_values": marts.standardize_values,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(COMMANDS | WAREHOUSE_COMMANDS))
    parser.add_argument("folder", help="landing folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse, for jobs that keep one")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.warehouse and args.query not in WAREHOUSE_COMMANDS:
        parser.error(f"{args.query} keeps no warehouse")
    spark = build_session(args.master)
    if args.query in WAREHOUSE_COMMANDS:
        result = WAREHOUSE_COMMANDS[args.query](spark, args.folder, args.warehouse)
    else:
        result = COMMANDS[args.query](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
