"""Runnable partitioned writes and the pruned read of the orders folder.

Each run writes into a fresh folder under the shared checkpoint folder and
registers the table and its partitions in a namespace that exists only for
the run. The returned rows are read from the written folder, which stays
after the catalog entry is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_run_folder
from shoplens.sources import catalog, raw
from shoplens.sources.partitioned import (
    CUSTOMERS_BY_COUNTRY_MONTH,
    ORDER_ITEMS_BY_MONTH,
    ORDERS_BY_MONTH_COUNTRY,
    PRODUCTS_BY_CATEGORY_MONTH,
    PartitionSpec,
    folder_partition_counts,
    read_partitioned,
    read_partitioned_folder,
    write_partitioned,
)


def month_country_filter(month: dt.date, country: str):
    return (F.col("order_month") == F.lit(month)) & (F.col("shipping_country") == F.lit(country))


def pruned_orders_read(spark: SparkSession, table: str, month: dt.date, country: str) -> DataFrame:
    """Rows of one order month and one shipping country, read from that partition only."""
    return read_partitioned(spark, table, ORDERS_BY_MONTH_COUNTRY, month_country_filter(month, country))


def _in_scratch(spark: SparkSession, label: str, raw_name: str, folder: str, spec: PartitionSpec, result):
    root = new_run_folder(spark, label)
    location = f"{root}/{raw_name}"
    with catalog.scratch_namespace(spark, "analytics", f"{root}/catalog/analytics.db") as namespace:
        table = f"{namespace}.{raw_name}_partitioned"
        write_partitioned(spark, raw.read_raw(spark, folder, raw_name), spec, table, location)
    return result(location)


def _partition_run(spark: SparkSession, folder: str, label: str, raw_name: str, spec: PartitionSpec) -> DataFrame:
    return _in_scratch(spark, label, raw_name, folder, spec, lambda path: folder_partition_counts(spark, path, spec))


def partition_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _partition_run(spark, folder, "partition_customers", "customers", CUSTOMERS_BY_COUNTRY_MONTH)


def partition_products(spark: SparkSession, folder: str) -> DataFrame:
    return _partition_run(spark, folder, "partition_products", "products", PRODUCTS_BY_CATEGORY_MONTH)


def partition_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _partition_run(spark, folder, "partition_orders", "shop_orders", ORDERS_BY_MONTH_COUNTRY)


def partition_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _partition_run(spark, folder, "partition_order_items", "order_items", ORDER_ITEMS_BY_MONTH)


# The month and shipping country read by the runnable pruned read.
PRUNED_MONTH = dt.date(2024, 11, 1)
PRUNED_COUNTRY = "Germany"


def run_pruned_orders_read(spark: SparkSession, folder: str) -> DataFrame:
    return _in_scratch(
        spark,
        "pruned_orders_read",
        "shop_orders",
        folder,
        ORDERS_BY_MONTH_COUNTRY,
        lambda path: read_partitioned_folder(
            spark, path, ORDERS_BY_MONTH_COUNTRY, month_country_filter(PRUNED_MONTH, PRUNED_COUNTRY)
        ),
    )


def _partition_count_sql(table: str, key_exprs: list[str], reject: list[str]) -> str:
    keys = ", ".join(key_exprs)
    where = " AND ".join(f"({c} IS NULL OR {c} <> '')" for c in reject) or "TRUE"
    return f"SELECT {keys}, count(*) AS row_count FROM {table} WHERE {where} GROUP BY ALL"


PARTITION_CUSTOMERS_SQL = _partition_count_sql(
    "customers",
    ["country", "CAST(date_trunc('month', registration_date) AS DATE) AS registration_month"],
    ["country"],
)
PARTITION_PRODUCTS_SQL = _partition_count_sql(
    "products", ["category", "CAST(date_trunc('month', created_date) AS DATE) AS created_month"], ["category"]
)
PARTITION_ORDERS_SQL = _partition_count_sql(
    "shop_orders",
    ["CAST(date_trunc('month', order_date) AS DATE) AS order_month", "shipping_country"],
    ["shipping_country"],
)
PARTITION_ORDER_ITEMS_SQL = _partition_count_sql(
    "order_items", ["CAST(date_trunc('month', created_at) AS DATE) AS created_month"], []
)
PRUNED_ORDERS_READ_SQL = f"""
SELECT * FROM shop_orders
WHERE CAST(date_trunc('month', order_date) AS DATE) = DATE '{PRUNED_MONTH.isoformat()}'
  AND shipping_country = '{PRUNED_COUNTRY}'
"""
