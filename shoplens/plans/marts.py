"""Tables that analysts work on, stored where any later session can open them.

Each job writes a fresh folder and then names it in the table log, so readers see the old
rows or the new ones, never a mixture, and a rerun takes the place of the run before.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import current, forecast, sales, standards
from shoplens.plans.sqlparts import customer_view_cte, latest_orders_cte, product_view_cte
from shoplens.session import new_run_folder, run_token
from shoplens.sources import raw
from shoplens.sources.table_log import Entry, TableLog

# Columns with spelling variants, and the field whose standard they share.
SPELLED: dict[str, dict[str, str]] = {
    "customers": {"country": "country", "customer_segment": "customer_segment"},
    "products": {"category": "category"},
    "shop_orders": {
        "shipping_country": "country",
        "currency": "currency",
        "order_status": "order_status",
        "payment_method": "payment_method",
    },
}


def replace_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stores ``tables`` under ``root`` in place of earlier rows, all at once, and reads them back."""
    folders = {name: f"{root.rstrip('/')}/{name}/{run_token()}" for name in tables}
    for name, rows in tables.items():
        rows.write.parquet(folders[name])
    log = TableLog(spark, root)
    log.record(Entry(name, folder, replaces=True) for name, folder in folders.items())
    return {name: log.read(name, rows.schema) for name, rows in tables.items()}


def sales_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores every order line with its order, customer and product as table ``sales_mart``."""
    rows = sales.sales_mart(
        raw.order_items(spark, folder),
        current.orders_latest_state(raw.shop_orders(spark, folder), *sales.ORDER_HEADER),
        # Whole customer and product rows compete for being current, so that ties end as in the views themselves.
        current.customer_current_view(raw.customers(spark, folder)),
        current.product_current_view(raw.products(spark, folder)),
    )
    return replace_tables(spark, root or new_run_folder(spark, "sales_mart"), {"sales_mart": rows})["sales_mart"]


def standardize_values(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores customers, products and orders with one spelling per value, and lists every value with its standard.

    The tables keep their raw names and layouts, so the job can run on its own result.
    """
    root = root or new_run_folder(spark, "standardize_values")
    tables = {name: raw.read_raw(spark, folder, name) for name in SPELLED}
    counts = [standards.value_counts(tables[name], fields) for name, fields in SPELLED.items()]
    found = standards.standard_spellings(counts[0].unionByName(counts[1]).unionByName(counts[2]))
    # Stored first: its measured size decides how the tables look values up.
    spellings = replace_tables(spark, root, {"spellings": found})["spellings"]
    replace_tables(
        spark, root, {name: standards.with_standard_values(rows, SPELLED[name], spellings) for name, rows in tables.items()}
    )
    return spellings


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units per category for the past year, as they would have been forecast, and for the coming one."""
    view = current.product_current_view(raw.products(spark, folder))
    return forecast.category_demand_forecast(forecast.category_months(raw.order_items(spark, folder), view))


SALES_MART_SQL = f"""
WITH {latest_orders_cte()}, {customer_view_cte()}, {product_view_cte()}
SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, i.quantity, i.unit_price, i.total_price,
       i.discount_percentage, i.created_at, o.order_date, o.order_status, o.currency, o.payment_method,
       o.shipping_country, c.customer_segment, c.country AS customer_country,
       p.product_name, p.category, p.subcategory, p.brand, p.cost
FROM order_items i LEFT JOIN current_orders o ON i.order_id = o.order_id
LEFT JOIN customer_view c ON o.customer_id = c.customer_id
LEFT JOIN product_view p ON i.product_id = p.product_id
"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{field}' AS field, {column} AS stored_value FROM {table}" for table, fields in SPELLED.items() for column, field in fields.items()
)

STANDARDIZE_VALUES_SQL = f"""
WITH counted AS (
  SELECT field, stored_value, trim(upper(strip_accents(stored_value)), E' \\t\\n\\r') AS spelling, count(*) AS row_count
  FROM ({_VALUES}) WHERE stored_value IS NOT NULL GROUP BY ALL
)
SELECT field, stored_value,
       first_value(stored_value) OVER (PARTITION BY field, spelling ORDER BY row_count DESC, stored_value) AS standard_value, row_count
FROM counted
"""
