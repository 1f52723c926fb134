"""Runnable inventory queries over a landing folder, with their DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import current, inventory
from shoplens.plans.reports import RUN_AS_OF
from shoplens.plans.sqlparts import RUN_AS_OF_SQL, mean_sql, product_view_cte
from shoplens.sources import raw

STALE_DAYS = 90


def brand_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.brand_inventory(raw.products(spark, folder))


def stale_inventory(spark: SparkSession, folder: str) -> DataFrame:
    view = current.product_current_view(
        raw.products(spark, folder), "category", "brand", "stock_quantity", "price", "is_available"
    )
    return inventory.stale_inventory(view, raw.order_items(spark, folder), RUN_AS_OF, STALE_DAYS)


BRAND_INVENTORY_SQL = f"""
SELECT brand, count(*) AS product_count,
       count(*) FILTER (WHERE is_available) AS available_products,
       CAST(sum(stock_quantity) AS BIGINT) AS total_stock,
       {mean_sql("price")} AS avg_price,
       CAST(sum(stock_quantity * price) AS DECIMAL(38,2)) AS inventory_value
FROM products
GROUP BY brand
ORDER BY inventory_value DESC NULLS LAST, brand NULLS LAST
"""

STALE_INVENTORY_SQL = f"""
WITH {product_view_cte()},
last_sold AS (
  SELECT product_id, max(created_at) AS last_sold_at
  FROM order_items
  WHERE product_id IS NOT NULL AND created_at < {RUN_AS_OF_SQL}
  GROUP BY product_id
)
SELECT p.product_id, p.category, p.brand, p.stock_quantity,
       CAST(p.stock_quantity * p.price AS DECIMAL(38,2)) AS stock_value, l.last_sold_at
FROM product_view p LEFT JOIN last_sold l ON p.product_id = l.product_id
WHERE p.is_available AND p.stock_quantity > 0
  AND (l.last_sold_at IS NULL OR l.last_sold_at < {RUN_AS_OF_SQL} - INTERVAL {STALE_DAYS} DAY)
ORDER BY stock_value DESC NULLS LAST, p.product_id NULLS LAST
"""
