"""Inventory views beyond the catalog reports: stock value per brand, and stock
that has not sold recently."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import as_of_wall_clock, asc_nulls_last, count_true, exact_mean


def brand_inventory(products: DataFrame) -> DataFrame:
    """Products, availability, stock, exact mean price and stock value (stock times selling
    price) per brand as stored, most valuable first; NULL brand is a group."""
    return (
        products.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            count_true(F.col("is_available")).alias("available_products"),
            F.sum("stock_quantity").cast("bigint").alias("total_stock"),
            exact_mean("price").alias("avg_price"),
            F.sum(F.col("stock_quantity") * F.col("price")).cast("decimal(38,2)").alias("inventory_value"),
        )
        .orderBy(F.desc_nulls_last("inventory_value"), F.asc_nulls_last("brand"))
    )


def stale_inventory(
    product_view: DataFrame, order_items: DataFrame, as_of: dt.datetime | str | None = None, days: int = 90
) -> DataFrame:
    """Available products with stock on hand and no order line created in the ``days``
    before ``as_of``, with the time of their last line before ``as_of`` (NULL if none).

    Lines are reduced to one row per product before the join, so a bestseller's
    lines never gather in one task.
    """
    cutoff = as_of_wall_clock(as_of)
    last_sold = (
        order_items.where(F.col("product_id").isNotNull() & (F.col("created_at") < cutoff))
        .groupBy("product_id")
        .agg(F.max("created_at").alias("last_sold_at"))
    )
    window_start = cutoff - F.make_interval(days=F.lit(days))
    stocked = product_view.where(F.col("is_available") & (F.col("stock_quantity") > 0)).select(
        "product_id", "category", "brand", "stock_quantity", "price"
    )
    return (
        stocked.join(last_sold, "product_id", "left")
        .where(F.col("last_sold_at").isNull() | (F.col("last_sold_at") < window_start))
        .select(
            "product_id",
            "category",
            "brand",
            "stock_quantity",
            (F.col("stock_quantity") * F.col("price")).cast("decimal(38,2)").alias("stock_value"),
            "last_sold_at",
        )
        .orderBy(F.desc_nulls_last("stock_value"), *asc_nulls_last("product_id"))
    )
