"""Defect counts over the order feed and order lines, and repeated-id listings.

Counting repeated rows needs every distinct row, so each check groups by all
columns once: the partial aggregate before the shuffle folds exact copies
together, and every other count is then weighted by the copy count ``n``. One
shuffle yields all the counts of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENCY_CODE = r"^[A-Z]{3}\z"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row (NULLs equal) with its number of copies ``n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")


def _rows() -> Column:
    return F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")


def orders_quality(shop_orders: DataFrame) -> DataFrame:
    """Defect counts over every row of the raw order feed, one row."""
    rows = distinct_rows(shop_orders)
    currency = F.col("currency")
    return rows.agg(
        _rows().alias("total_rows"),
        _weighted(F.col("order_id").isNull()).alias("null_order_ids"),
        _weighted(F.col("customer_id").isNull()).alias("null_customer_ids"),
        _weighted(F.col("order_status").isNull()).alias("null_statuses"),
        _weighted(F.col("total_amount") < 0).alias("negative_amounts"),
        _weighted(currency.isNotNull() & ~currency.rlike(CURRENCY_CODE)).alias("bad_currency"),
        _weighted(F.col("updated_at") < F.col("created_at")).alias("updated_before_created"),
        F.count_distinct("order_id").alias("unique_order_ids"),
        (_rows() - F.count(F.lit(1))).alias("repeated_rows"),
    )


def order_items_quality(order_items: DataFrame) -> DataFrame:
    """Defect counts over every order line, one row."""
    rows = distinct_rows(order_items)
    quantity, unit_price, total_price = F.col("quantity"), F.col("unit_price"), F.col("total_price")
    discount = F.col("discount_percentage")
    mismatch = (
        quantity.isNotNull() & unit_price.isNotNull() & total_price.isNotNull() & (total_price != quantity * unit_price)
    )
    return rows.agg(
        _rows().alias("total_lines"),
        _weighted(F.col("order_id").isNull()).alias("null_order_ids"),
        _weighted(F.col("product_id").isNull()).alias("null_product_ids"),
        _weighted(quantity <= 0).alias("non_positive_quantity"),
        _weighted(mismatch).alias("price_mismatch"),
        _weighted((discount < 0) | (discount > 100)).alias("discount_out_of_range"),
        F.count_distinct("order_item_id").alias("unique_item_ids"),
        (_rows() - F.count(F.lit(1))).alias("repeated_rows"),
    )


def repeated_ids(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL ids held by two or more rows, with their row count and number of distinct rows.

    Rows are told apart by a 128-bit fingerprint, so the shuffle carries 24 bytes a row
    instead of all columns.
    """
    # Hashes pass over NULLs, so the places of NULLs are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in df.columns])
    halves = [F.xxhash64(F.lit(half), nulls, *df.columns).alias(f"half_{half}") for half in (0, 1)]
    per_row = df.where(F.col(key).isNotNull()).select(key, *halves).groupBy(key, "half_0", "half_1").agg(F.count("*").alias("n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("bigint").alias("id"),
            "row_count",
            "distinct_rows",
        )
    )


def duplicate_ids(
    customers: DataFrame, products: DataFrame, shop_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Repeated ids of all four raw tables, one row per (table_name, id)."""
    return (
        repeated_ids(customers, "customers", "customer_id")
        .unionByName(repeated_ids(products, "products", "product_id"))
        .unionByName(repeated_ids(shop_orders, "shop_orders", "order_id"))
        .unionByName(repeated_ids(order_items, "order_items", "order_item_id"))
    )


def approx_summary_counts(customers: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct countries, categories, customers and products in one row (HyperLogLog++)."""
    spark = customers.sparkSession
    return spark.range(1, numPartitions=1).select(
        customers.select(F.approx_count_distinct("country", rsd)).scalar().alias("countries"),
        products.select(F.approx_count_distinct("category", rsd)).scalar().alias("categories"),
        customers.select(F.approx_count_distinct("customer_id", rsd)).scalar().alias("customers"),
        products.select(F.approx_count_distinct("product_id", rsd)).scalar().alias("products"),
    )
