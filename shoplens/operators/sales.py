"""Analytics over order lines.

Order lines are the largest table, and one bestseller product may hold a large
share of them. Lines are therefore always aggregated per product (or per
customer and product) before they meet the product or customer dimension: the
partial aggregate runs before the shuffle, so a hot product shrinks to one row
per input partition, and the dimension joins see at most one row per key and
group. Lines take their currency and status from the current state of their
order (see :func:`shoplens.operators.current.orders_latest_state`) through
:func:`shoplens.operators.joins.lookup_join`, which salts any hot order id and
keeps lines without an order id from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import asc_nulls_last, count_true, mean_of_parts, month_start, percentage
from shoplens.operators.joins import lookup_join

MONEY_TOTAL = "decimal(38,2)"


def _line_totals():
    return (
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


def _merge_line_totals():
    return (
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )


def lines_with_currency(order_items: DataFrame, current: DataFrame) -> DataFrame:
    """Every order line's product, units and price with the currency of its current order (NULL when there is none).

    Lines without an order id skip the join; see :func:`shoplens.operators.joins.lookup_join`.
    """
    lines = order_items.select("order_id", "product_id", "quantity", "total_price")
    return lookup_join(lines, current.select("order_id", "currency"), "order_id", "left")


def product_sales_summary(order_items: DataFrame, current: DataFrame) -> DataFrame:
    """Lines, units and line revenue per (product_id, order currency) over all lines."""
    return (
        lines_with_currency(order_items, current)
        .groupBy("product_id", "currency")
        .agg(*_line_totals())
        .select(
            "product_id",
            "currency",
            "line_count",
            F.col("units").cast("bigint").alias("units"),
            F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def category_sales(order_items: DataFrame, current: DataFrame, product_view: DataFrame) -> DataFrame:
    """Lines, units and revenue per (category, subcategory, currency), most revenue first."""
    per_product = (
        lines_with_currency(order_items.where(F.col("product_id").isNotNull()), current)
        .groupBy("product_id", "currency")
        .agg(*_line_totals())
    )
    return (
        per_product.join(product_view.select("product_id", "category", "subcategory"), "product_id")
        .groupBy("category", "subcategory", "currency")
        .agg(*_merge_line_totals())
        .orderBy(F.desc_nulls_last("revenue"), *asc_nulls_last("category", "subcategory", "currency"))
    )


def segment_category_sales(
    order_items: DataFrame, current: DataFrame, customer_view: DataFrame, product_view: DataFrame
) -> DataFrame:
    """Units, revenue and buyers per (customer segment, product category, currency).

    Lines are reduced to one row per (customer, product, currency) before they take
    their category, though a bestseller still has a row per buyer. Then
    one row per (customer, category, currency) is left, few even for a guest account,
    and buyers are a plain count.
    """
    lines = lookup_join(
        order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity", "total_price"),
        current.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "currency"),
        "order_id",
        "inner",
    )
    per_pair = lines.groupBy("customer_id", "product_id", "currency").agg(*_line_totals())
    categorised = lookup_join(per_pair, product_view.select("product_id", "category"), "product_id", "inner")
    per_category = categorised.groupBy("customer_id", "category", "currency").agg(
        F.sum("line_count").alias("line_count"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    per_buyer = lookup_join(per_category, customer_view.select("customer_id", "customer_segment"), "customer_id", "inner")
    return per_buyer.groupBy("customer_segment", "category", "currency").agg(
        *_merge_line_totals(), F.count(F.lit(1)).alias("buyer_count")
    )


def top_products_by_units(order_items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold; ties go to the smaller product_id.

    Spark plans the ordered limit as a per-partition top-k followed by a merge of
    those candidates, so no task ever holds more than ``k`` rows per partition.
    """
    per_product = (
        order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("line_count"))
        .where(F.col("units").isNotNull())
    )
    order = [F.desc("units"), F.asc("product_id")]
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "units",
        "line_count",
    )


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    A product counts once per order. ``lift`` compares the orders that hold both with
    what independent purchases would give. The pairs of an order are counted before
    they are shuffled; the bestseller is part of very many pairs, so they take its count
    through :func:`shoplens.operators.joins.lookup_join`.
    """
    held = order_items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    pairs = (
        held.withColumnRenamed("product_id", "product_a")
        .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        counts = per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = lookup_join(pairs, counts, f"product_{side}", "inner")
    orders = held.select(F.count_distinct("order_id")).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * orders / expected
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def product_monthly_units(order_items: DataFrame) -> DataFrame:
    """Lines, units and revenue per (product_id, month of created_at) over all lines."""
    return order_items.groupBy("product_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast(MONEY_TOTAL).alias("revenue"),
    )


RETURNED = "returned"
CANCELLED = "cancelled"


def return_rate_by_category(order_items: DataFrame, current: DataFrame, product_view: DataFrame) -> DataFrame:
    """Share of lines whose current order status is exactly 'returned', per category."""
    lines = lookup_join(
        order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id"),
        current.select("order_id", "order_status"),
        "order_id",
        "inner",
    )
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_true(F.col("order_status") == RETURNED).alias("returned_lines"),
        count_true(F.col("order_status") == CANCELLED).alias("cancelled_lines"),
    )
    return (
        per_product.join(product_view.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("returned_lines").cast("bigint").alias("returned_lines"),
            F.sum("cancelled_lines").cast("bigint").alias("cancelled_lines"),
        )
        .withColumn("return_percentage", percentage(F.col("returned_lines"), F.col("lines")))
        .orderBy(F.asc_nulls_last("category"))
    )


def discount_by_category(order_items: DataFrame, product_view: DataFrame) -> DataFrame:
    """Discount frequency, exact mean and largest line discount per category."""
    per_product = (
        order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_true(F.col("discount_percentage") > 0).alias("discounted_lines"),
            F.sum("discount_percentage").alias("discount_sum"),
            F.count("discount_percentage").alias("discount_n"),
            F.max("discount_percentage").alias("discount_max"),
        )
    )
    return (
        per_product.join(product_view.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("discounted_lines").cast("bigint").alias("discounted_lines"),
            mean_of_parts(F.col("discount_sum"), F.col("discount_n"), precision=5).alias("avg_discount_percentage"),
            F.max("discount_max").alias("max_discount_percentage"),
        )
        .orderBy(F.asc_nulls_last("category"))
    )


def orphan_order_items(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is NULL or absent, with one flag for each.

    Each reference table is reduced to its set of distinct ids first. Lines meet
    those id sets through :func:`shoplens.operators.joins.lookup_join`, which keeps the
    bestseller's lines splittable and spreads lines with NULL ids.
    """
    order_ids = (
        shop_orders.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    product_ids = (
        products.where(F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
        .withColumn("has_product", F.lit(True))
    )
    lines = order_items.select("order_item_id", "order_id", "product_id")
    with_orders = lookup_join(lines, order_ids, "order_id", "left")
    flagged = (
        lookup_join(with_orders, product_ids, "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            F.col("has_order").isNull().alias("missing_order"),
            F.col("has_product").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


ORDER_HEADER = ("customer_id", "order_date", "order_status", "currency", "payment_method", "shipping_country")


def sales_mart(order_items: DataFrame, current: DataFrame, customer_view: DataFrame, product_view: DataFrame) -> DataFrame:
    """Every order line with what is known about its order, customer and product; NULL where nothing is.

    Orders take their customer first, since there are fewer orders than lines. Of ``current``
    only ``order_id`` and ``ORDER_HEADER`` are needed.
    """
    customers = customer_view.select("customer_id", "customer_segment", F.col("country").alias("customer_country"))
    orders = lookup_join(current.select("order_id", *ORDER_HEADER), customers, "customer_id", "left")
    products = product_view.select("product_id", "product_name", "category", "subcategory", "brand", "cost")
    lines = lookup_join(lookup_join(order_items, orders, "order_id"), products, "product_id", "left")
    own = ["order_item_id", "order_id", "product_id"]
    measures = [c for c in order_items.columns if c not in own]
    return lines.select(*own, "customer_id", *measures, *ORDER_HEADER[1:], *customers.columns[1:], *products.columns[1:])
