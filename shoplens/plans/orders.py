"""Runnable order, order-line and data-quality queries over a landing folder.

Each function takes a session and the folder of raw tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; approximate queries have none, since their result is only
bounded, not fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import current as cur
from shoplens.operators import fulfilment, orders, quality, sales
from shoplens.plans.sqlparts import (
    customer_view_cte,
    latest_orders_cte,
    mean_sql,
    month_sql,
    percent_sql,
    product_view_cte,
)
from shoplens.sources import raw


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return cur.orders_latest_state(raw.shop_orders(spark, folder), *columns)


def _customer_view(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return cur.customer_current_view(raw.customers(spark, folder), *columns)


def _product_view(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return cur.product_current_view(raw.products(spark, folder), *columns)


def orders_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return cur.order_version_history(raw.shop_orders(spark, folder))


def customer_current_view(spark: SparkSession, folder: str) -> DataFrame:
    return _customer_view(spark, folder)


def product_current_view(spark: SparkSession, folder: str) -> DataFrame:
    return _product_view(spark, folder)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_total_reconciliation(_current(spark, folder, "total_amount"), raw.order_items(spark, folder))


def order_book_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_book_by_month(order_version_history(spark, folder))


def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder, "order_date", "shipping_country", "order_timestamp")
    return fulfilment.fulfilment_times(current, raw.read_raw(spark, folder, "shipments"))


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return sales.orphan_order_items(
        raw.order_items(spark, folder), raw.shop_orders(spark, folder), raw.products(spark, folder)
    )


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orphan_orders(_current(spark, folder, "customer_id"), raw.customers(spark, folder))


def order_items_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_items_quality(raw.order_items(spark, folder))


def orders_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_quality(raw.shop_orders(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ids(
        raw.customers(spark, folder),
        raw.products(spark, folder),
        raw.shop_orders(spark, folder),
        raw.order_items(spark, folder),
    )


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return orders.repeat_customer_rate(_current(spark, folder, "customer_id"), _customer_view(spark, folder, "customer_segment"))


def registration_cohort_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.registration_cohort_orders(_current(spark, folder, "customer_id", "order_date"), _customer_view(spark, folder, "registration_date"))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.return_rate_by_category(
        raw.order_items(spark, folder), _current(spark, folder, "order_status"), _product_view(spark, folder, "category")
    )


def discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.discount_by_category(raw.order_items(spark, folder), _product_view(spark, folder, "category"))


def monthly_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.monthly_order_revenue(_current(spark, folder, "order_date", "currency", "customer_id", "total_amount"))


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return orders.revenue_by_country_month(_current(spark, folder, "order_date", "shipping_country", "currency", "total_amount", "discount_amount", "tax_amount"))


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_status_breakdown(_current(spark, folder, "order_status"))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_order_summary(_current(spark, folder, "customer_id", "currency", "total_amount", "order_date"))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.segment_revenue(_current(spark, folder, "customer_id", "currency", "total_amount"), _customer_view(spark, folder, "customer_segment", "country"))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_sales_summary(raw.order_items(spark, folder), _current(spark, folder, "currency"))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_sales(raw.order_items(spark, folder), _current(spark, folder, "currency"), _product_view(spark, folder, "category", "subcategory"))


def segment_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.segment_category_sales(
        raw.order_items(spark, folder),
        _current(spark, folder, "customer_id", "currency"),
        _customer_view(spark, folder, "customer_segment"),
        _product_view(spark, folder, "category"),
    )


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_by_units(raw.order_items(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return sales.products_bought_together(raw.order_items(spark, folder))


def monthly_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return orders.monthly_active_buyers(_current(spark, folder, "customer_id", "order_date"))


def product_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_monthly_units(raw.order_items(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return orders.payment_method_mix(_current(spark, folder, "order_date", "payment_method", "currency", "total_amount"))


def order_line_gap(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_line_gap(_current(spark, folder, "total_amount", "order_date", "order_status"), raw.order_items(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_lifetime_value(_current(spark, folder, "customer_id", "currency", "total_amount", "order_date"), _customer_view(spark, folder, "registration_date"))


def approx_summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_summary_counts(raw.customers(spark, folder), raw.products(spark, folder))


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_monthly_buyers(raw.shop_orders(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_order_amount_quantiles(_current(spark, folder, "currency", "total_amount"))


_CURRENT = latest_orders_cte()
_CUSTOMER_VIEW = customer_view_cte()
_PRODUCT_VIEW = product_view_cte()

ORDERS_LATEST_STATE_SQL = f"WITH {_CURRENT} SELECT * FROM current_orders"

ORDER_VERSION_HISTORY_SQL = f"""
WITH {latest_orders_cte(name="versions", keys="order_id, updated_at")}
SELECT *, CAST(row_number() OVER age AS INTEGER) AS version, lead(updated_at) OVER age AS valid_to,
       row_number() OVER age = count(*) OVER (PARTITION BY order_id) AS is_current
FROM versions
WINDOW age AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
per_product AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per_product a ON product_a = a.product_id JOIN per_product b ON product_b = b.product_id
"""

CUSTOMER_CURRENT_VIEW_SQL = f"WITH {_CUSTOMER_VIEW} SELECT * FROM customer_view"

PRODUCT_CURRENT_VIEW_SQL = f"WITH {_PRODUCT_VIEW} SELECT * FROM product_view"

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH {_CURRENT},
lines AS (
  SELECT order_id, count(*) AS line_count, sum(total_price) AS items_total
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.total_amount, coalesce(l.line_count, 0) AS line_count,
       CAST(l.items_total AS DECIMAL(38,2)) AS items_total,
       CAST(o.total_amount - l.items_total AS DECIMAL(38,2)) AS difference
FROM current_orders o LEFT JOIN lines l ON o.order_id = l.order_id
"""

ORDER_BOOK_BY_MONTH_SQL = f"""
WITH versions AS (SELECT * FROM ({ORDER_VERSION_HISTORY_SQL}) WHERE updated_at IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                         INTERVAL 1 MONTH)) AS month FROM versions)
SELECT CAST(month AS DATE) AS month, order_status, currency, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM months JOIN versions ON updated_at < month + INTERVAL 1 MONTH
                         AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY 1, 2, 3
"""

FULFILMENT_TIMES_SQL = f"""
WITH {latest_orders_cte()},
parcels AS (SELECT order_id, min(shipped_at) AS shipped_at,
                   CASE WHEN count(*) = count(delivered_at) THEN max(delivered_at) END AS delivered_at
            FROM shipments GROUP BY 1),
waits AS (SELECT {month_sql("order_date")} AS month, shipping_country, shipped_at, delivered_at,
                 (epoch_us(shipped_at) - epoch_us(order_timestamp)) / 3600000000 AS ship,
                 (epoch_us(delivered_at) - epoch_us(order_timestamp)) / 3600000000 AS delivery
          FROM current_orders LEFT JOIN parcels USING (order_id))
SELECT month, shipping_country, count(*) AS orders, count(shipped_at) AS shipped_orders, count(delivered_at) AS delivered_orders,
       quantile_disc(ship, 0.5) AS ship_hours_p50, quantile_disc(delivery, 0.5) AS delivery_hours_p50,
       quantile_disc(delivery, 0.9) AS delivery_hours_p90
FROM waits GROUP BY 1, 2
"""

ORPHAN_ORDER_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
f AS (
  SELECT i.order_item_id, i.order_id, i.product_id,
         o.order_id IS NULL AS missing_order, p.product_id IS NULL AS missing_product
  FROM order_items i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
)
SELECT * FROM f WHERE missing_order OR missing_product
"""

ORPHAN_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM current_orders o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

ORDER_ITEMS_QUALITY_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_ids,
       count(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity,
       count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
                          AND total_price <> quantity * unit_price) AS price_mismatch,
       count(*) FILTER (WHERE discount_percentage < 0 OR discount_percentage > 100) AS discount_out_of_range,
       count(DISTINCT order_item_id) AS unique_item_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
"""

ORDERS_QUALITY_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
       count(*) FILTER (WHERE order_status IS NULL) AS null_statuses,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}')) AS bad_currency,
       count(*) FILTER (WHERE updated_at < created_at) AS updated_before_created,
       count(DISTINCT order_id) AS unique_order_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
"""


def _repeated_ids_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS id, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING sum(n) >= 2
"""


DUPLICATE_IDS_SQL = " UNION ALL ".join(
    _repeated_ids_sql(t, k)
    for t, k in (
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("shop_orders", "order_id"),
        ("order_items", "order_item_id"),
    )
)

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_VIEW},
per AS (SELECT customer_id, count(*) AS n FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT v.customer_segment, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       {percent_sql("count(*) FILTER (WHERE n >= 2)", "count(*)")} AS repeat_percentage
FROM per JOIN customer_view v ON per.customer_id = v.customer_id
GROUP BY v.customer_segment
ORDER BY customer_segment NULLS LAST
"""

REGISTRATION_COHORT_ORDERS_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_VIEW}
SELECT {month_sql("v.registration_date")} AS cohort_month, {month_sql("o.order_date")} AS order_month,
       count(*) AS order_count, count(DISTINCT o.customer_id) AS buyers
FROM current_orders o JOIN customer_view v ON o.customer_id = v.customer_id
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {_CURRENT}, {_PRODUCT_VIEW}
SELECT p.category, count(*) AS lines,
       count(*) FILTER (WHERE o.order_status = 'returned') AS returned_lines,
       count(*) FILTER (WHERE o.order_status = 'cancelled') AS cancelled_lines,
       {percent_sql("count(*) FILTER (WHERE o.order_status = 'returned')", "count(*)")} AS return_percentage
FROM order_items i JOIN current_orders o ON i.order_id = o.order_id
JOIN product_view p ON i.product_id = p.product_id
GROUP BY p.category
ORDER BY category NULLS LAST
"""

DISCOUNT_BY_CATEGORY_SQL = f"""
WITH {_PRODUCT_VIEW}
SELECT p.category, count(*) AS lines,
       count(*) FILTER (WHERE i.discount_percentage > 0) AS discounted_lines,
       {mean_sql("i.discount_percentage", 5)} AS avg_discount_percentage,
       max(i.discount_percentage) AS max_discount_percentage
FROM order_items i JOIN product_view p ON i.product_id = p.product_id
GROUP BY p.category
ORDER BY category NULLS LAST
"""

MONTHLY_ORDER_REVENUE_SQL = f"""
WITH {_CURRENT}
SELECT {month_sql("order_date")} AS month, currency, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyer_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       {mean_sql("total_amount")} AS avg_order_value
FROM current_orders
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {_CURRENT}
SELECT {month_sql("order_date")} AS month, shipping_country, currency, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS discount_total,
       CAST(sum(tax_amount) AS DECIMAL(38,2)) AS tax_total
FROM current_orders
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH {_CURRENT}
SELECT {month_sql("order_date")} AS month, payment_method, currency, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM current_orders
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH {_CURRENT}
SELECT order_status, count(*) AS order_count,
       {percent_sql("count(*)", "(SELECT count(*) FROM current_orders)")} AS share_percentage
FROM current_orders
GROUP BY order_status
ORDER BY order_count DESC, order_status NULLS LAST
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT customer_id, currency, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spent,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM current_orders WHERE customer_id IS NOT NULL
GROUP BY 1, 2
"""

SEGMENT_REVENUE_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_VIEW}
SELECT v.customer_segment, v.country, o.currency, count(*) AS order_count,
       count(DISTINCT o.customer_id) AS buyer_count,
       CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue
FROM current_orders o JOIN customer_view v ON o.customer_id = v.customer_id
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT i.product_id, o.currency, count(*) AS line_count,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.total_price) AS DECIMAL(38,2)) AS revenue
FROM order_items i LEFT JOIN current_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

CATEGORY_SALES_SQL = f"""
WITH {_CURRENT}, {_PRODUCT_VIEW}
SELECT p.category, p.subcategory, o.currency, count(*) AS line_count,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.total_price) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN product_view p ON i.product_id = p.product_id
LEFT JOIN current_orders o ON i.order_id = o.order_id
GROUP BY 1, 2, 3
ORDER BY revenue DESC NULLS LAST, category NULLS LAST, subcategory NULLS LAST, currency NULLS LAST
"""

SEGMENT_CATEGORY_SALES_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_VIEW}, {_PRODUCT_VIEW}
SELECT v.customer_segment, p.category, o.currency, count(*) AS line_count,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.total_price) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT o.customer_id) AS buyer_count
FROM order_items i JOIN current_orders o ON i.order_id = o.order_id
JOIN customer_view v ON o.customer_id = v.customer_id
JOIN product_view p ON i.product_id = p.product_id
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, units, line_count
FROM (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS line_count
  FROM order_items WHERE product_id IS NOT NULL
  GROUP BY product_id HAVING sum(quantity) IS NOT NULL
)
ORDER BY units DESC, product_id
LIMIT 10
"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""
WITH {_CURRENT},
b AS (
  SELECT customer_id, {month_sql("order_date")} AS month
  FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS first_month FROM b GROUP BY customer_id)
SELECT b.month, count(*) AS order_count, count(DISTINCT b.customer_id) AS buyers,
       count(DISTINCT CASE WHEN b.month = f.first_month THEN b.customer_id END) AS new_buyers
FROM b JOIN f ON b.customer_id = f.customer_id
GROUP BY b.month
ORDER BY b.month
"""

PRODUCT_MONTHLY_UNITS_SQL = f"""
SELECT product_id, {month_sql("created_at")} AS month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM order_items
GROUP BY 1, 2
"""

ORDER_LINE_GAP_SQL = f"""
WITH r AS ({ORDER_TOTAL_RECONCILIATION_SQL}),
{latest_orders_cte()}
SELECT {month_sql("o.order_date")} AS month, o.order_status,
       count(*) AS orders_checked,
       count(*) FILTER (WHERE abs(r.difference) > 0.01) AS orders_with_gap,
       CAST(sum(r.difference) FILTER (WHERE abs(r.difference) > 0.01) AS DECIMAL(38,2)) AS total_gap,
       CAST(max(abs(r.difference)) FILTER (WHERE abs(r.difference) > 0.01) AS DECIMAL(38,2)) AS largest_gap
FROM r JOIN current_orders o ON r.order_id = o.order_id
WHERE r.difference IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_VIEW},
per AS (
  SELECT customer_id, currency, count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM current_orders WHERE customer_id IS NOT NULL
  GROUP BY customer_id, currency
)
SELECT p.customer_id, p.currency, {month_sql("v.registration_date")} AS cohort_month, p.order_count, p.revenue,
       p.first_order_date, p.last_order_date,
       CAST(date_diff('day', v.registration_date, p.first_order_date) AS INTEGER) AS days_to_first_order
FROM per p JOIN customer_view v ON p.customer_id = v.customer_id
"""
