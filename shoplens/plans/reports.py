"""Runnable catalog reports over a landing folder.

Each function takes a session and the folder holding the raw tables and
returns the report as a DataFrame. The runnable versions stamp results with a
fixed instant, ``RUN_AS_OF``, so that repeated runs give identical rows; the
report functions themselves default to the current time. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reports
from shoplens.plans.sqlparts import RUN_AS_OF_SQL, mean_sql, month_sql, percent_sql
from shoplens.sources import raw

RUN_AS_OF = dt.datetime(2025, 9, 1, 0, 0, 0)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return raw.customers(spark, folder)


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return raw.products(spark, folder)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_profile(_customers(spark, folder), RUN_AS_OF)


def product_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_profile(_products(spark, folder), RUN_AS_OF)


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segmentation(_customers(spark, folder))


def category_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_inventory(_products(spark, folder))


def segment_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_category_matrix(_customers(spark, folder), _products(spark, folder), RUN_AS_OF)


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trends(_customers(spark, folder), _products(spark, folder))


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.data_quality(_customers(spark, folder), _products(spark, folder))


def data_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.data_quality_metrics(_customers(spark, folder), _products(spark, folder))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_report(_customers(spark, folder), _products(spark, folder), RUN_AS_OF)


CUSTOMER_PROFILE_SQL = f"""
SELECT 'Customer Analysis' AS analysis_type,
       count(*) AS total_customers,
       count(DISTINCT country) AS countries_count,
       count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE customer_segment = 'Premium') AS premium_customers,
       min(registration_date) AS earliest_registration,
       max(registration_date) AS latest_registration,
       {RUN_AS_OF_SQL} AS analysis_timestamp
FROM customers
"""

PRODUCT_PROFILE_SQL = f"""
SELECT 'Product Analysis' AS analysis_type,
       count(*) AS total_products,
       count(DISTINCT category) AS categories_count,
       count(DISTINCT brand) AS brands_count,
       count(*) FILTER (WHERE is_available) AS available_products,
       CAST(sum(stock_quantity) AS BIGINT) AS total_stock,
       {mean_sql("price")} AS average_price,
       min(price) AS min_price,
       max(price) AS max_price,
       {RUN_AS_OF_SQL} AS analysis_timestamp
FROM products
"""

CUSTOMER_SEGMENTATION_SQL = f"""
SELECT customer_segment, country,
       count(*) AS customer_count,
       count(*) FILTER (WHERE is_active) AS active_count,
       {percent_sql("count(*) FILTER (WHERE is_active)", "count(*)")} AS active_percentage
FROM customers
GROUP BY customer_segment, country
ORDER BY customer_segment NULLS LAST, country NULLS LAST
"""

CATEGORY_INVENTORY_SQL = f"""
SELECT category, subcategory,
       count(*) AS product_count,
       CAST(sum(stock_quantity) AS BIGINT) AS total_stock,
       {mean_sql("price")} AS avg_price,
       CAST(sum(stock_quantity * price) AS DECIMAL(38,2)) AS inventory_value,
       count(*) FILTER (WHERE is_available) AS available_products
FROM products
GROUP BY category, subcategory
ORDER BY inventory_value DESC NULLS LAST, category NULLS LAST, subcategory NULLS LAST
"""

SEGMENT_CATEGORY_MATRIX_SQL = f"""
WITH grp AS (
  SELECT country, customer_segment, count(*) AS customers_in_segment
  FROM customers WHERE is_active GROUP BY country, customer_segment
), cat AS (
  SELECT category, count(*) AS products_in_category, {mean_sql("price")} AS avg_category_price
  FROM products WHERE is_available GROUP BY category
)
SELECT 'Cross Analysis' AS analysis_type, country, customer_segment, customers_in_segment,
       category, products_in_category, avg_category_price, {RUN_AS_OF_SQL} AS analysis_timestamp
FROM grp CROSS JOIN cat
ORDER BY country NULLS LAST, customer_segment NULLS LAST, category NULLS LAST
"""

MONTHLY_TRENDS_SQL = f"""
WITH c AS (
  SELECT {month_sql("registration_date")} AS month, count(*) AS new_customers,
         count(*) FILTER (WHERE customer_segment = 'Premium') AS premium_customers
  FROM customers GROUP BY 1
), p AS (
  SELECT {month_sql("created_date")} AS month, count(*) AS new_products,
         {mean_sql("price")} AS avg_price_new_products
  FROM products GROUP BY 1
)
SELECT coalesce(c.month, p.month) AS month,
       coalesce(new_customers, 0) AS new_customers,
       coalesce(premium_customers, 0) AS premium_customers,
       coalesce(new_products, 0) AS new_products,
       coalesce(avg_price_new_products, CAST(0 AS DECIMAL(10,2))) AS avg_price_new_products
FROM c FULL OUTER JOIN p ON c.month = p.month
ORDER BY month NULLS LAST
"""

_CUSTOMER_QUALITY_SQL = """
SELECT 'customers' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS missing_emails,
       count(*) FILTER (WHERE email NOT LIKE '%@%') AS invalid_emails,
       count(DISTINCT customer_id) AS unique_ids
FROM customers
"""

_PRODUCT_QUALITY_SQL = """
SELECT 'products' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE product_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE price <= 0) AS missing_emails,
       count(*) FILTER (WHERE stock_quantity < 0) AS invalid_emails,
       count(DISTINCT product_id) AS unique_ids
FROM products
"""

DATA_QUALITY_SQL = f"{_CUSTOMER_QUALITY_SQL} UNION ALL {_PRODUCT_QUALITY_SQL}"

DATA_QUALITY_METRICS_SQL = f"""
WITH c AS ({_CUSTOMER_QUALITY_SQL}), p AS ({_PRODUCT_QUALITY_SQL})
SELECT table_name, 'total_records' AS metric, total_records AS value FROM c
UNION ALL SELECT table_name, 'null_ids', null_ids FROM c
UNION ALL SELECT table_name, 'missing_emails', missing_emails FROM c
UNION ALL SELECT table_name, 'invalid_emails', invalid_emails FROM c
UNION ALL SELECT table_name, 'unique_ids', unique_ids FROM c
UNION ALL SELECT table_name, 'total_records', total_records FROM p
UNION ALL SELECT table_name, 'null_ids', null_ids FROM p
UNION ALL SELECT table_name, 'invalid_prices', missing_emails FROM p
UNION ALL SELECT table_name, 'negative_stock', invalid_emails FROM p
UNION ALL SELECT table_name, 'unique_ids', unique_ids FROM p
"""

SUMMARY_REPORT_SQL = f"""
SELECT 'Summary Report' AS report_type,
       (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(DISTINCT country) FROM customers) AS countries_served,
       (SELECT count(DISTINCT category) FROM products) AS product_categories,
       {RUN_AS_OF_SQL} AS report_generated_at,
       'Analysis completed' AS status
"""
