"""The eight catalog reports over customers and products.

Each report is a pure function from DataFrames to a DataFrame. Counts are
``bigint``; money and means are exact decimals rounded once. Text values are
grouped and compared exactly as stored: the reports describe the data, they
do not clean it. Sorted reports put NULL keys last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import (
    as_of_column,
    asc_nulls_last,
    count_true,
    exact_mean,
    is_missing,
    lacks,
    month_start,
    percentage,
)

AsOf = dt.datetime | str | None

PREMIUM = "Premium"


def customer_profile(customers: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Size, reach, activity and registration span of the customer base, one row."""
    return customers.agg(
        F.lit("Customer Analysis").alias("analysis_type"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("country").alias("countries_count"),
        count_true(F.col("is_active")).alias("active_customers"),
        count_true(F.col("customer_segment") == PREMIUM).alias("premium_customers"),
        F.min("registration_date").alias("earliest_registration"),
        F.max("registration_date").alias("latest_registration"),
        as_of_column(as_of).alias("analysis_timestamp"),
    )


def product_profile(products: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Breadth, availability, stock and price statistics of the catalog, one row."""
    return products.agg(
        F.lit("Product Analysis").alias("analysis_type"),
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("category").alias("categories_count"),
        F.count_distinct("brand").alias("brands_count"),
        count_true(F.col("is_available")).alias("available_products"),
        F.sum("stock_quantity").cast("bigint").alias("total_stock"),
        exact_mean("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        as_of_column(as_of).alias("analysis_timestamp"),
    )


def customer_segmentation(customers: DataFrame) -> DataFrame:
    """Headcount and active share per (segment, country) as stored."""
    return (
        customers.groupBy("customer_segment", "country")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            count_true(F.col("is_active")).alias("active_count"),
        )
        .withColumn("active_percentage", percentage(F.col("active_count"), F.col("customer_count")))
        .orderBy(*asc_nulls_last("customer_segment", "country"))
    )


def category_inventory(products: DataFrame) -> DataFrame:
    """Stock, mean price and stock value (stock times selling price) per (category, subcategory)."""
    return (
        products.groupBy("category", "subcategory")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("stock_quantity").cast("bigint").alias("total_stock"),
            exact_mean("price").alias("avg_price"),
            F.sum(F.col("stock_quantity") * F.col("price")).cast("decimal(38,2)").alias("inventory_value"),
            count_true(F.col("is_available")).alias("available_products"),
        )
        .orderBy(
            F.desc_nulls_last("inventory_value"),
            *asc_nulls_last("category", "subcategory"),
        )
    )


def segment_category_matrix(customers: DataFrame, products: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Every active (country, segment) group paired with every available category.

    The output is by definition the product of two aggregates, so both sides are
    reduced to their groups first. Adaptive execution then sees the measured size
    of each aggregated side and broadcasts the smaller one only when it is under
    the broadcast threshold, falling back to a partitioned product otherwise.
    """
    groups = (
        customers.where(F.col("is_active"))
        .groupBy("country", "customer_segment")
        .agg(F.count(F.lit(1)).alias("customers_in_segment"))
    )
    categories = (
        products.where(F.col("is_available"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products_in_category"),
            exact_mean("price").alias("avg_category_price"),
        )
    )
    return (
        groups.crossJoin(categories)
        .select(
            F.lit("Cross Analysis").alias("analysis_type"),
            "country",
            "customer_segment",
            "customers_in_segment",
            "category",
            "products_in_category",
            "avg_category_price",
            as_of_column(as_of).alias("analysis_timestamp"),
        )
        .orderBy(*asc_nulls_last("country", "customer_segment", "category"))
    )


def monthly_registrations(customers: DataFrame) -> DataFrame:
    """New and premium customers per registration month (NULL dates form a NULL month)."""
    return customers.groupBy(month_start("registration_date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        count_true(F.col("customer_segment") == PREMIUM).alias("premium_customers"),
    )


def monthly_launches(products: DataFrame) -> DataFrame:
    """New products and their exact mean price per creation month."""
    return products.groupBy(month_start("created_date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_products"),
        exact_mean("price").alias("avg_price_new_products"),
    )


def monthly_trends(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Registrations and launches on one month axis.

    A full outer equi-join on month: NULL months never match, so each side's
    NULL month stays a row of its own. A side missing from a month reads as zero.
    """
    joined = monthly_registrations(customers).join(monthly_launches(products), on="month", how="full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "month",
        F.coalesce("new_customers", zero).alias("new_customers"),
        F.coalesce("premium_customers", zero).alias("premium_customers"),
        F.coalesce("new_products", zero).alias("new_products"),
        F.coalesce("avg_price_new_products", F.lit(0).cast("decimal(10,2)")).alias("avg_price_new_products"),
    ).orderBy(F.asc_nulls_last("month"))


def customer_quality_counts(customers: DataFrame) -> DataFrame:
    """The customers row of the quality check."""
    return customers.agg(
        F.lit("customers").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        count_true(F.col("customer_id").isNull()).alias("null_ids"),
        count_true(is_missing("email")).alias("missing_emails"),
        count_true(lacks("email", "@")).alias("invalid_emails"),
        F.count_distinct("customer_id").alias("unique_ids"),
    )


def product_quality_counts(products: DataFrame) -> DataFrame:
    """The products row of the quality check, under the customers row's column names:
    ``missing_emails`` holds prices <= 0 and ``invalid_emails`` stock below 0."""
    return products.agg(
        F.lit("products").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        count_true(F.col("product_id").isNull()).alias("null_ids"),
        count_true(F.col("price") <= 0).alias("missing_emails"),
        count_true(F.col("stock_quantity") < 0).alias("invalid_emails"),
        F.count_distinct("product_id").alias("unique_ids"),
    )


def data_quality(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Defect and distinct-id counts, one row per table. Counting only."""
    return customer_quality_counts(customers).unionByName(product_quality_counts(products))


# Accurate metric names for the long form, per table, in the wide form's column order.
QUALITY_METRIC_NAMES = {
    "customers": ("total_records", "null_ids", "missing_emails", "invalid_emails", "unique_ids"),
    "products": ("total_records", "null_ids", "invalid_prices", "negative_stock", "unique_ids"),
}
_WIDE_COLUMNS = ("total_records", "null_ids", "missing_emails", "invalid_emails", "unique_ids")


def data_quality_metrics(customers: DataFrame, products: DataFrame) -> DataFrame:
    """The quality counts in long form: one row per (table_name, metric)."""

    def long_form(wide: DataFrame, table: str) -> DataFrame:
        pairs = ", ".join(
            f"'{metric}', {column}" for metric, column in zip(QUALITY_METRIC_NAMES[table], _WIDE_COLUMNS)
        )
        return wide.select(
            "table_name", F.expr(f"stack({len(_WIDE_COLUMNS)}, {pairs}) AS (metric, value)")
        )

    return long_form(customer_quality_counts(customers), "customers").unionByName(
        long_form(product_quality_counts(products), "products")
    )


def summary_report(customers: DataFrame, products: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Headline totals across both tables in one row.

    Both tables are tagged and unioned into one narrow relation (one text column),
    so all four totals come from a single aggregate: one scan of each table and
    one job, with exact distinct counts per source.
    """
    from_customers = F.col("from_customers")
    tagged = customers.select(F.lit(True).alias("from_customers"), F.col("country").alias("value")).unionByName(
        products.select(F.lit(False).alias("from_customers"), F.col("category").alias("value"))
    )
    return tagged.agg(
        F.lit("Summary Report").alias("report_type"),
        count_true(from_customers).alias("total_customers"),
        count_true(~from_customers).alias("total_products"),
        F.count_distinct(F.when(from_customers, F.col("value"))).alias("countries_served"),
        F.count_distinct(F.when(~from_customers, F.col("value"))).alias("product_categories"),
        as_of_column(as_of).alias("report_generated_at"),
        F.lit("Analysis completed").alias("status"),
    )


# Report name -> function of (customers, products, as_of).
REPORTS = {
    "customer_profile": (lambda c, p, t: customer_profile(c, t)),
    "product_profile": (lambda c, p, t: product_profile(p, t)),
    "customer_segmentation": (lambda c, p, t: customer_segmentation(c)),
    "category_inventory": (lambda c, p, t: category_inventory(p)),
    "segment_category_matrix": (lambda c, p, t: segment_category_matrix(c, p, t)),
    "monthly_trends": (lambda c, p, t: monthly_trends(c, p)),
    "data_quality": (lambda c, p, t: data_quality(c, p)),
    "summary_report": (lambda c, p, t: summary_report(c, p, t)),
}

# Columns of customers and products that the reports read.
CUSTOMER_REPORT_COLUMNS = (
    "customer_id",
    "email",
    "country",
    "registration_date",
    "is_active",
    "customer_segment",
)
PRODUCT_REPORT_COLUMNS = (
    "product_id",
    "category",
    "subcategory",
    "brand",
    "price",
    "is_available",
    "stock_quantity",
    "created_date",
)
