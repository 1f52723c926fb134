"""Repeated reports over a warehouse table that is held in memory while it grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.reports import customer_profile
from shoplens.operators.validation import split_by_width
from shoplens.plans.loading import Warehouse, too_long_sql
from shoplens.schemas import CUSTOMERS
from shoplens.session import new_run_folder
from shoplens.sources import catalog, raw

PROFILE = (
    "total_customers bigint, countries_count bigint, active_customers bigint, premium_customers bigint, "
    "earliest_registration date, latest_registration date"
)


class MemoryTable:
    """A catalog table kept in the cluster's memory, on disk where it doesn't fit.

    An append refreshes the cached table, so the next query sees the new rows.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        spark.catalog.cacheTable(table)

    def append(self, rows: DataFrame) -> None:
        catalog.append_rows(self.spark, self.table, rows)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def release(self) -> None:
        self.spark.catalog.uncacheTable(self.table)


def customer_reports_by_year(spark: SparkSession, customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Appends registrations year by year to the table ``customers`` and reports on it after each.

    Rows with a too-long value go to quarantine; those without a registration date come
    last. Returns one row per year: registration_year, rows_appended and the profile of all
    customers stored by then.
    """
    name, quarantine = warehouse.create(spark, "customers")
    valid, rejected = split_by_width(customers, CUSTOMERS)
    catalog.append_rows(spark, quarantine, rejected)
    year = F.year("registration_date")
    years = valid.groupBy(year.alias("year")).count().orderBy(F.asc_nulls_last("year")).collect()  # one row per calendar year
    table, reports = MemoryTable(spark, name), []
    try:
        for calendar_year, appended in years:
            table.append(valid.where(year.eqNullSafe(F.lit(calendar_year))))
            profile = customer_profile(table.rows(), dt.datetime.now(dt.timezone.utc)).drop("analysis_timestamp").first()
            reports.append((calendar_year, appended, *(profile[c.split()[0]] for c in PROFILE.split(", "))))
    finally:
        table.release()
    return spark.createDataFrame(reports, f"registration_year int, rows_appended bigint, {PROFILE}")


def run_memory_table(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "memory_table")
    with catalog.scratch_namespace(spark, "analytics", f"{root}/catalog/analytics.db", ("_quarantine",)) as namespace:
        return customer_reports_by_year(spark, raw.customers(spark, folder), Warehouse(namespace, root))


MEMORY_TABLE_SQL = f"""
WITH valid AS (SELECT *, year(registration_date) AS y FROM customers WHERE NOT ({too_long_sql(CUSTOMERS)})),
years AS (SELECT y, count(*) AS n FROM valid GROUP BY 1)
SELECT CAST(years.y AS INTEGER) AS registration_year, any_value(n) AS rows_appended, count(*) AS total_customers,
       count(DISTINCT country) AS countries_count, count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE customer_segment = 'Premium') AS premium_customers,
       min(registration_date) AS earliest_registration, max(registration_date) AS latest_registration
FROM years JOIN valid ON years.y IS NULL OR valid.y <= years.y GROUP BY years.y
"""
