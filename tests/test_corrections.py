"""Hand-worked cases: currency codes, time zones, renamed columns and stopped compactions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.expressions import as_of_column
from shoplens.operators import inventory, quality
from shoplens.plans import report_jobs
from shoplens.schemas import ORDERS
from shoplens.sources import raw
from shoplens.sources.report_store import ReportStore


def test_a_line_break_spoils_a_currency_code(spark):
    row = dict.fromkeys(ORDERS.names)
    rows = [tuple((row | {"order_id": i, "currency": c}).values()) for i, c in enumerate(["USD", "USD\n", "usd"])]
    found = quality.orders_quality(spark.createDataFrame(rows, ORDERS.struct())).first()
    assert found.bad_currency == 2


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_times_without_a_zone_follow_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instant = dt.datetime(2025, 9, 1)
        same = spark.range(1).select(as_of_column(instant) == as_of_column("2025-09-01 00:00:00")).first()[0]
        assert same
        view = spark.sql("SELECT 1L product_id, 'c' category, 'b' brand, 5 stock_quantity, 2.00BD price, true is_available")
        for sold, stale in (("2025-06-02 23:59:59", 1), ("2025-06-03 00:00:00", 0)):
            lines = spark.sql(f"SELECT 1L product_id, TIMESTAMP_NTZ'{sold}' created_at")
            assert inventory.stale_inventory(view, lines, instant).count() == stale
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_renamed_column_is_an_error(spark, sf0001, scratch):
    raw.customers(spark, sf0001).withColumnRenamed("email", "mail").write.parquet(f"{scratch}/customers.parquet")
    with pytest.raises(ValueError, match="email"):
        raw.customers(spark, scratch)


def test_opening_a_raw_table_reads_its_schema_once(spark, sf0001):
    spark.sparkContext.setJobGroup("open-raw-table", "")
    try:
        raw.customers(spark, sf0001)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("open-raw-table")) <= 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_reports_without_an_instant_carry_the_present(spark, sf0001, scratch):
    """The machine runs in one zone, the session in another."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        store, day = ReportStore(spark, scratch), dt.date(2025, 9, 1)
        report_jobs.report_suite(spark, raw.customers(spark, sf0001), raw.products(spark, sf0001), day, store)
        stamped = store.read("customer_profile", day).select(F.unix_timestamp("analysis_timestamp")).first()[0]
        assert abs(dt.datetime.now().timestamp() - stamped) < 600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
