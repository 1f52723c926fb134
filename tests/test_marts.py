"""Stored tables for analysts: joined sales, standard spellings and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecast, standards
from shoplens.plans import marts
from shoplens.schemas import RAW_LAYOUTS
from shoplens.sources.table_log import TableLog
from tests.conftest import data_root
from tests.oracle import assert_same_rows, compare, duck_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["sales_mart", "standardize_values"])
def test_query_matches_reference(spark, folder_name, name):
    compare(spark, f"{data_root()}/{folder_name}", getattr(marts, name), getattr(marts, f"{name.upper()}_SQL"))


def test_rerun_replaces_the_sales_table(spark, sf0001, odd_dir, scratch):
    marts.sales_mart(spark, sf0001, scratch)
    again = marts.sales_mart(spark, odd_dir, scratch)
    reopened = TableLog(spark, scratch).read("sales_mart", again.schema)
    assert_same_rows(reopened.collect(), duck_rows(odd_dir, marts.SALES_MART_SQL))


def test_standard_tables_keep_everything_else(spark, odd_dir, scratch):
    marts.standardize_values(spark, odd_dir, scratch)
    landing = f"{scratch}/landing"
    for name, fields in marts.SPELLED.items():
        stored = TableLog(spark, scratch).read(name, RAW_LAYOUTS[name].struct())
        stored.write.parquet(f"{landing}/{name}.parquet")
        untouched = [c for c in stored.columns if c not in fields]
        before = spark.read.parquet(f"{odd_dir}/{name}.parquet").select(*untouched)
        assert_same_rows(stored.select(*untouched).collect(), before.collect())
    # On its own result the job has nothing left to change.
    again = marts.standardize_values(spark, landing, f"{scratch}/again")
    assert again.count() > 0 and again.where("stored_value <> standard_value").count() == 0


def test_variants_share_the_most_frequent_spelling(spark):
    values = ["Côte", "cote ", "cote ", "COTÉ", " côte", "b", "B", "", "  ", None, "canceled", "cancelled"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    counts = standards.value_counts(rows, {"v": "place"})
    found = {r.stored_value: (r.standard_value, r.row_count) for r in standards.standard_spellings(counts).collect()}
    assert found == {
        **{v: ("cote ", 1) for v in ("Côte", "COTÉ", " côte")},
        "cote ": ("cote ", 2),
        "b": ("B", 1),
        "B": ("B", 1),
        "": ("", 1),
        "  ": ("", 1),
        "canceled": ("canceled", 1),
        "cancelled": ("cancelled", 1),
    }
    replaced = standards.with_standard_values(rows, {"v": "place"}, standards.standard_spellings(counts))
    assert sorted(str(r.v) for r in replaced.collect()) == sorted(str(found[v][0] if v is not None else None) for v in values)


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_year_repeated(spark, folder_name):
    folder = f"{data_root()}/{folder_name}"
    rows = marts.category_demand_forecast(spark, folder).collect()
    view = marts.current.product_current_view(marts.raw.products(spark, folder))
    monthly = forecast.category_months(marts.raw.order_items(spark, folder), view).collect()
    units = {(r.category, r.month): r.units for r in monthly}
    running = max(month for _, month in units)
    assert len(rows) == 24 * len({c for c, month in units if month < running})
    assert all(r.forecast_units >= 0 for r in rows)
    past = [r for r in rows if r.month < running]
    assert 2 * len(past) == len(rows)
    assert all(r.actual_units == units.get((r.category, r.month), 0) for r in past)
    assert all(r.actual_units is None for r in rows if r.month >= running)
    error = sum(abs(r.forecast_units - r.actual_units) for r in past)
    repeated = sum(abs(units.get((r.category, r.month.replace(year=r.month.year - 1)), 0) - r.actual_units) for r in past)
    assert error <= repeated


def test_forecast_of_steady_growth_is_exact(spark):
    first = dt.date(2022, 1, 1)
    months = [dt.date(first.year + i // 12, 1 + i % 12, 1) for i in range(37)]
    rows = [(c, m, n * (1 + m.month) * 2 ** (m.year - 2022)) for c, n in (("a", 10), (None, 30)) for m in months]
    found = forecast.category_demand_forecast(spark.createDataFrame(rows, "category string, month date, units bigint"), damping=1.0).collect()
    expected = {(c, m.replace(year=m.year + y)): n * (1 + m.month) * 2 ** (2 + y) for c, n in (("a", 10), (None, 30)) for y in (0, 1) for m in months[24:36]}
    assert {(r.category, r.month): round(r.forecast_units, 6) for r in found} == expected
    empty = spark.createDataFrame([], "category string, month date, units bigint")
    assert forecast.category_demand_forecast(empty).count() == 0
    assert forecast.category_demand_forecast(spark.createDataFrame(rows, empty.schema).where(F.col("month") == first)).count() == 0
