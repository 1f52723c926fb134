"""Tables loaded by one process and opened by another."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

import pytest

from shoplens.operators.reports import REPORTS
from shoplens.plans import lasting_warehouse as lasting
from shoplens.plans import loading
from shoplens.schemas import CUSTOMERS
from shoplens.sources import catalog, raw
from shoplens.sources.report_store import ReportStore
from shoplens.sources.table_log import Entry, TableLog
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_rows


@pytest.fixture(scope="module")
def loaded_elsewhere(tmp_path_factory) -> str:
    """The folder of two warehouses that another Python process and JVM has filled."""
    root = tmp_path_factory.mktemp("lasting")
    code = f"""
from shoplens.session import build_session
from shoplens.plans import lasting_warehouse as lasting
spark = build_session("local[4]", **{{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": "{root}/catalog"}})
lasting.run_load_partitioned_warehouse(spark, "{data_root()}/odd", "{root}/partitioned").collect()
lasting.run_reports_from_warehouse(spark, "{data_root()}/odd", "{root}/plain").collect()
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, env=os.environ | {"PYTHONPATH": os.getcwd()})
    return str(root)


def test_partitions_reopen_with_all_rows(spark, odd_dir, loaded_elsewhere):
    warehouse = lasting.PartitionedWarehouse(spark, f"{loaded_elsewhere}/partitioned")
    counts = warehouse.partition_counts().collect()
    assert_same_rows(counts, duck_rows(odd_dir, lasting.LOAD_PARTITIONED_WAREHOUSE_SQL))
    for raw_name, name in lasting.WAREHOUSE_TABLES.items():
        back, landed = warehouse.read(name), raw.read_raw(spark, odd_dir, raw_name)
        assert back.schema == lasting.LAYOUTS[name].struct()
        assert Counter(back.unionByName(warehouse.quarantined(name)).collect()) == Counter(landed.collect())


def test_a_partition_filter_leaves_the_rest_unread(spark, loaded_elsewhere):
    warehouse = lasting.PartitionedWarehouse(spark, f"{loaded_elsewhere}/partitioned")
    for country in (None, "", "Germany"):
        rows = warehouse.read("customers", lasting.in_text(country))
        assert {r.country for r in rows.collect()} == {country}
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "text_key" in plan[plan.index("PartitionFilters") : plan.index("PushedFilters")]
    undated = warehouse.read("orders", lasting.in_month(None)).select("order_date").distinct().collect()
    assert undated == [(None,)]


def test_reports_rerun_one_date_of_an_earlier_load(spark, odd_dir, loaded_elsewhere):
    root, day = f"{loaded_elsewhere}/plain", lasting.RUN_DATE
    valid = loading.open_table(spark, root, "customers")
    other = lasting.reports_from_warehouse(spark, root, dt.date(2024, 1, 2)).collect()
    again = lasting.reports_from_warehouse(spark, root, day).collect()
    assert {r.report_name for r in again} == set(REPORTS)
    assert Counter((r.report_name, *r.cells) for r in again) == Counter((r.report_name, *r.cells) for r in other)
    profile = next(r.cells for r in again if r.report_name == "customer_profile")
    assert str(valid.count()) in profile
    assert {r.run_date for r in ReportStore(spark, f"{root}/reports").stored_counts().collect()} == {day, dt.date(2024, 1, 2)}


def test_unfinished_batches_stay_out_of_table_and_catalog(spark, sf0001, scratch):
    warehouse = lasting.PartitionedWarehouse(spark, scratch)
    rows = raw.customers(spark, sf0001)
    finished = warehouse.append("customers", rows)
    warehouse.log.record(finished)
    before = warehouse.read("customers").count()
    warehouse.append("customers", rows)  # the job stops before it records the batch
    assert warehouse.read("customers").count() == before
    with catalog.scratch_namespace(spark, "unfinished", f"{scratch}/catalog") as namespace:
        warehouse.register(namespace)
        assert spark.table(f"{namespace}.customers").count() == before


def test_a_replacement_hides_earlier_folders(spark, scratch):
    log = TableLog(spark, scratch)
    assert log.read("customers", CUSTOMERS.struct()).count() == 0
    for path, replaces in (("a", False), ("b", True), ("c", False)):
        log.record([Entry("customers", path, replaces), Entry("other", path)])
    assert log.paths("customers") == ["b", "c"]
    assert log.paths("other") == ["a", "b", "c"]
