"""Job behaviour on small rows built here: reruns, strict creation, width rules,
partition round trips and pruning, report-store reruns and restartable merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.operators.current import orders_latest_state
from shoplens.operators.reconcile import multiset_reconciliation_counts
from shoplens.plans import loading, merging
from shoplens.plans.loading import Warehouse
from shoplens.plans.report_jobs import export_reports, report_suite, report_suite_rerun
from shoplens.schemas import CUSTOMERS, ORDERS, PRODUCTS, PROBE
from shoplens.sources import catalog, partitioned
from shoplens.sources.report_store import ReportStore

D = dt.date
T = dt.datetime


def customers_df(spark):
    # Made-up customers: repeated ids, an exact copy, padded and non-ASCII values.
    rows = [
        (1, "Ana", "Ruiz", "a@example.com", None, None, None, None, "12345", "Perú", D(2024, 1, 31), None, True, "Premium"),
        (1, "Ana", "Ruiz", "", None, None, None, None, "12345", "Perú", D(2024, 1, 1), None, True, "Premium"),
        (2, "Bo", "Li", None, None, None, None, None, "1234567890   ", "Perú", D(2024, 2, 29), None, None, "Premium"),
        (None, "X", "Y", "no-at-sign", None, None, None, None, "12345678901", None, None, None, True, "Premium"),
        (3, "Cé", "Dü", "@", None, None, None, None, None, "", D(2024, 2, 1), None, False, "premium"),
        (3, "Cé", "Dü", "@", None, None, None, None, None, "", D(2024, 2, 1), None, False, "premium"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS.struct())


def test_width_rule_trailing_spaces_and_code_points(spark, scratch):
    wh = Warehouse("wtest_ns", scratch)
    violations = loading.ingest(spark, wh, "customers", customers_df(spark)).collect()
    # Only the 11-character zip code is too long; the padded 10-character one fits.
    assert [(r.customer_id, r.column_name, r.value_length, r.declared_length) for r in violations] == [
        (None, "zip_code", 11, 10)
    ]
    stored = spark.table(wh.table("customers"))
    assert stored.count() == 5
    padded = stored.where(F.col("customer_id") == 2).select("zip_code").collect()[0][0]
    assert padded == "1234567890   ", "valid rows are stored unchanged"
    assert spark.table(wh.quarantine_table("customers")).count() == 1


def test_currency_width_counts_code_points(spark, scratch):
    # Made-up order rows: a three-letter non-ASCII currency fits, four letters do not.
    rows = [
        (1, 1, None, None, Decimal("1.00"), "ÉÜÖ", "paid", None, None, None, None, None, None, None, None, None),
        (2, 1, None, None, Decimal("1.00"), "EURO", "paid", None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ORDERS.struct())
    wh = Warehouse("ctest_ns", scratch)
    got = loading.ingest(spark, wh, "shop_orders", df).collect()
    assert [(r.order_id, r.column_name) for r in got] == [(2, "currency")]


def test_load_appends_and_overwrite_is_rerun_safe(spark, sf0001, scratch):
    from shoplens.sources import raw

    sources = {name: raw.read_raw(spark, sf0001, name) for name in loading.RAW_SOURCES}
    wh = Warehouse("ltest_ns", scratch)
    first = {r.table_name: r for r in loading.load_warehouse(spark, sources, wh).collect()}
    second = {r.table_name: r for r in loading.load_warehouse(spark, sources, wh).collect()}
    for name, row in first.items():
        assert row.rows_loaded + row.rows_quarantined == row.rows_read
        assert row.table_rows == row.rows_loaded
        assert second[name].table_rows == 2 * row.rows_loaded
    replaced = {r.table_name: r for r in loading.load_warehouse(spark, sources, wh, replace=True).collect()}
    again = {r.table_name: r for r in loading.load_warehouse(spark, sources, wh, replace=True).collect()}
    assert replaced == again
    for name, row in replaced.items():
        assert row.table_rows == row.rows_loaded
    valid, _ = loading.split_by_width(sources["customers"], CUSTOMERS)
    counts = multiset_reconciliation_counts(valid, spark.table(wh.table("customers")).select(*CUSTOMERS.names))
    assert counts["missing_rows"] == 0 and counts["extra_rows"] == 0
    quarantined = spark.table(wh.quarantine_table("customers")).count()
    assert quarantined == replaced["customers"].rows_quarantined
    _, rejected = loading.split_by_width(sources["customers"], CUSTOMERS)
    stored_rejects = spark.table(wh.quarantine_table("customers")).select(*CUSTOMERS.names)
    counts = multiset_reconciliation_counts(rejected, stored_rejects)
    assert counts["missing_rows"] == 0 and counts["extra_rows"] == 0, "quarantine holds exactly the too-long rows"
    assert catalog.list_tables(spark, "ltest_ns") == ["customers", "order_items", "orders", "products"]


def test_verified_load_is_strict(spark, scratch):
    # Made-up probe rows, one with a name over the declared width.
    rows = [(1, "Alice", T(2025, 8, 27, 10)), (1, "Alice", T(2025, 8, 27, 10)), (2, None, None), (3, "x" * 51, None)]
    df = spark.createDataFrame(rows, PROBE.struct())
    result = loading.verified_load(spark, df, "vtest_ns", "probe", f"{scratch}/probe").collect()[0]
    assert result.asDict() == {
        "rows_read": 4,
        "rows_rejected": 1,
        "rows_written": 3,
        "rows_back": 3,
        "missing_rows": 0,
        "extra_rows": 0,
    }
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        loading.verified_load(spark, df, "vtest_ns", "probe", f"{scratch}/probe2")


def test_partition_round_trip_and_pruning(spark, scratch):
    df = customers_df(spark)
    spec = partitioned.CUSTOMERS_BY_COUNTRY_MONTH
    catalog.create_namespace(spark, "ptest_ns", f"{scratch}/ns")
    partitioned.write_partitioned(spark, df, spec, "ptest_ns.customers", f"{scratch}/customers")
    back = partitioned.read_partitioned(spark, "ptest_ns.customers", spec)
    assert back.columns == CUSTOMERS.names
    assert back.schema == CUSTOMERS.struct()
    expected = df.where(F.coalesce(F.col("country") != "", F.lit(True)))
    counts = multiset_reconciliation_counts(expected, back)
    assert counts == {"rows_written": 4, "rows_back": 4, "missing_rows": 0, "extra_rows": 0}
    keys = {(r.country, r.registration_month, r.row_count) for r in partitioned.partition_counts(spark, "ptest_ns.customers", spec).collect()}
    assert keys == {("Perú", D(2024, 1, 1), 2), ("Perú", D(2024, 2, 1), 1), (None, None, 1)}
    pruned = partitioned.read_partitioned(
        spark,
        "ptest_ns.customers",
        spec,
        (F.col("country") == "Perú") & (F.col("registration_month") == F.lit(D(2024, 2, 1))),
    )
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    files = pruned.inputFiles()
    assert files and all("registration_month=2024-02-01" in f for f in files)
    assert pruned.count() == 1


def test_report_store_rerun_replaces_only_its_date(spark, scratch):
    customers = customers_df(spark)
    # Made-up catalog rows.
    products = spark.createDataFrame(
        [
            (1, None, "Tools", "Hand", "A", Decimal("1.00"), None, None, None, None, None, None, None, True, 2, D(2024, 1, 5), None),
            (2, None, "Tools", "Power", "B", Decimal("0.00"), None, None, None, None, None, None, None, False, -3, D(2024, 4, 1), None),
        ],
        PRODUCTS.struct(),
    )
    store = ReportStore(spark, f"{scratch}/store")
    listed = report_suite_rerun(spark, customers, products, D(2025, 1, 1), D(2025, 1, 2), store, T(2025, 1, 1))
    rows = listed.collect()
    assert len(rows) == 16
    by_key = {(r.report_name, r.run_date): r.row_count for r in rows}
    assert by_key[("data_quality", D(2025, 1, 1))] == 2
    assert by_key[("customer_profile", D(2025, 1, 2))] == 1
    again = report_suite(spark, customers, products, D(2025, 1, 1), store, T(2025, 1, 1)).collect()
    assert {(r.report_name, r.row_count) for r in again} == {
        (k[0], v) for k, v in by_key.items() if k[1] == D(2025, 1, 1)
    }
    exported = export_reports(spark, store, D(2025, 1, 1), f"{scratch}/export").collect()
    assert {(r.report_name, r.rows_exported) for r in exported} == {
        (k[0], v) for k, v in by_key.items() if k[1] == D(2025, 1, 1)
    }


def test_merge_is_restartable_and_batching_free(spark, sf001, scratch):
    from shoplens.sources import raw

    feed = raw.shop_orders(spark, sf001)
    expected = orders_latest_state(feed)
    part = F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(5))
    batches = [(b, feed.where(part == b)) for b in range(5)]
    root = f"{scratch}/current"
    # Stop after three batches, then restart with all five: the first three are skipped.
    merging.merge_order_updates(spark, batches[:3], root)
    table = merging.CurrentOrdersTable(spark, root)
    assert table.merge(1, batches[1][1]) is False
    final = merging.merge_order_updates(spark, batches, root)
    counts = multiset_reconciliation_counts(expected, final)
    assert counts["missing_rows"] == 0 and counts["extra_rows"] == 0
    other = merging.merge_order_updates(spark, [(0, feed)], f"{scratch}/one_batch")
    counts = multiset_reconciliation_counts(expected, other)
    assert counts["missing_rows"] == 0 and counts["extra_rows"] == 0


def test_a_merge_leaves_other_ranges_alone(spark, sf0001, scratch):
    from shoplens.sources import raw

    feed = raw.shop_orders(spark, sf0001).where("order_id is not null")
    table = merging.CurrentOrdersTable(spark, scratch, range_ids=100)
    table.merge(0, feed)
    before = table.folders()
    assert len(before) > 3
    table.merge(1, feed.where("order_id between 100 and 199").withColumn("updated_at", F.lit("2030-01-01").cast("timestamp_ntz")))
    after = table.folders()
    assert {r for r in before if before[r] != after[r]} == {"1"}
    assert table.read().where("updated_at = '2030-01-01'").count() == table.read().where("order_id between 100 and 199").count()
    assert table.read().count() == feed.select("order_id").distinct().count()
