"""The daily report job, its rerun check and the export of stored reports.

``report_suite`` computes the eight reports over customers and products at one
instant and stores each under its run date (see
:class:`shoplens.sources.report_store.ReportStore`). The two inputs are pruned
to the columns the reports read and persisted once, since all eight reports
scan them; the reports then run concurrently as independent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.reports import CUSTOMER_REPORT_COLUMNS, PRODUCT_REPORT_COLUMNS, REPORTS
from shoplens.operators.reconcile import multiset_reconciliation_counts
from shoplens.plans.reports import RUN_AS_OF
from shoplens.session import new_run_folder
from shoplens.sources import raw
from shoplens.sources.export import read_delimited, write_delimited
from shoplens.sources.report_store import ReportStore

SUITE_SCHEMA = "report_name string, run_date date, row_count bigint"
EXPORT_SCHEMA = "report_name string, run_date date, rows_exported bigint"


def report_suite(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    run_date: dt.date,
    store: ReportStore,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Computes and stores the eight reports for ``run_date``; returns rows stored per report."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)  # with its zone, which may differ from the session's
    c = customers.select(*CUSTOMER_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    p = products.select(*PRODUCT_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
            counts = list(
                pool.map(
                    lambda item: (item[0], run_date, store.write(item[0], run_date, item[1](c, p, as_of))),
                    REPORTS.items(),
                )
            )
    finally:
        c.unpersist()
        p.unpersist()
    return spark.createDataFrame(counts, SUITE_SCHEMA)


def report_suite_rerun(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    first: dt.date,
    second: dt.date,
    store: ReportStore,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Runs the suite for ``first``, then ``second``, then ``first`` again, and lists the store."""
    for run_date in (first, second, first):
        report_suite(spark, customers, products, run_date, store, as_of)
    return store.stored_counts()


def export_report(spark: SparkSession, store: ReportStore, name: str, run_date: dt.date, folder: str) -> tuple:
    """Exports one stored report and verifies the export reads back equal as a multiset."""
    stored = store.read(name, run_date)
    target = f"{folder.rstrip('/')}/{name}"
    write_delimited(stored, target)
    back = read_delimited(spark, target, stored.schema)
    counts = multiset_reconciliation_counts(stored, back)
    if counts["missing_rows"] or counts["extra_rows"]:
        raise ValueError(f"export of {name} for {run_date} does not read back equal: {counts}")
    return (name, run_date, counts["rows_back"])


def export_reports(spark: SparkSession, store: ReportStore, run_date: dt.date, folder: str) -> DataFrame:
    """Exports one run date's stored reports as delimited text, one folder per report.

    Each export is read back and compared with the stored report as a multiset;
    a difference is an error. The eight exports run concurrently. Returns the
    data lines exported per report.
    """
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        results = list(pool.map(lambda name: export_report(spark, store, name, run_date, folder), REPORTS))
    return spark.createDataFrame(results, EXPORT_SCHEMA)


# Runnable versions over a landing folder, each in a fresh store.

RUN_DATE = dt.date(2025, 9, 1)
RERUN_DATES = (dt.date(2025, 9, 1), dt.date(2025, 9, 2))


def run_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    store = ReportStore(spark, new_run_folder(spark, "report_suite"))
    return report_suite(spark, raw.customers(spark, folder), raw.products(spark, folder), RUN_DATE, store, RUN_AS_OF)


def run_report_suite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    store = ReportStore(spark, new_run_folder(spark, "report_suite_rerun"))
    first, second = RERUN_DATES
    return report_suite_rerun(
        spark, raw.customers(spark, folder), raw.products(spark, folder), first, second, store, RUN_AS_OF
    ).checkpoint(eager=True)


def run_export_reports(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "export_reports")
    store = ReportStore(spark, f"{root}/store")
    report_suite(spark, raw.customers(spark, folder), raw.products(spark, folder), RUN_DATE, store, RUN_AS_OF)
    return export_reports(spark, store, RUN_DATE, f"{root}/export").select(
        "report_name", "run_date", F.col("rows_exported").cast("bigint")
    )


def _stored_counts_sql(run_dates: tuple[dt.date, ...], count_name: str = "row_count") -> str:
    from shoplens.plans import reports as report_plans

    parts = []
    for run_date in run_dates:
        for name in REPORTS:
            sql = getattr(report_plans, f"{name.upper()}_SQL")
            parts.append(
                f"SELECT '{name}' AS report_name, DATE '{run_date.isoformat()}' AS run_date,"
                f" (SELECT count(*) FROM ({sql})) AS {count_name}"
            )
    return " UNION ALL ".join(parts)


REPORT_SUITE_SQL = _stored_counts_sql((RUN_DATE,))
REPORT_SUITE_RERUN_SQL = _stored_counts_sql(RERUN_DATES)
EXPORT_REPORTS_SQL = _stored_counts_sql((RUN_DATE,), "rows_exported")
