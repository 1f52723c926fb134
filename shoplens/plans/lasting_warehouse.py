"""The lasting warehouse: partitioned tables in storage that any later session can open.

Tables are partitioned by a text column and a month. A folder name can't tell NULL from the
empty string, so the text key has a dash before the value: NULL has no key, the empty
string has ``-``. The columns themselves are stored unchanged beside the keys.

:func:`load_partitioned_warehouse` fills the tables, :func:`reports_from_warehouse` computes the daily
reports from tables that an earlier run has loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import month_start
from shoplens.operators.reports import REPORTS
from shoplens.operators.validation import split_by_width
from shoplens.plans import loading
from shoplens.plans.report_jobs import report_suite
from shoplens.plans.reports import RUN_AS_OF
from shoplens.plans.sqlparts import month_sql
from shoplens.schemas import RAW_LAYOUTS, WAREHOUSE_TABLES, Layout
from shoplens.session import new_run_folder, run_token
from shoplens.sources import catalog, raw
from shoplens.sources.partitioned import range_by_partition
from shoplens.sources.report_store import ReportStore
from shoplens.sources.table_log import Entry, TableLog

# Text column and date column that partition each table.
PARTITIONS: dict[str, tuple[str | None, str]] = {
    "customers": ("country", "registration_date"),
    "products": ("category", "created_date"),
    "orders": ("shipping_country", "order_date"),
    "order_items": (None, "created_at"),
}
LAYOUTS: dict[str, Layout] = {name: RAW_LAYOUTS[raw_name] for raw_name, name in WAREHOUSE_TABLES.items()}
KEYS = {"batch": T.StringType(), "text_key": T.StringType(), "month_key": T.DateType()}
PARTITION_ROWS = "table_name string, partition_text string, partition_month date, row_count bigint"


def text_key(value: Column) -> Column:
    return F.concat(F.lit("-"), value)


def in_text(value: str | None) -> Column:
    """Rows of the partitions whose text column is exactly ``value``; ``None`` is NULL."""
    return F.col("text_key").isNull() if value is None else F.col("text_key") == f"-{value}"


def in_month(month: dt.date | None) -> Column:
    """Rows of the partitions of ``month`` (its first day); ``None`` is NULL."""
    return F.col("month_key").isNull() if month is None else F.col("month_key") == F.lit(month)


def partition_spec(entry: str) -> str:
    """A partition as the catalog lists it (``key=value/...``, escaped like a folder), in SQL."""
    values = [part.split("=", 1) for part in entry.split("/")]
    return ", ".join(
        f"{key} = null" if value in ("null", "__HIVE_DEFAULT_PARTITION__") else f"{key} = {sql_text(unquote(value))}"
        for key, value in values
    )


def sql_text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class PartitionedWarehouse:
    """Partitioned tables under ``root``, readable in any session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = TableLog(spark, root)

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, rows: DataFrame) -> list[Entry]:
        """Writes valid rows to the table and too-long ones to its quarantine; :meth:`TableLog.record` shows them."""
        layout, (text, date) = LAYOUTS[name], PARTITIONS[name]
        valid, rejected = split_by_width(rows.select(*layout.names), layout)
        batch = run_token()
        key = text_key(F.col(text)) if text else F.lit(None).cast("string")
        keyed = valid.select("*", key.alias("text_key"), month_start(date).alias("month_key"))
        entries = [Entry(name, f"{self._folder(name)}/batch={batch}"), Entry(f"{name}_quarantine", f"{self._folder(name)}_quarantine/{batch}")]
        range_by_partition(keyed, ("text_key", "month_key")).write.partitionBy("text_key", "month_key").parquet(entries[0].path)
        rejected.write.parquet(entries[1].path)
        return entries

    def keyed(self, name: str) -> DataFrame:
        """A table's rows with its partition keys."""
        fields = LAYOUTS[name].struct().fields + [T.StructField(k, t) for k, t in KEYS.items()]
        return self.log.read(name, T.StructType(fields), self._folder(name))

    def read(self, name: str, *where: Column) -> DataFrame:
        """A table's rows as declared. ``where`` takes :func:`in_text` and :func:`in_month`, which
        leave other partitions unread."""
        rows = reduce(DataFrame.where, where, self.keyed(name))
        return rows.select(*LAYOUTS[name].names)

    def quarantined(self, name: str) -> DataFrame:
        return self.log.read(f"{name}_quarantine", LAYOUTS[name].struct())

    def register(self, namespace: str) -> None:
        """Enters the tables in the session's catalog, with the partitions of finished batches only."""
        catalog.create_namespace(self.spark, namespace)
        extra = ", ".join(f"`{k}` {t.simpleString()}" for k, t in KEYS.items())
        for name, layout in LAYOUTS.items():
            table = f"{namespace}.{name}"
            finished = {p.rsplit("batch=", 1)[1] for p in self.log.paths(name)}
            catalog.create_table(self.spark, table, layout, self._folder(name), extra_columns=extra, partitioned_by=tuple(KEYS))
            if not finished:
                continue
            self.spark.catalog.recoverPartitions(table)
            entries = [r.partition for r in self.spark.sql(f"SHOW PARTITIONS {catalog.quote(table)}").collect()]
            left = [e for e in entries if e.split("/")[0].removeprefix("batch=") not in finished]
            if left:  # the table is external, so this drops the entries and no file
                specs = ", ".join(f"PARTITION ({partition_spec(e)})" for e in left)
                self.spark.sql(f"ALTER TABLE {catalog.quote(table)} DROP {specs}")

    def partition_counts(self) -> DataFrame:
        """Stored rows per table and partition, counted from file footers: ``PARTITION_ROWS``."""
        counts = [
            self.keyed(name)
            .groupBy("text_key", "month_key")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.substring("text_key", 2, 1_000).alias("partition_text"),
                F.col("month_key").alias("partition_month"),
                "row_count",
            )
            for name in LAYOUTS
        ]
        return reduce(DataFrame.unionByName, counts)


def load_partitioned_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, namespace: str) -> DataFrame:
    """Appends the raw tables in ``sources`` to the warehouse at ``root`` and returns its partitions.

    Too-long rows go whole to quarantine; nothing is deduplicated. All tables show the new
    rows together, once everything is written.
    """
    warehouse = PartitionedWarehouse(spark, root)
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        written = list(pool.map(lambda kv: warehouse.append(WAREHOUSE_TABLES[kv[0]], kv[1]), sources.items()))
    warehouse.log.record(entry for entries in written for entry in entries)
    warehouse.register(namespace)
    return PartitionedWarehouse(spark, root).partition_counts()


def reports_from_warehouse(
    spark: SparkSession, root: str, run_date: dt.date, as_of: dt.datetime | None = None
) -> DataFrame:
    """Computes the eight reports from the warehouse that :func:`shoplens.plans.loading.load_warehouse` left at
    ``root`` and stores them under ``run_date``, in place of an earlier run for that date only.

    Returns the stored rows: report_name, run_date, cells (the values as text, without the run instant).
    """
    store = ReportStore(spark, f"{root.rstrip('/')}/reports")
    tables = (loading.open_table(spark, root, name) for name in ("customers", "products"))
    report_suite(spark, *tables, run_date, store, as_of)
    return reduce(DataFrame.unionByName, (stored_cells(store, name, run_date) for name in REPORTS))


def stored_cells(store: ReportStore, report_name: str, run_date: dt.date) -> DataFrame:
    """One stored report as rows of text cells."""
    rows = store.read(report_name, run_date)
    cells = [F.col(f"`{c}`").cast("string") for c in rows.columns if c not in ("analysis_timestamp", "report_generated_at")]
    return rows.select(F.lit(report_name).alias("report_name"), F.lit(run_date).alias("run_date"), F.array(*cells).alias("cells"))


# Runnable versions over a landing folder. ``root`` is where the warehouse stays; by
# default each run gets a fresh one.

RUN_DATE = dt.date(2024, 1, 1)


def run_load_partitioned_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_folder(spark, "load_partitioned_warehouse")
    sources = {name: raw.read_raw(spark, folder, name) for name in WAREHOUSE_TABLES}
    with catalog.scratch_namespace(spark, "analytics", f"{root}/catalog/{run_token()}") as namespace:
        return load_partitioned_warehouse(spark, sources, root, namespace)


def run_reports_from_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Reports from the warehouse at ``root``, which is filled from ``folder`` first if it is empty."""
    root = root or new_run_folder(spark, "reports_from_warehouse")
    if not TableLog(spark, root).paths("customers"):
        with catalog.scratch_namespace(spark, "analytics", f"{root}/catalog/analytics.db", ("_quarantine",)) as namespace:
            sources = {name: raw.read_raw(spark, folder, name) for name in ("customers", "products")}
            loading.load_warehouse(spark, sources, loading.Warehouse(namespace, root))
    return reports_from_warehouse(spark, root, RUN_DATE, RUN_AS_OF)


def _partition_sql(raw_name: str) -> str:
    name = WAREHOUSE_TABLES[raw_name]
    text, date = PARTITIONS[name]
    return (
        f"SELECT '{name}' AS table_name, {text or 'CAST(NULL AS VARCHAR)'} AS partition_text, {month_sql(date)} AS partition_month,"
        f" count(*) AS row_count FROM {raw_name} WHERE NOT ({loading.too_long_sql(RAW_LAYOUTS[raw_name])}) GROUP BY 2, 3"
    )


LOAD_PARTITIONED_WAREHOUSE_SQL = " UNION ALL ".join(map(_partition_sql, WAREHOUSE_TABLES))
