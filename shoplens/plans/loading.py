"""Loading raw tables into typed warehouse tables.

``load_warehouse`` creates the namespace and the four typed tables (customers,
products, orders, order_items) if absent, checks every raw row against the
declared column widths, and adds the valid rows to their table while rows with
a too-long value go whole to a quarantine table of the same name in the
``<namespace>_quarantine`` namespace. Nothing is deduplicated. In ``replace``
mode each table and its quarantine get exactly this run's rows, switched in
atomically, so a rerun (also after a stop part-way) yields identical tables.

Each table needs one pass over its text columns for the counts and one pass
per destination for the writes; the four tables load concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.reconcile import multiset_reconciliation
from shoplens.operators.validation import split_by_width, width_counts, width_violations
from shoplens.schemas import PROBE, RAW_LAYOUTS, WAREHOUSE_TABLES, Column, Layout
from shoplens.sources import catalog, raw
from shoplens.sources.table_log import Entry, TableLog
from shoplens.session import new_run_folder

LOAD_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, table_rows bigint"


def unbounded(layout: Layout) -> Layout:
    """The same columns with plain text types, for quarantined rows that exceed the widths."""
    return Layout(layout.name, tuple(Column(c.name, c.dtype) for c in layout.columns), layout.key)


@dataclass(frozen=True)
class Warehouse:
    """A namespace of warehouse tables whose files live under ``root``."""

    namespace: str
    root: str

    @property
    def quarantine_namespace(self) -> str:
        return f"{self.namespace}_quarantine"

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def quarantine_table(self, name: str) -> str:
        return f"{self.quarantine_namespace}.{name}"

    def location(self, name: str, area: str = "tables") -> str:
        return f"{self.root.rstrip('/')}/{area}/{name}/base"

    def versions(self, name: str, area: str = "tables") -> str:
        return f"{self.root.rstrip('/')}/{area}/{name}/versions"

    def create(self, spark: SparkSession, raw_name: str) -> tuple[str, str]:
        """Creates the namespaces, the typed table and its quarantine table if absent."""
        catalog.create_namespace(spark, self.namespace, f"{self.root}/catalog/{self.namespace}.db")
        catalog.create_namespace(
            spark, self.quarantine_namespace, f"{self.root}/catalog/{self.quarantine_namespace}.db"
        )
        layout = RAW_LAYOUTS[raw_name]
        name = WAREHOUSE_TABLES[raw_name]
        catalog.create_table(spark, self.table(name), layout, self.location(name))
        catalog.create_table(
            spark, self.quarantine_table(name), unbounded(layout), self.location(name, "quarantine")
        )
        return self.table(name), self.quarantine_table(name)


def load_table(spark: SparkSession, warehouse: Warehouse, raw_name: str, rows: DataFrame, replace: bool) -> tuple:
    """Loads one raw table; returns (table_name, rows_read, rows_loaded, rows_quarantined, table_rows)."""
    layout = RAW_LAYOUTS[raw_name]
    name = WAREHOUSE_TABLES[raw_name]
    table, quarantine = warehouse.create(spark, raw_name)
    rows_read, rows_bad = width_counts(rows, layout)
    valid, rejected = split_by_width(rows, layout)
    if replace:
        catalog.replace_rows(spark, table, valid, warehouse.versions(name))
        catalog.replace_rows(spark, quarantine, rejected, warehouse.versions(name, "quarantine"))
    else:
        catalog.append_rows(spark, table, valid)
        catalog.append_rows(spark, quarantine, rejected)
    table_rows = spark.table(table).count()
    # A later session finds the tables by their location, long after this one's catalog has gone.
    folders = {name: table, f"{name}_quarantine": quarantine}
    TableLog(spark, warehouse.root).record(
        Entry(n, catalog.table_location(spark, t), replaces=True) for n, t in folders.items()
    )
    return (name, rows_read, rows_read - rows_bad, rows_bad, table_rows)


def load_warehouse(
    spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: Warehouse, replace: bool = False
) -> DataFrame:
    """Loads each raw table in ``sources`` (keyed by raw name) and returns per-table counts."""
    items = list(sources.items())
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        results = list(pool.map(lambda kv: load_table(spark, warehouse, kv[0], kv[1], replace), items))
    return spark.createDataFrame(results, LOAD_SCHEMA)


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a warehouse table that any earlier run has stored under ``root``."""
    raw_name = next(r for r, n in WAREHOUSE_TABLES.items() if n == name)
    return TableLog(spark, root).read(name, RAW_LAYOUTS[raw_name].struct())


def ingest(spark: SparkSession, warehouse: Warehouse, raw_name: str, rows: DataFrame) -> DataFrame:
    """Appends valid rows of one raw table, quarantines the rest, and lists every too-long value."""
    layout = RAW_LAYOUTS[raw_name]
    table, quarantine = warehouse.create(spark, raw_name)
    valid, rejected = split_by_width(rows, layout)
    catalog.append_rows(spark, table, valid)
    catalog.append_rows(spark, quarantine, rejected)
    return width_violations(rows, layout, layout.key)


def verified_load(spark: SparkSession, rows: DataFrame, namespace: str, table: str, location: str) -> DataFrame:
    """Strictly creates the probe table at ``location``, appends the rows, reads them back
    through a fresh registration of the location and reconciles both ways.

    Rows whose name is too long for ``VARCHAR(50)`` are not written. A second run
    with the same table name fails because the table exists.
    """
    catalog.create_namespace(spark, namespace)
    qualified = f"{namespace}.{table}"
    catalog.create_table(spark, qualified, PROBE, location, strict=True)
    rows_read, rows_rejected = width_counts(rows, PROBE)
    valid, _ = split_by_width(rows, PROBE)
    catalog.append_rows(spark, qualified, valid)
    reopened = f"{qualified}_reopened"
    catalog.create_table(spark, reopened, PROBE, location, strict=True)
    columns = ["rows_written", "rows_back", "missing_rows", "extra_rows"]
    counts = multiset_reconciliation(valid.select(*PROBE.names), spark.table(reopened)).select(*columns).first()
    # The table is external: this drops the second catalog entry, not the files.
    spark.sql(f"DROP TABLE {catalog.quote(reopened)}")
    schema = ", ".join(f"{c} bigint" for c in ["rows_read", "rows_rejected", *columns])
    return spark.createDataFrame([(rows_read, rows_rejected, *counts)], schema)


# Runnable versions over a landing folder. Each works in a fresh folder under the
# shared checkpoint folder and a namespace that exists only for the run.

RAW_SOURCES = ("customers", "products", "shop_orders", "order_items")


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: raw.read_raw(spark, folder, name) for name in RAW_SOURCES}


def _run_in_scratch(spark: SparkSession, label: str, body, materialize: bool = False):
    """Runs ``body`` with a warehouse in a fresh folder and a namespace that exists only
    for the run. A result that reads catalog tables is checkpointed (``materialize``)
    before the catalog entries are dropped; other results only read files, which stay."""
    root = new_run_folder(spark, label)
    location = f"{root}/catalog/analytics.db"
    with catalog.scratch_namespace(spark, "analytics", location, companions=("_quarantine",)) as namespace:
        result = body(Warehouse(namespace, root), root)
        if materialize:
            result = result.checkpoint(eager=True)
    return result


def run_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return _run_in_scratch(spark, "load_warehouse", lambda wh, _: load_warehouse(spark, _sources(spark, folder), wh))


def run_load_warehouse_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    return _run_in_scratch(
        spark,
        "load_warehouse_overwrite",
        lambda wh, _: load_warehouse(spark, _sources(spark, folder), wh, replace=True),
    )


def run_catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    def body(wh: Warehouse, _root: str) -> DataFrame:
        load_warehouse(spark, _sources(spark, folder), wh)
        return catalog.table_inventory(spark, wh.namespace)

    return _run_in_scratch(spark, "catalog_inventory", body, materialize=True)


def _run_ingest(spark: SparkSession, folder: str, raw_name: str) -> DataFrame:
    return _run_in_scratch(
        spark, f"ingest_{raw_name}", lambda wh, _: ingest(spark, wh, raw_name, raw.read_raw(spark, folder, raw_name))
    )


def run_ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run_ingest(spark, folder, "customers")


def run_ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    return _run_ingest(spark, folder, "products")


def run_ingest_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run_ingest(spark, folder, "shop_orders")


def run_verified_load(spark: SparkSession, folder: str) -> DataFrame:
    return _run_in_scratch(
        spark,
        "verified_load",
        lambda wh, root: verified_load(
            spark, raw.smoke_rows(spark, folder), wh.namespace, "smoke_probe", f"{root}/durable/smoke_probe"
        ),
    )


def too_long_sql(layout: Layout) -> str:
    checks = [
        f"coalesce(length(rtrim({name}, ' ')) > {width}, false)" for name, width in layout.widths.items()
    ]
    return " OR ".join(checks) if checks else "false"


def _load_counts_sql(raw_name: str) -> str:
    layout = RAW_LAYOUTS[raw_name]
    return f"""
SELECT '{WAREHOUSE_TABLES[raw_name]}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) FILTER (WHERE NOT bad) AS table_rows
FROM (SELECT ({too_long_sql(layout)}) AS bad FROM {raw_name})
"""


def _violations_sql(raw_name: str) -> str:
    layout = RAW_LAYOUTS[raw_name]
    parts = " UNION ALL ".join(
        f"SELECT {layout.key}, '{name}' AS column_name, CAST(length(rtrim({name}, ' ')) AS INTEGER) AS value_length,"
        f" {width} AS declared_length FROM {raw_name}"
        for name, width in layout.widths.items()
    )
    return f"SELECT * FROM ({parts}) WHERE value_length > declared_length"


# Reference SQL over the raw tables. On a namespace that is empty before the
# run, both load modes report table_rows equal to rows_loaded.
LOAD_WAREHOUSE_SQL = " UNION ALL ".join(_load_counts_sql(n) for n in RAW_SOURCES)
LOAD_WAREHOUSE_OVERWRITE_SQL = LOAD_WAREHOUSE_SQL
CATALOG_INVENTORY_SQL = (
    "SELECT 'analytics' AS namespace, table_name, rows_loaded AS row_count FROM ("
    + LOAD_WAREHOUSE_SQL
    + ")"
)
INGEST_CUSTOMERS_SQL = _violations_sql("customers")
INGEST_PRODUCTS_SQL = _violations_sql("products")
INGEST_SHOP_ORDERS_SQL = _violations_sql("shop_orders")
VERIFIED_LOAD_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE bad) AS rows_rejected,
       count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE NOT bad) AS rows_back,
       0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM (SELECT ({too_long_sql(PROBE)}) AS bad FROM smoke_rows)
"""
