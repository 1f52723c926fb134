"""Warehouse tables in the session catalog.

Tables are Parquet tables with explicit locations and the declared layouts
(text columns keep their ``VARCHAR(n)`` widths in the DDL). Rows are added by
writing new Parquet files into a table's current location, after the loaders
have checked the widths themselves: Spark's own insert check would silently
cut excess trailing spaces, while loaded rows must stay exactly as received.

Replacing a table's content never deletes files: the new content is written
to a fresh version folder and the table is pointed at it in one catalog
update, so a reader sees either the old or the new content, and a run that
stops part-way leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import Layout
from shoplens.session import run_token


def quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    return spark.catalog.databaseExists(namespace)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Creates the namespace unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def create_table(
    spark: SparkSession,
    table: str,
    layout: Layout,
    location: str,
    *,
    strict: bool = False,
    extra_columns: str = "",
    partitioned_by: tuple[str, ...] = (),
) -> None:
    """Creates a typed Parquet table at ``location``.

    By default an existing table is left untouched; with ``strict`` an existing
    table is an error (``TABLE_OR_VIEW_ALREADY_EXISTS``).
    """
    guard = "" if strict else "IF NOT EXISTS "
    columns = layout.ddl() + (f", {extra_columns}" if extra_columns else "")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {guard}{quote(table)} ({columns}) USING parquet{parts} LOCATION '{location}'")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where(F.col("col_name") == "Location").collect()
    return rows[0].data_type


def conform(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Selects the table's columns by name, in table order, cast to the table's types."""
    target = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def append_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Appends rows as they are (no deduplication) by adding files to the table's location."""
    conform(df, spark, table).write.mode("append").parquet(table_location(spark, table))
    spark.catalog.refreshTable(table)


def replace_rows(spark: SparkSession, table: str, df: DataFrame, versions_root: str) -> str:
    """Replaces the table's content with ``df`` by switching it to a new version folder."""
    location = f"{versions_root.rstrip('/')}/{run_token()}"
    conform(df, spark, table).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the catalog tables (not temporary views) in a namespace."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table of ``namespace``: (namespace, table_name, row_count).

    The table list is catalog metadata; the counts run as one Spark job.
    """
    names = list_tables(spark, namespace)
    schema = "namespace string, table_name string, row_count bigint"
    if not names:
        return spark.createDataFrame([], schema)
    counts = [
        spark.table(f"{namespace}.{name}").agg(
            F.lit(namespace).alias("namespace"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for name in names
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def free_namespace_name(spark: SparkSession, base: str, companions: tuple[str, ...] = ()) -> str:
    """``base`` if neither it nor ``base + suffix`` for any companion suffix exists,
    else the first such free ``base_<n>``."""

    def free(name: str) -> bool:
        return not any(namespace_exists(spark, name + suffix) for suffix in ("", *companions))

    if free(base):
        return base
    n = 2
    while not free(f"{base}_{n}"):
        n += 1
    return f"{base}_{n}"


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drops a namespace and its table entries; external table data stays."""
    if namespace_exists(spark, name):
        for table in list_tables(spark, name):
            spark.sql(f"DROP TABLE IF EXISTS {quote(name + '.' + table)}")
        spark.sql(f"DROP NAMESPACE IF EXISTS {quote(name)}")


@contextmanager
def scratch_namespace(
    spark: SparkSession, base: str, location: str, companions: tuple[str, ...] = ()
) -> Iterator[str]:
    """A namespace that exists only for the duration of one run.

    It takes the name ``base`` when that, and ``base + suffix`` for each companion
    suffix, are free. On exit the namespace and any companions the run created are
    dropped with their table entries; table data lives outside their folders and stays.
    """
    name = free_namespace_name(spark, base, companions)
    create_namespace(spark, name, location)
    try:
        yield name
    finally:
        for suffix in (*companions, ""):
            drop_namespace(spark, name + suffix)
