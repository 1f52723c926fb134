"""Partitioned table folders.

Rows are written under ``key=value`` folders and registered as a partitioned
catalog table, so a filter on the partition keys reads only matching folders
(``PartitionFilters`` in the plan). Spark lists partition columns last; the
reader restores the declared column order. An empty-string key value would
read back as NULL, so such rows are rejected before writing; NULL values form
their own partition.

Before writing, rows are range-partitioned on the partition keys followed by
a hash of the whole row. Each writer task then holds a contiguous run of key
values, so a partition folder gets one file (or a few at range boundaries),
while a hot key value (one country may hold a third of all rows) spans several
ranges and is written by several tasks instead of one. The number of writer
tasks follows the input's partition count, so it grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import month_start
from shoplens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Layout
from shoplens.sources import catalog


@dataclass(frozen=True)
class PartitionSpec:
    """How a table is laid out: its partition keys, in folder order, and the derived ones."""

    layout: Layout
    keys: tuple[str, ...]
    derived: tuple[tuple[str, str], ...]  # (new month column, source date column)
    reject_empty: tuple[str, ...]

    def derived_columns(self) -> list[Column]:
        return [month_start(source).alias(name) for name, source in self.derived]

    def extra_ddl(self) -> str:
        return ", ".join(f"`{name}` DATE" for name, _ in self.derived)


CUSTOMERS_BY_COUNTRY_MONTH = PartitionSpec(
    CUSTOMERS, ("country", "registration_month"), (("registration_month", "registration_date"),), ("country",)
)
PRODUCTS_BY_CATEGORY_MONTH = PartitionSpec(
    PRODUCTS, ("category", "created_month"), (("created_month", "created_date"),), ("category",)
)
ORDERS_BY_MONTH_COUNTRY = PartitionSpec(
    ORDERS, ("order_month", "shipping_country"), (("order_month", "order_date"),), ("shipping_country",)
)
ORDER_ITEMS_BY_MONTH = PartitionSpec(ORDER_ITEMS, ("created_month",), (("created_month", "created_at"),), ())


def accepted_rows(df: DataFrame, spec: PartitionSpec) -> DataFrame:
    """Rows whose text partition keys are not the empty string."""
    keep = F.lit(True)
    for key in spec.reject_empty:
        keep = keep & F.coalesce(F.col(key) != "", F.lit(True))
    return df.where(keep)


def range_by_partition(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows in ranges of the partition keys and a row hash, as the module describes."""
    writers = max(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartitionByRange(writers, *keys, F.xxhash64(*rows.columns))


def write_partitioned(spark: SparkSession, df: DataFrame, spec: PartitionSpec, table: str, location: str) -> None:
    """Writes every accepted row under partition folders and registers the table with its partitions."""
    rows = accepted_rows(df.select(*spec.layout.names), spec).select("*", *spec.derived_columns())
    range_by_partition(rows, spec.keys).write.mode("errorifexists").partitionBy(*spec.keys).parquet(location)
    catalog.create_table(
        spark, table, spec.layout, location, extra_columns=spec.extra_ddl(), partitioned_by=spec.keys
    )
    spark.catalog.recoverPartitions(table)


def read_partitioned(spark: SparkSession, table: str, spec: PartitionSpec, where: Column | None = None) -> DataFrame:
    """The table's rows with the declared columns in declared order and types.

    ``where`` may name partition keys (including derived month keys); it is
    applied before the projection so that it prunes partitions.
    """
    df = spark.table(table)
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.layout.columns])


def partition_counts(spark: SparkSession, table: str, spec: PartitionSpec) -> DataFrame:
    """One row per partition: its key values and row count."""
    return spark.table(table).groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("row_count"))


def folder_schema(spec: PartitionSpec) -> T.StructType:
    """The declared columns followed by the derived month keys."""
    return T.StructType(spec.layout.struct().fields + [T.StructField(n, T.DateType(), True) for n, _ in spec.derived])


def read_partitioned_folder(
    spark: SparkSession, location: str, spec: PartitionSpec, where: Column | None = None
) -> DataFrame:
    """Like :func:`read_partitioned`, straight from the folder: partition values are parsed
    with the declared types and a filter on the keys still prunes folders."""
    df = spark.read.schema(folder_schema(spec)).parquet(location)
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.layout.columns])


def folder_partition_counts(spark: SparkSession, location: str, spec: PartitionSpec) -> DataFrame:
    """Like :func:`partition_counts`, straight from the folder."""
    df = spark.read.schema(folder_schema(spec)).parquet(location)
    return df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("row_count"))
