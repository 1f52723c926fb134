"""Reading the raw landing tables with their declared schemas.

A landing folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. A file without one of the declared columns, or with
other types, fails loudly instead of flowing on with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import RAW_LAYOUTS, Layout


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str, layout: Layout | None = None) -> DataFrame:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema."""
    layout = layout or RAW_LAYOUTS[table]
    path = table_path(folder, table)
    stored = set(spark.read.parquet(path).columns)  # one schema read, not one per column
    missing = [c for c in layout.names if c not in stored]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(layout.struct()).parquet(path)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "customers")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "products")


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "shop_orders")


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "order_items")


def smoke_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "smoke_rows")
