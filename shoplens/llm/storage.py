"""Intermediate tables in the shared folder, so that lost executors cost no lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
