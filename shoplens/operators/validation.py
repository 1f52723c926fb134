"""Checking raw rows against declared column widths.

A value is too long when, after removing trailing spaces (U+0020 only), it has
more characters (Unicode code points) than its column's declared width; NULL
values never are. Content, case and format are not judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import any_of, too_long, trimmed_length
from shoplens.schemas import Layout

TOO_LONG = "too_long"


def row_too_long(layout: Layout) -> Column:
    """True when any text column of the row is too long for its declared width."""
    return any_of([too_long(name, width) for name, width in layout.widths.items()])


def width_violations(df: DataFrame, layout: Layout, id_column: str) -> DataFrame:
    """One row per too-long value: the row's id, column_name, value_length, declared_length.

    All checks of a row are one array expression, exploded after filtering, so the
    table is read once and rows without violations produce nothing.
    """
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                trimmed_length(name).cast("int").alias("value_length"),
                F.lit(width).cast("int").alias("declared_length"),
            )
            for name, width in layout.widths.items()
        ]
    )
    bad = F.filter(checks, lambda c: c["value_length"] > c["declared_length"])
    return df.select(F.col(id_column), F.explode(bad).alias("v")).select(
        id_column, "v.column_name", "v.value_length", "v.declared_length"
    )


def split_by_width(df: DataFrame, layout: Layout, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows, too-long rows), both with the input's columns unchanged.

    With ``folder``, a single pass over ``df`` stores them there, in ``too_long=false`` and
    ``too_long=true``, and both are read from what is stored. A part without rows may have no folder.
    """
    flag = row_too_long(layout)
    if not folder:
        return df.where(~flag), df.where(flag)
    if layout.widths:
        df.withColumn(TOO_LONG, flag).write.partitionBy(TOO_LONG).parquet(folder)
    else:  # no value can be too long, and a plain write is cheaper
        df.write.parquet(f"{folder}/{TOO_LONG}=false")
    stored = df.sparkSession.read.schema(layout.struct().add(TOO_LONG, "boolean")).parquet(folder)
    return stored.where(~F.col(TOO_LONG)).drop(TOO_LONG), stored.where(TOO_LONG).drop(TOO_LONG)


def width_counts(df: DataFrame, layout: Layout) -> tuple[int, int]:
    """(rows read, rows with a too-long value) in one pass that reads only text columns."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(row_too_long(layout)).alias("bad")).collect()[0]
    return int(row["rows"]), int(row["bad"])
