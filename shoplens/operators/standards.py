"""One spelling per value: which variant of a text is the standard, and putting it in place.

Two values are variants of each other when they differ only in accents, upper and lower
case, and white space at their ends. The variant that most rows hold is the standard.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.joins import lookup_join


def plain_spelling(value: str) -> str:
    """``value`` decomposed, without accents, in upper case and trimmed."""
    letters = (c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")
    return "".join(letters).upper().strip()


@F.pandas_udf(T.StringType())
def _plain_spelling(values: pd.Series) -> pd.Series:
    return values.map(plain_spelling)


def value_counts(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Rows per field and value: field, stored_value, row_count. ``fields`` maps columns to field names.

    All columns are counted in one pass, and partly before the shuffle.
    """
    values = F.array(*[F.struct(F.lit(name).alias("field"), F.col(column).alias("stored_value")) for column, name in fields.items()])
    return rows.select(F.inline(values)).where("stored_value is not null").groupBy("field", "stored_value").agg(F.count("*").alias("row_count"))


def standard_spellings(counts: DataFrame) -> DataFrame:
    """The standard of every counted value: field, stored_value, standard_value, row_count.

    ``counts`` may list a value several times, once per column that holds it. Of variants
    that equally many rows hold, the first in code-point order is the standard.
    """
    total = counts.groupBy("field", "stored_value").agg(F.sum("row_count").alias("row_count"))
    # Python sees each distinct value once, not every row.
    spelled = total.withColumn("spelling", _plain_spelling("stored_value"))
    best = F.min(F.struct((-F.col("row_count")).alias("rank"), F.col("stored_value").alias("value")))
    standards = spelled.groupBy("field", "spelling").agg(best["value"].alias("standard_value"))
    return spelled.join(standards, ["field", "spelling"]).select("field", "stored_value", "standard_value", "row_count")


def with_standard_values(rows: DataFrame, fields: Mapping[str, str], spellings: DataFrame) -> DataFrame:
    """``rows`` with the standard in place of every variant; everything else stays.

    Only values that change are looked up. Spark broadcasts them when their stored size
    allows it; beyond that, rows with a frequent value are dealt to several tasks.
    """

    def replace(table: DataFrame, column: str) -> DataFrame:
        changes = spellings.where((F.col("field") == fields[column]) & (F.col("stored_value") != F.col("standard_value")))
        lookup = changes.select(F.col("stored_value").alias(column), F.col("standard_value").alias("_standard"))
        found = lookup_join(table, lookup, column, "left", small=True)
        return found.withColumn(column, F.coalesce("_standard", column)).drop("_standard")

    return reduce(replace, fields, rows).select(*rows.columns)
