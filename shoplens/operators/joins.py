"""Joining a large table to a lookup keyed by a column that may have hot values.

One key of the large side may hold a third of all rows (a guest account's orders, a
bestseller's order lines, or simply NULL), and a plain shuffle join sends all of a key's
rows to one task. :func:`lookup_join` deals them out, in the same way for every size of table:

* rows with a NULL key match nothing and are spread by a hash of the row;
* both sides are shuffled for this join alone, which lets adaptive execution split a
  partition that a hot key has made too large;
* with ``salts`` above one, each lookup row is copied that many times and every key's
  rows go to as many tasks, however few they are. Only for lookups of few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 4_096


def lookup_join(large: DataFrame, lookup: DataFrame, key: str, how: str = "left", salts: int = 1, small: bool = False) -> DataFrame:
    """``large.join(lookup, key, how)`` for a ``lookup`` with at most one row per key.

    Only a ``small`` lookup may be broadcast. Spark guesses sizes from compressed files, so
    it would also send lookups of millions of rows through the driver.

    ``how`` is one of ``left``, ``inner``, ``left_semi`` or ``left_anti``. The
    output has the columns of the plain join, in the same order.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salt = F.when(F.col(key).isNull(), -1 - F.pmod(row_hash, F.lit(NULL_SPREAD))).otherwise(F.pmod(row_hash, F.lit(salts)))
    # NULL keys get a value and a negative salt, which no lookup row has.
    value = F.coalesce(F.col(key), F.lit(0).cast(large.schema[key].dataType))
    spread = large.withColumns({"_key": value, "_salt": salt})
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    copied = lookup.where(F.col(key).isNotNull()).withColumnRenamed(key, "_key").withColumn("_salt", copies)
    if not small:
        copied = copied.hint("merge")
    joined = spread.join(copied, ["_key", "_salt"], how).drop("_key", "_salt")
    return joined.select(key, *[c for c in joined.columns if c != key])
