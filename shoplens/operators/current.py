"""Collapsing versioned rows to one current row per key.

The winner of each key is the greatest of flat structs that hold the ranking
columns first. Spark compares structs field by field with NULL lowest, which is
exactly "greatest first, NULL oldest". The aggregate is split into a partial step
before the shuffle and a final step after it, so a key with very many
versions is reduced inside each input partition and never gathers its rows
in one task. Callers name the columns they need, and only these and the ranking
are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import null_count

ORDER_RANKING = ("updated_at", "order_status", "total_amount")
CUSTOMER_RANKING = ("last_login_timestamp", "registration_date", "email")
PRODUCT_RANKING = ("last_updated", "created_date", "price")


def greatest_rows(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[str], columns: Sequence[str] = (), fewest_nulls: bool = False
) -> DataFrame:
    """One row per combination of ``keys``: the row greatest by ``ranking`` (NULL lowest).

    With ``fewest_nulls`` the row with fewer NULL columns wins a tie on the ranking, then
    the one whose first columns are filled. A hash of the whole row decides between rows
    that still tie, so that every choice of ``columns`` sees the same row. Otherwise the returned columns decide. The output has
    the keys and ``columns``, or all columns if none are named, in the order of ``df``.
    """
    wanted = [c for c in df.columns if c in keys or not columns or c in columns]
    fields = [F.col(c) for c in ranking]
    if fewest_nulls:
        filled = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in df.columns])
        fields += [(-null_count(df.columns)).alias("_nulls"), filled.alias("_filled"), F.xxhash64(*df.columns).alias("_hash")]
    fields += [F.col(c) for c in wanted if c not in ranking and c not in keys]
    rows = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    return rows.select(*[F.col(c if c in keys else f"_row.{c}") for c in wanted])


def orders_latest_state(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """The current row of each order in the feed: latest ``updated_at``, then the
    greatest ``order_status``, then the greatest ``total_amount``, then the version
    with fewest NULL columns. Arrival order plays no part. ``columns`` are those
    wanted besides the order id; all if none are named."""
    known = shop_orders.where(F.col("order_id").isNotNull())
    return greatest_rows(known, ["order_id"], ORDER_RANKING, columns, fewest_nulls=True)


def order_version_history(shop_orders: DataFrame) -> DataFrame:
    """Every version of each order with the span in which it held.

    Versions are told apart by ``updated_at``; of rows that share it, the one stays that
    :func:`orders_latest_state` would choose. ``version`` counts from the oldest, which
    is the one without a time if there is any. A version holds from its ``updated_at``
    until before ``valid_to``, which is NULL for the current one.
    """
    known = shop_orders.where(F.col("order_id").isNotNull())
    versions = greatest_rows(known, ["order_id", "updated_at"], ORDER_RANKING[1:], fewest_nulls=True)
    by_age = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("updated_at"))
    return versions.select(
        "*",
        F.row_number().over(by_age).alias("version"),
        F.lead("updated_at").over(by_age).alias("valid_to"),
        F.lead(F.lit(1)).over(by_age).isNull().alias("is_current"),
    )


def customer_current_view(customers: DataFrame, *columns: str) -> DataFrame:
    """The most recently seen record of each customer id, with ``columns`` or all."""
    return greatest_rows(customers.where(F.col("customer_id").isNotNull()), ["customer_id"], CUSTOMER_RANKING, columns)


def product_current_view(products: DataFrame, *columns: str) -> DataFrame:
    """The most recently updated catalog record of each product id, with ``columns`` or all."""
    return greatest_rows(products.where(F.col("product_id").isNotNull()), ["product_id"], PRODUCT_RANKING, columns)
