"""How long customers wait for their parcels, with exact percentiles inside groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import month_start

MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: str, end: str) -> Column:
    """Microseconds from one zone-less time to another, whatever the session's time zone."""
    gap = F.col(end) - F.col(start)
    parts = ((F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)) * 60 + F.extract(F.lit("MINUTE"), gap)).cast("bigint")
    return parts * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")


def ranked_values(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Per group of ``keys`` the values at rank ceil(share * n) of its n non-NULL ones, exactly.

    Rows are counted per range of ``width`` first, which tells the range that holds each
    rank. Only values of those ranges are then counted one by one. Both counts start inside
    each input partition, so a group with a third of all rows never gathers them in a task.
    Groups are compared with NULL equal to NULL.
    """
    known = rows.where(F.col(value).isNotNull()).withColumn("_range", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        known.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", "count", F.sum("count").over(running).alias("_upto"), F.sum("count").over(group).alias("_n"))
    )
    ranks = F.array(*[F.struct(F.lit(n).alias("name"), F.ceil(F.col("_n") * F.lit(s)).alias("rank")) for n, s in shares.items()])
    wanted = (
        ranges.withColumn("_rank", F.explode(ranks))
        .where((F.col("_rank.rank") <= F.col("_upto")) & (F.col("_rank.rank") > F.col("_upto") - F.col("count")))
        .select(*keys, "_range", "_rank.name", (F.col("_rank.rank") - F.col("_upto") + F.col("count")).alias("_within"))
    )
    # One row per value, each with all ranks that its range holds.
    places = wanted.groupBy(*keys, "_range").agg(F.collect_list(F.struct("name", "_within")).alias("_places"))
    values = _null_safe_join(known.groupBy(*keys, "_range", value).count(), places, [*keys, "_range"])
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = values.withColumn("_last", F.sum("count").over(inside)).withColumn("_place", F.explode("_places"))
    hit = (F.col("_place._within") <= F.col("_last")) & (F.col("_place._within") > F.col("_last") - F.col("count"))
    return found.where(hit).groupBy(*keys).agg(
        *[F.max(F.when(F.col("_place.name") == n, F.col(value))).alias(n) for n in shares]
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])


def fulfilment_times(current_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Hours from order to dispatch and to delivery, per order month and shipping country.

    An order is shipped with its first parcel and delivered with its last, once every parcel is.
    Negative waits count as they are; parcels without a known order are left out.
    """
    parcels = (
        shipments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("shipped_at").alias("shipped_at"),
            F.when(F.count_if(F.col("delivered_at").isNull()) == 0, F.max("delivered_at")).alias("delivered_at"),
        )
    )
    keys = ["month", "shipping_country"]
    orders = current_orders.join(parcels, "order_id", "left").select(
        month_start("order_date").alias("month"),
        "shipping_country",
        "shipped_at",
        "delivered_at",
        micros_between("order_timestamp", "shipped_at").alias("ship"),
        micros_between("order_timestamp", "delivered_at").alias("delivery"),
    )
    result = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_at").alias("shipped_orders"),
        F.count("delivered_at").alias("delivered_orders"),
    )
    waits = {
        "ship": {"ship_hours_p50": 0.5},
        "delivery": {"delivery_hours_p50": 0.5, "delivery_hours_p90": 0.9},
    }
    for value, shares in waits.items():
        result = _null_safe_join(result, ranked_values(orders, keys, value, shares, MICROS_PER_HOUR), keys, "left")
    hours = [(F.col(n) / MICROS_PER_HOUR).alias(n) for shares in waits.values() for n in shares]
    return result.select(*keys, "orders", "shipped_orders", "delivered_orders", *hours)
