"""Analytics over the current state of each order.

Every function here takes ``current`` — the order feed collapsed by
:func:`shoplens.operators.current.orders_latest_state` — so the collapse is
computed once and shared. Amounts are never converted between currencies;
text keys are grouped exactly as stored.

Skew: one guest account may hold a large share of all orders. Whenever orders
meet the customer dimension, they are first aggregated per customer (a
partial aggregate runs before the shuffle, so the guest's orders shrink to one
row per input partition), and only those per-customer rows are joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import asc_nulls_last, count_true, exact_mean, month_start, percentage
from shoplens.operators.joins import lookup_join

MONEY_TOTAL = "decimal(38,2)"


def _money_sum(c: str):
    return F.sum(c).cast(MONEY_TOTAL)


def monthly_order_revenue(current: DataFrame) -> DataFrame:
    """Orders, buyers and order value per (month of order_date, currency)."""
    return (
        current.groupBy(month_start("order_date").alias("month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("customer_id").alias("buyer_count"),
            _money_sum("total_amount").alias("revenue"),
            exact_mean("total_amount").alias("avg_order_value"),
        )
        .orderBy(*asc_nulls_last("month", "currency"))
    )


def revenue_by_country_month(current: DataFrame) -> DataFrame:
    """Order count, revenue, discounts and taxes per (month, shipping_country, currency)."""
    return (
        current.groupBy(month_start("order_date").alias("month"), "shipping_country", "currency")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            _money_sum("total_amount").alias("revenue"),
            _money_sum("discount_amount").alias("discount_total"),
            _money_sum("tax_amount").alias("tax_total"),
        )
        .orderBy(*asc_nulls_last("month", "shipping_country", "currency"))
    )


def payment_method_mix(current: DataFrame) -> DataFrame:
    """Orders and revenue per (month, payment_method, currency)."""
    return (
        current.groupBy(month_start("order_date").alias("month"), "payment_method", "currency")
        .agg(F.count(F.lit(1)).alias("order_count"), _money_sum("total_amount").alias("revenue"))
        .orderBy(*asc_nulls_last("month", "payment_method", "currency"))
    )


def order_status_breakdown(current: DataFrame) -> DataFrame:
    """Current orders per status with each status's share of all current orders.

    The grand total is a scalar subquery over the (small) per-status counts, so
    no window gathers rows into a single partition.
    """
    per_status = current.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = per_status.select(F.sum("order_count")).scalar()
    return per_status.select(
        "order_status",
        "order_count",
        percentage(F.col("order_count"), total).alias("share_percentage"),
    ).orderBy(F.desc("order_count"), F.asc_nulls_last("order_status"))


def customer_order_summary(current: DataFrame) -> DataFrame:
    """Per (customer_id, currency): orders, amount spent, first and last order dates."""
    return (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            _money_sum("total_amount").alias("total_spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _per_customer(current: DataFrame, keys: tuple[str, ...], *aggs) -> DataFrame:
    """Current orders with a customer, reduced to one row per (customer_id, *keys)."""
    return current.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(*aggs)


def segment_revenue(current: DataFrame, customer_view: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per (customer segment, customer country, order currency)."""
    per_customer = _per_customer(
        current, ("currency",), F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")
    )
    joined = per_customer.join(customer_view.select("customer_id", "customer_segment", "country"), "customer_id")
    return (
        joined.groupBy("customer_segment", "country", "currency")
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.count(F.lit(1)).alias("buyer_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .orderBy(*asc_nulls_last("customer_segment", "country", "currency"))
    )


def repeat_customer_rate(current: DataFrame, customer_view: DataFrame) -> DataFrame:
    """Share of buying customers with two or more current orders, per segment."""
    per_customer = _per_customer(current, (), F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(customer_view.select("customer_id", "customer_segment"), "customer_id")
    return (
        joined.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            count_true(F.col("n") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_percentage", percentage(F.col("repeat_buyers"), F.col("buyers")))
        .orderBy(F.asc_nulls_last("customer_segment"))
    )


def registration_cohort_orders(current: DataFrame, customer_view: DataFrame) -> DataFrame:
    """Orders and buyers per (registration-month cohort, order month)."""
    per_customer = _per_customer(
        current.withColumn("order_month", month_start("order_date")), ("order_month",), F.count(F.lit(1)).alias("n")
    )
    cohorts = customer_view.select("customer_id", month_start("registration_date").alias("cohort_month"))
    return (
        per_customer.join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.sum("n").cast("bigint").alias("order_count"), F.count(F.lit(1)).alias("buyers"))
        .orderBy(*asc_nulls_last("cohort_month", "order_month"))
    )


def monthly_active_buyers(current: DataFrame) -> DataFrame:
    """Distinct and first-time buyers per order month.

    Orders are first reduced to one row per (customer, month); a customer's
    first month is then a window over that customer's few monthly rows.
    """
    per_month = (
        current.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        per_month.withColumn("first_month", first)
        .groupBy("month")
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.count(F.lit(1)).alias("buyers"),
            count_true(F.col("month") == F.col("first_month")).alias("new_buyers"),
        )
        .orderBy("month")
    )


def orphan_orders(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose customer is NULL or absent from every customers row.

    The guest account's many orders meet the customer ids through
    :func:`shoplens.operators.joins.lookup_join`, which keeps hot keys out of
    the shuffle.
    """
    known = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    flagged = lookup_join(current.select("order_id", "customer_id"), known, "customer_id", "left")
    reason = F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("unknown_customer"))
    return flagged.where(F.col("known").isNull()).select("order_id", "customer_id", reason.alias("reason"))


def order_total_reconciliation(current: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each current order's total next to the sum of its order lines, and the difference.

    Lines are aggregated per order before the join, so both join sides hold at
    most one row per order.
    """
    lines = (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_price").alias("items_total"))
    )
    return current.select("order_id", "total_amount").join(lines, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.col("items_total").cast(MONEY_TOTAL).alias("items_total"),
        (F.col("total_amount") - F.col("items_total")).cast(MONEY_TOTAL).alias("difference"),
    )


def approx_monthly_buyers(shop_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per order month over every feed row (HyperLogLog++)."""
    return (
        shop_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    )


def approx_order_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact order count with approximate median and 90th percentile of totals per currency.

    ``percentile_approx`` returns values of the group; with ``accuracy`` 10000 the
    rank error is at most n / 10000.
    """
    return (
        current.where(F.col("total_amount").isNotNull())
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "currency",
            "order_count",
            F.col("q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        )
    )


def order_line_gap(current: DataFrame, order_items: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Per (order month, current status): orders whose total and line total are both known,
    how many differ by more than ``tolerance``, and the sum and largest size of those gaps.

    Lines are summed per order before the join, as in :func:`order_total_reconciliation`.
    """
    lines = (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("total_price").alias("items_total"))
    )
    orders_now = current.select("order_id", "total_amount", month_start("order_date").alias("month"), "order_status")
    gap = (F.col("total_amount") - F.col("items_total")).cast(MONEY_TOTAL)
    off = F.abs(F.col("gap")) > F.lit(Decimal(tolerance))
    return (
        orders_now.join(lines, "order_id")
        .withColumn("gap", gap)
        .where(F.col("gap").isNotNull())
        .groupBy("month", "order_status")
        .agg(
            F.count(F.lit(1)).alias("orders_checked"),
            count_true(off).alias("orders_with_gap"),
            F.sum(F.when(off, F.col("gap"))).cast(MONEY_TOTAL).alias("total_gap"),
            F.max(F.when(off, F.abs(F.col("gap")))).cast(MONEY_TOTAL).alias("largest_gap"),
        )
        .orderBy(*asc_nulls_last("month", "order_status"))
    )


def customer_lifetime_value(current: DataFrame, customer_view: DataFrame) -> DataFrame:
    """Per known customer and order currency: registration cohort, current orders, revenue,
    first and last order dates, and days from registration to the first order.

    Orders are reduced to one row per (customer, currency) before the join with the
    customer view, so the guest account's orders never gather in one task.
    """
    per_customer = _per_customer(
        current,
        ("currency",),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = customer_view.select(
        "customer_id", "registration_date", month_start("registration_date").alias("cohort_month")
    )
    return per_customer.join(customers, "customer_id").select(
        "customer_id",
        "currency",
        "cohort_month",
        "order_count",
        "revenue",
        "first_order_date",
        "last_order_date",
        F.datediff("first_order_date", "registration_date").alias("days_to_first_order"),
    )


def order_book_by_month(versions: DataFrame) -> DataFrame:
    """How many orders stood in each status at each month end, and their value, per currency.

    ``versions`` are the rows of :func:`shoplens.operators.current.order_version_history`; those without an
    ``updated_at`` have no known start and are left out. A version adds to its group in the month
    it starts and takes the same away in the month the next one starts, so a running sum over
    these monthly changes gives the book without copying any order into every month.
    """
    amount = F.coalesce("total_amount", F.lit(0))
    priced = F.col("total_amount").isNotNull().cast("bigint")

    def change(time: str, sign: int) -> Column:
        fields = {"month": month_start(time), "orders": F.lit(sign), "priced": priced * sign, "amount": amount * sign}
        return F.struct(*[c.alias(n) for n, c in fields.items()])

    group = ["order_status", "currency"]
    sums = ["orders", "priced", "amount"]
    known = versions.where(F.col("updated_at").isNotNull())
    changes = known.select(*group, F.inline(F.array(change("updated_at", 1), change("valid_to", -1)))).where("month is not null")
    monthly = changes.groupBy("month", *group).agg(*[F.sum(c).alias(c) for c in sums])
    by_month = Window.partitionBy(*group).orderBy("month")
    # Over one row per month and group, so all of them fit in a task.
    last_month = F.max("month").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    standing = monthly.select("month", *group, *[F.sum(c).over(by_month).alias(c) for c in sums], until.alias("until"))
    return standing.where("orders > 0").select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
        *group,
        F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(38,2)").alias("amount"),
    )
