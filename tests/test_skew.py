"""Queries stay exact when one customer and one product hold a third of all rows,
with joins forced through shuffles and adaptive execution splitting hot partitions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens.plans import marts, order_analytics
from shoplens.plans import orders as plans
from shoplens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from shoplens.operators.joins import lookup_join
from shoplens.sources import raw
from tests.oracle import assert_same_rows, compare

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """A landing folder of made-up rows with a guest account and a bestseller."""
    rng = random.Random(7)
    folder = str(tmp_path_factory.mktemp("hot"))
    day = dt.date(2024, 1, 1)
    customers = [
        (i, None, None, f"c{i}@example.com", None, None, None, None, None, rng.choice(["DE", "FR", "Perú", None]),
         day + dt.timedelta(days=rng.randrange(400)), None, rng.random() < 0.7,
         rng.choice(["Premium", "Standard", "Basic", "premium", None]))
        for i in range(1, 201)
    ]
    products = [
        (i, None, rng.choice(["Tools", "Toys", "Books", None]), rng.choice(["A", "B", None]), None,
         Decimal(rng.randrange(100, 5000)) / 100, None, None, None, None, None, None, None, True, 5,
         day, dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(100)))
        for i in range(1, 51)
    ]
    orders = []
    for order_id in range(1, 3001):
        cust = 1 if rng.random() < 0.34 else (None if rng.random() < 0.05 else rng.randrange(2, 230))
        created = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(8000))
        for version, status in enumerate(rng.sample(["pending", "paid", "shipped", "returned", "cancelled"], rng.randrange(1, 3))):
            orders.append((order_id, cust, created.date(), created, Decimal(rng.randrange(-100, 90000)) / 100,
                           rng.choice(["USD", "EUR", "usd"]), status, rng.choice(["card", "Card", None]), None, None,
                           None, rng.choice(["DE", "FR"]), Decimal("0.00"), Decimal("1.00"), created,
                           created + dt.timedelta(hours=version)))
    items = []
    for item_id in range(1, 9001):
        product = 1 if rng.random() < 0.34 else (None if rng.random() < 0.03 else rng.randrange(2, 60))
        order_id = None if rng.random() < 0.05 else rng.randrange(1, 3100)
        qty = rng.choice([1, 2, 3, 0, -1, None])
        price = Decimal(rng.randrange(100, 5000)) / 100
        total = None if qty is None else price * qty
        items.append((item_id, order_id, product, qty, price, total,
                      rng.choice([Decimal("0.00"), Decimal("10.00"), Decimal("150.00"), None]),
                      dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(9000))))
    for name, rows, layout in (("customers", customers, CUSTOMERS), ("products", products, PRODUCTS),
                               ("shop_orders", orders, ORDERS), ("order_items", items, ORDER_ITEMS)):
        spark.createDataFrame(rows, layout.struct()).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skewed_session(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


NAMES = [
    "product_sales_summary",
    "category_sales",
    "segment_category_sales",
    "return_rate_by_category",
    "discount_by_category",
    "orphan_order_items",
    "orphan_orders",
    "segment_revenue",
    "repeat_customer_rate",
    "registration_cohort_orders",
    "monthly_active_buyers",
    "customer_order_summary",
    "top_products_by_units",
    "product_monthly_units",
    "order_total_reconciliation",
    "order_line_gap",
    "customer_lifetime_value",
    "duplicate_ids",
]


@pytest.mark.parametrize("name", NAMES)
def test_hot_keys_give_exact_results(skewed_session, hot_folder, name):
    compare(skewed_session, hot_folder, getattr(plans, name), getattr(plans, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_hot_keys(skewed_session, how):
    spark = skewed_session
    # Made-up rows: key 1 holds a third of the large side, some keys are NULL.
    large = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 5 == 0 else i % 50)) for i in range(3000)], "row_id long, k long"
    )
    lookup = spark.createDataFrame([(k, f"v{k}") for k in range(1, 40)], "k long, v string")
    plain = large.join(lookup, "k", how)
    for salts in (1, 8):
        split = lookup_join(large, lookup, "k", how, salts)
        assert split.columns == plain.columns
        assert_same_rows(split.collect(), plain.collect())


@pytest.mark.parametrize("name", ["orphan_orders", "orphan_order_items", "segment_category_sales"])
def test_large_lookups_stay_out_of_broadcasts(spark, hot_folder, name):
    """Their true size is unknown when the join is planned, and a broadcast goes through the driver."""
    plan = getattr(plans, name)(spark, hot_folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_analytics_of_the_suite_join_without_broadcasts(spark, hot_folder, tmp_path, monkeypatch):
    """They run at the same time, so their broadcasts would add up."""
    plans_seen = []

    def joined(current_orders, customer_view, product_view, customers, order_items):
        for frame in (
            current_orders.join(customer_view.select("customer_id", "customer_segment"), "customer_id"),
            order_items.join(product_view.select("product_id", "category"), "product_id"),
        ):
            plans_seen.append(frame._jdf.queryExecution().executedPlan().toString())
        return current_orders

    monkeypatch.setattr(order_analytics, "ANALYTICS", {"joined": joined})
    order_analytics.order_analytics_suite(
        spark, *(raw.read_raw(spark, hot_folder, t) for t in ("customers", "products", "shop_orders", "order_items")), str(tmp_path / "suite")
    )
    assert len(plans_seen) == 2 and not any("Broadcast" in plan for plan in plans_seen)


def test_sales_mart_collapses_only_the_order_columns_it_shows(spark, hot_folder, monkeypatch):
    """The order feed is wide, and the collapse shuffles every column it is asked for."""
    monkeypatch.setattr(marts.sales, "sales_mart", lambda order_items, current, customer_view, product_view: current)
    monkeypatch.setattr(marts, "replace_tables", lambda spark, root, tables: tables)
    assert set(marts.sales_mart(spark, hot_folder, "unused").columns) == {"order_id", *marts.sales.ORDER_HEADER}
