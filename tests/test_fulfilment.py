"""Waiting times of hand-worked orders, and exact ranks in one large group."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import fulfilment

ORDERED = dt.datetime(2025, 3, 30, 1, 0)  # the night on which clocks change in Europe


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_hand_worked_orders(spark, zone):
    def after(hours: float | None):
        return None if hours is None else ORDERED + dt.timedelta(hours=hours)

    # Per order: country, then dispatch and delivery of each parcel in hours.
    orders = {
        1: ("Germany", [(2, 30), (5, 40)]),
        2: ("Germany", [(3, 20), (4, None)]),  # one parcel is still on its way
        3: ("Germany", [(-1.5, 10)]),
        4: ("Germany", []),
        5: (None, [(None, 7.25)]),
        6: ("", []),
    }
    rows = [(i, ORDERED.date(), ORDERED, country) for i, (country, _) in orders.items()]
    parcels = [(i, after(s), after(d)) for i, (_, sent) in orders.items() for s, d in sent] + [(99, after(1), after(2)), (None, after(1), None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = fulfilment.fulfilment_times(
            spark.createDataFrame(rows, "order_id bigint, order_date date, order_timestamp timestamp_ntz, shipping_country string"),
            spark.createDataFrame(parcels * 2, "order_id bigint, shipped_at timestamp_ntz, delivered_at timestamp_ntz"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    month = dt.date(2025, 3, 1)
    assert {tuple(r) for r in found} == {
        (month, "Germany", 4, 3, 2, 2.0, 10.0, 40.0),
        (month, None, 1, 0, 1, None, 7.25, 7.25),
        (month, "", 1, 0, 0, None, None, None),
    }


def test_ranks_in_one_large_group(spark):
    values = [(i * 7919) % 10_007 - 5_000 for i in range(20_000)]
    rows = spark.createDataFrame([("hot" if i % 3 else None, v) for i, v in enumerate(values)], "k string, v bigint")
    shares = {"low": 0.01, "half": 0.5, "all": 1.0}
    found = fulfilment.ranked_values(rows.repartition(4), ["k"], "v", shares, 100)
    expected = {}
    for key in ("hot", None):
        own = sorted(v for i, v in enumerate(values) if (i % 3 > 0) == (key == "hot"))
        expected[key] = tuple(own[math.ceil(s * len(own)) - 1] for s in shares.values())
    assert {r.k: tuple(r)[1:] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_count") >= 2
    assert fulfilment.ranked_values(rows.where(F.lit(False)), ["k"], "v", shares, 100).count() == 0
