"""The eight reports on small hand-checked inputs with exact expected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import reports
from shoplens.schemas import CUSTOMERS, PRODUCTS

D = dt.date
M = Decimal
AS_OF = dt.datetime(2025, 1, 1, 12, 0)


def customers(spark, rows):
    # Made-up customers; only the columns the reports read are filled in.
    full = [(cid, None, None, email, None, None, None, None, None, country, reg, None, active, seg)
            for cid, email, country, reg, active, seg in rows]
    return spark.createDataFrame(full, CUSTOMERS.struct())


def products(spark, rows):
    # Made-up catalog rows; only the columns the reports read are filled in.
    full = [(pid, None, cat, sub, brand, price, None, None, None, None, None, None, None, avail, stock, created, None)
            for pid, cat, sub, brand, price, avail, stock, created in rows]
    return spark.createDataFrame(full, PRODUCTS.struct())


SEED_CUSTOMERS = [
    (1, "c1@example.com", "USA", D(2023, 1, 15), True, "Premium"),
    (2, "c2@example.com", "USA", D(2023, 2, 20), True, "Standard"),
    (3, "c3@example.com", "USA", D(2023, 3, 10), False, "Basic"),
    (4, "c4@example.com", "UK", D(2023, 4, 5), True, "Premium"),
    (5, "c5@example.com", "France", D(2023, 5, 12), True, "Standard"),
]
SEED_PRODUCTS = [
    (1, "Electronics", "Audio", "TechBrand", M("99.99"), True, 150, D(2023, 1, 1)),
    (2, "Footwear", "Athletic", "SportsBrand", M("129.99"), True, 75, D(2023, 1, 15)),
    (3, "Appliances", "Kitchen", "HomeBrand", M("199.99"), True, 30, D(2023, 2, 1)),
    (4, "Accessories", "Bags", "TravelBrand", M("79.99"), True, 200, D(2023, 2, 15)),
    (5, "Electronics", "Accessories", "TechBrand", M("24.99"), True, 500, D(2023, 3, 1)),
]
EDGE_CUSTOMERS = [
    (1, "a@example.com", "Perú", D(2024, 1, 31), True, "Premium"),
    (1, "", "Perú", D(2024, 1, 1), True, "Premium"),
    (2, None, "Perú", D(2024, 2, 29), None, "Premium"),
    (None, "no-at-sign", None, None, True, "Premium"),
    (3, "@", "Chile", D(2024, 2, 1), False, "premium"),
]
EDGE_PRODUCTS = [
    (1, "Tools", "Hand", "A", M("1.00"), True, 2, D(2024, 1, 5)),
    (2, "Tools", "Hand", "B", M("1.01"), True, 0, D(2024, 1, 20)),
    (2, "Tools", "Power", "A", M("0.00"), False, -3, D(2024, 4, 1)),
    (None, "Toys", None, None, M("-5.00"), None, 4, D(2024, 4, 30)),
    (3, None, None, "A", None, True, None, None),
]


def rows(df, drop=()):
    return [tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()]


LABELS = ("analysis_type", "analysis_timestamp", "report_type", "report_generated_at", "status")


@pytest.fixture()
def seed(spark):
    return customers(spark, SEED_CUSTOMERS), products(spark, SEED_PRODUCTS)


@pytest.fixture()
def edge(spark):
    return customers(spark, EDGE_CUSTOMERS), products(spark, EDGE_PRODUCTS)


def test_seed_reports(seed):
    c, p = seed
    assert rows(reports.customer_profile(c, AS_OF), LABELS) == [(5, 3, 4, 2, D(2023, 1, 15), D(2023, 5, 12))]
    assert rows(reports.product_profile(p, AS_OF), LABELS) == [
        (5, 4, 4, 5, 955, M("106.99"), M("24.99"), M("199.99"))
    ]
    assert rows(reports.customer_segmentation(c)) == [
        ("Basic", "USA", 1, 0, M("0.00")),
        ("Premium", "UK", 1, 1, M("100.00")),
        ("Premium", "USA", 1, 1, M("100.00")),
        ("Standard", "France", 1, 1, M("100.00")),
        ("Standard", "USA", 1, 1, M("100.00")),
    ]
    assert rows(reports.category_inventory(p)) == [
        ("Accessories", "Bags", 1, 200, M("79.99"), M("15998.00"), 1),
        ("Electronics", "Audio", 1, 150, M("99.99"), M("14998.50"), 1),
        ("Electronics", "Accessories", 1, 500, M("24.99"), M("12495.00"), 1),
        ("Footwear", "Athletic", 1, 75, M("129.99"), M("9749.25"), 1),
        ("Appliances", "Kitchen", 1, 30, M("199.99"), M("5999.70"), 1),
    ]
    groups = [("France", "Standard", 1), ("UK", "Premium", 1), ("USA", "Premium", 1), ("USA", "Standard", 1)]
    cats = [("Accessories", 1, M("79.99")), ("Appliances", 1, M("199.99")), ("Electronics", 2, M("62.49")),
            ("Footwear", 1, M("129.99"))]
    assert rows(reports.segment_category_matrix(c, p, AS_OF), LABELS) == [g + k for g in groups for k in cats]
    assert rows(reports.monthly_trends(c, p)) == [
        (D(2023, 1, 1), 1, 1, 2, M("114.99")),
        (D(2023, 2, 1), 1, 0, 2, M("139.99")),
        (D(2023, 3, 1), 1, 0, 1, M("24.99")),
        (D(2023, 4, 1), 1, 1, 0, M("0.00")),
        (D(2023, 5, 1), 1, 0, 0, M("0.00")),
    ]
    assert sorted(rows(reports.data_quality(c, p))) == [("customers", 5, 0, 0, 0, 5), ("products", 5, 0, 0, 0, 5)]
    assert rows(reports.summary_report(c, p, AS_OF), LABELS) == [(5, 5, 3, 4)]


def test_edge_reports(edge):
    c, p = edge
    assert rows(reports.customer_profile(c, AS_OF), LABELS) == [(5, 2, 3, 4, D(2024, 1, 1), D(2024, 2, 29))]
    assert rows(reports.product_profile(p, AS_OF), LABELS) == [(5, 2, 2, 3, 3, M("-0.75"), M("-5.00"), M("1.01"))]
    assert rows(reports.customer_segmentation(c)) == [
        ("Premium", "Perú", 3, 2, M("66.67")),
        ("Premium", None, 1, 1, M("100.00")),
        ("premium", "Chile", 1, 0, M("0.00")),
    ]
    assert rows(reports.category_inventory(p)) == [
        ("Tools", "Hand", 2, 2, M("1.01"), M("2.00"), 2),
        ("Tools", "Power", 1, -3, M("0.00"), M("0.00"), 0),
        ("Toys", None, 1, 4, M("-5.00"), M("-20.00"), 0),
        (None, None, 1, None, None, None, 1),
    ]
    groups = [("Perú", "Premium", 2), (None, "Premium", 1)]
    cats = [("Tools", 2, M("1.01")), (None, 1, None)]
    assert rows(reports.segment_category_matrix(c, p, AS_OF), LABELS) == [g + k for g in groups for k in cats]
    trend = rows(reports.monthly_trends(c, p))
    assert trend[:3] == [
        (D(2024, 1, 1), 2, 2, 2, M("1.01")),
        (D(2024, 2, 1), 2, 1, 0, M("0.00")),
        (D(2024, 4, 1), 0, 0, 2, M("-2.50")),
    ]
    assert sorted(trend[3:]) == [(None, 0, 0, 1, M("0.00")), (None, 1, 1, 0, M("0.00"))]
    assert sorted(rows(reports.data_quality(c, p))) == [("customers", 5, 1, 2, 2, 3), ("products", 5, 1, 2, 1, 3)]
    assert rows(reports.summary_report(c, p, AS_OF), LABELS) == [(5, 5, 2, 2)]


def test_empty_inputs(spark):
    c, p = customers(spark, []), products(spark, [])
    assert rows(reports.customer_profile(c, AS_OF), LABELS) == [(0, 0, 0, 0, None, None)]
    assert rows(reports.product_profile(p, AS_OF), LABELS) == [(0, 0, 0, 0, None, None, None, None)]
    assert rows(reports.summary_report(c, p, AS_OF), LABELS) == [(0, 0, 0, 0)]
    assert sorted(rows(reports.data_quality(c, p))) == [("customers", 0, 0, 0, 0, 0), ("products", 0, 0, 0, 0, 0)]
    assert len(rows(reports.data_quality_metrics(c, p))) == 10
    for empty in (
        reports.customer_segmentation(c),
        reports.category_inventory(p),
        reports.segment_category_matrix(c, p, AS_OF),
        reports.monthly_trends(c, p),
    ):
        assert empty.count() == 0


def test_mean_is_rounded_once(spark):
    prices = [(i, "X", None, None, M("0.01"), True, 1, None) for i in range(10_000)]
    prices += [(20_000 + i, "X", None, None, M("0.00"), True, 1, None) for i in range(10_001)]
    row = reports.product_profile(products(spark, prices), AS_OF).collect()[0]
    assert row.average_price == M("0.00")


def test_seeds_appended_twice_count_twice(seed):
    c, p = seed
    doubled = reports.data_quality(c.unionAll(c), p.unionAll(p))
    assert sorted(rows(doubled)) == [("customers", 10, 0, 0, 0, 5), ("products", 10, 0, 0, 0, 5)]


def test_run_instant_is_stamped(seed):
    c, p = seed
    assert reports.summary_report(c, p, AS_OF).collect()[0].report_generated_at == AS_OF
    assert reports.customer_profile(c, AS_OF).collect()[0].analysis_timestamp == AS_OF
