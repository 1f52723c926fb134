"""Fragments shared by the DuckDB reference SQL of the queries.

The reference SQL states, independently of Spark, what each query returns; the
tests run it in DuckDB over the same Parquet files and compare. DuckDB's own
decimal ``avg`` and division go through doubles, so exact means and
percentages are spelled out in integer arithmetic: with ``s`` the sum in
hundredths and ``n`` the count, the mean rounded half away from zero is
``sign(s) * ((2 * |s| + n) // (2 * n))`` hundredths.
"""

from __future__ import annotations

# The fixed run instant of the runnable reports, as a SQL literal.
RUN_AS_OF_SQL = "TIMESTAMP '2025-09-01 00:00:00'"


def mean_sql(expr: str, precision: int = 10) -> str:
    """Exact mean of a 2-place decimal expression, rounded once to 2 places."""
    s = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2))"


def percent_sql(part: str, whole: str) -> str:
    """``part * 100 / whole`` for non-negative counts, rounded half up to 2 places."""
    p = f"CAST({part} AS HUGEINT)"
    w = f"CAST({whole} AS HUGEINT)"
    return f"CAST(CAST((2 * {p} * 10000 + {w}) // (2 * {w}) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))"


def month_sql(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def latest_orders_cte(source: str = "shop_orders", name: str = "current_orders", keys: str = "order_id") -> str:
    """``current_orders``: one row per order_id, ranked as the Spark operator ranks them
    (updated_at, order_status, total_amount, fewest NULLs). Rows that still tie may go
    either way; here their own columns decide."""
    cols = [
        "order_id",
        "customer_id",
        "order_date",
        "order_timestamp",
        "total_amount",
        "currency",
        "order_status",
        "payment_method",
        "shipping_address",
        "shipping_city",
        "shipping_state",
        "shipping_country",
        "discount_amount",
        "tax_amount",
        "created_at",
        "updated_at",
    ]
    nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)
    tail = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return (
        f"{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "
        f"updated_at DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, ({nulls}) ASC, {tail}"
        f") AS rn FROM {source} WHERE order_id IS NOT NULL) WHERE rn = 1)"
    )


def latest_view_cte(name: str, source: str, key: str, ranking: list[str], cols: list[str]) -> str:
    tail = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    rank = ", ".join(f"{c} DESC NULLS LAST" for c in ranking)
    return (
        f"{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "
        f"{rank}, {tail}) AS rn FROM {source} WHERE {key} IS NOT NULL) WHERE rn = 1)"
    )


CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "registration_date",
    "last_login_timestamp",
    "is_active",
    "customer_segment",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "cost",
    "weight",
    "dimensions",
    "color",
    "size",
    "material",
    "description",
    "is_available",
    "stock_quantity",
    "created_date",
    "last_updated",
]


def customer_view_cte() -> str:
    return latest_view_cte(
        "customer_view",
        "customers",
        "customer_id",
        ["last_login_timestamp", "registration_date", "email"],
        CUSTOMER_COLUMNS,
    )


def product_view_cte() -> str:
    return latest_view_cte(
        "product_view",
        "products",
        "product_id",
        ["last_updated", "created_date", "price"],
        PRODUCT_COLUMNS,
    )
