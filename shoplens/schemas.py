"""Declared layouts of the shop's tables.

A layout lists each column with its Spark type and, for text columns, the
declared ``VARCHAR`` width that the warehouse table accepts. The same layout
gives the ``StructType`` used to read raw files and the DDL used to create the
warehouse tables, so the two can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None

    @property
    def ddl_type(self) -> str:
        if self.width is not None:
            return f"VARCHAR({self.width})"
        return self.dtype.simpleString().upper()


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)


def _text(name: str, width: int) -> Column:
    return Column(name, T.StringType(), width)


BIGINT = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
BOOLEAN = T.BooleanType()
TIMESTAMP_NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

CUSTOMERS = Layout(
    "customers",
    (
        Column("customer_id", BIGINT),
        _text("first_name", 50),
        _text("last_name", 50),
        _text("email", 100),
        _text("phone", 20),
        _text("address", 200),
        _text("city", 50),
        _text("state", 50),
        _text("zip_code", 10),
        _text("country", 50),
        Column("registration_date", DATE),
        Column("last_login_timestamp", TIMESTAMP_NTZ),
        Column("is_active", BOOLEAN),
        _text("customer_segment", 20),
    ),
    key="customer_id",
)

PRODUCTS = Layout(
    "products",
    (
        Column("product_id", BIGINT),
        _text("product_name", 100),
        _text("category", 50),
        _text("subcategory", 50),
        _text("brand", 50),
        Column("price", MONEY),
        Column("cost", MONEY),
        Column("weight", T.DecimalType(8, 2)),
        _text("dimensions", 50),
        _text("color", 30),
        _text("size", 20),
        _text("material", 50),
        _text("description", 500),
        Column("is_available", BOOLEAN),
        Column("stock_quantity", INT),
        Column("created_date", DATE),
        Column("last_updated", TIMESTAMP_NTZ),
    ),
    key="product_id",
)

ORDERS = Layout(
    "orders",
    (
        Column("order_id", BIGINT),
        Column("customer_id", BIGINT),
        Column("order_date", DATE),
        Column("order_timestamp", TIMESTAMP_NTZ),
        Column("total_amount", MONEY),
        _text("currency", 3),
        _text("order_status", 20),
        _text("payment_method", 30),
        _text("shipping_address", 200),
        _text("shipping_city", 50),
        _text("shipping_state", 50),
        _text("shipping_country", 50),
        Column("discount_amount", MONEY),
        Column("tax_amount", MONEY),
        Column("created_at", TIMESTAMP_NTZ),
        Column("updated_at", TIMESTAMP_NTZ),
    ),
    key="order_id",
)

ORDER_ITEMS = Layout(
    "order_items",
    (
        Column("order_item_id", BIGINT),
        Column("order_id", BIGINT),
        Column("product_id", BIGINT),
        Column("quantity", INT),
        Column("unit_price", MONEY),
        Column("total_price", MONEY),
        Column("discount_percentage", T.DecimalType(5, 2)),
        Column("created_at", TIMESTAMP_NTZ),
    ),
    key="order_item_id",
)

PROBE = Layout(
    "probe",
    (
        Column("id", BIGINT),
        _text("name", 50),
        Column("created_at", TIMESTAMP_NTZ),
    ),
    key="id",
)

SHIPMENTS = Layout(
    "shipments",
    (
        Column("shipment_id", BIGINT),
        Column("order_id", BIGINT),
        Column("shipped_at", TIMESTAMP_NTZ),
        Column("delivered_at", TIMESTAMP_NTZ),
    ),
    key="shipment_id",
)

# Raw landing files and the layout each one is read with. The order feed lands
# as ``shop_orders`` and is loaded into the warehouse table ``orders``.
RAW_LAYOUTS: dict[str, Layout] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "smoke_rows": PROBE,
    "shipments": SHIPMENTS,
}

# Warehouse table name for each raw landing table.
WAREHOUSE_TABLES: dict[str, str] = {
    "customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "order_items": "order_items",
}
