"""Declared schemas of the seven raw tables.

Timestamps are wall-clock values without zone that hold UTC, so they are
``TimestampNTZType``; money is ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PRODUCTS = _schema(
    ("id", LongType()), ("cost", MONEY), ("category", StringType()), ("name", StringType()),
    ("brand", StringType()), ("retail_price", MONEY), ("department", StringType()),
    ("sku", StringType()),
)

USERS = _schema(
    ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("age", IntegerType()), ("gender", StringType()),
    ("country", StringType()), ("traffic_source", StringType()), ("created_at", TS),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()), ("user_id", LongType()), ("status", StringType()),
    ("created_at", TS), ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS),
)

ORDER_ITEMS = _schema(
    ("id", LongType()), ("order_id", LongType()), ("user_id", LongType()),
    ("product_id", LongType()), ("status", StringType()), ("created_at", TS),
    ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS), ("sale_price", MONEY),
)

WEB_EVENTS = _schema(
    ("id", LongType()), ("user_id", LongType()), ("sequence_number", IntegerType()),
    ("session_id", StringType()), ("created_at", TS), ("ingested_at", TS),
    ("ip_address", StringType()), ("browser", StringType()), ("traffic_source", StringType()),
    ("uri", StringType()), ("event_type", StringType()),
)

ORDER_UPDATES = _schema(
    ("update_id", LongType()), ("order_id", LongType()), ("status", StringType()),
    ("changed_at", TS), ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS),
    ("ingested_at", TS),
)

SCHEMAS = {
    "products": PRODUCTS,
    "users": USERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "web_events": WEB_EVENTS,
    "app_events": WEB_EVENTS,
    "order_updates": ORDER_UPDATES,
}

# The key column of each table: the first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
