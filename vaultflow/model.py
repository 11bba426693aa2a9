"""The retail source model, declared once and used by every loader and check.

Each source table is described by its columns in DDL order, each with a *kind*
that fixes both its Spark type and its form on the wire (inside change
messages): ids, counts and prices are JSON integers, dates travel as day counts
since 1970-01-01 and timestamps as microseconds since the epoch.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds.
ID = "id"  # 64-bit identifier
INT = "int"  # 32-bit integer
LONG = "long"  # 64-bit integer that is not an identifier
TEXT = "text"
DATE = "date"  # wire form: days since 1970-01-01
TS = "ts"  # wire form: microseconds since the epoch, stored without time zone

_SPARK_TYPES = {
    ID: T.LongType(),
    INT: T.IntegerType(),
    LONG: T.LongType(),
    TEXT: T.StringType(),
    DATE: T.DateType(),
    TS: T.TimestampNTZType(),
}
_WIRE_TYPES = {
    ID: T.LongType(),
    INT: T.LongType(),
    LONG: T.LongType(),
    TEXT: T.StringType(),
    DATE: T.LongType(),
    TS: T.LongType(),
}

# Instant at which the source dump was taken and change capture started (UTC).
DUMP_TAKEN_AT = _dt.datetime(2026, 3, 1, 0, 0, 0)

# Value of record_source on every vault row loaded from the normalised source.
RECORD_SOURCE = "3NF"

# Topic layout of the change capture: <server>.<schema>.<table>, plus a heartbeat topic.
TOPIC_PREFIX = "postgres.public."
HEARTBEAT_TOPIC = "__debezium-heartbeat.postgres"


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    text_limits: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _SPARK_TYPES[k], True) for c, k in self.columns])


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def wire_type(kind: str) -> T.DataType:
    return _WIRE_TYPES[kind]


CATEGORIES = SourceTable(
    "categories",
    (("category_id", ID), ("category_name", TEXT)),
    ("category_id",),
    {"category_name": 100},
)
MANUFACTURERS = SourceTable(
    "manufacturers",
    (("manufacturer_id", ID), ("manufacturer_name", TEXT), ("manufacturer_legal_entity", TEXT)),
    ("manufacturer_id",),
    {"manufacturer_name": 100, "manufacturer_legal_entity": 100},
)
PRODUCTS = SourceTable(
    "products",
    (
        ("category_id", ID),
        ("manufacturer_id", ID),
        ("product_id", ID),
        ("product_name", TEXT),
        ("product_picture_url", TEXT),
        ("product_description", TEXT),
        ("product_age_restriction", INT),
    ),
    ("product_id",),
    {"product_name": 255, "product_picture_url": 255, "product_description": 255},
)
STORES = SourceTable(
    "stores",
    (
        ("store_id", ID),
        ("store_name", TEXT),
        ("store_country", TEXT),
        ("store_city", TEXT),
        ("store_address", TEXT),
    ),
    ("store_id",),
    {"store_name": 100, "store_country": 255, "store_city": 255, "store_address": 255},
)
CUSTOMERS = SourceTable(
    "customers",
    (
        ("customer_id", ID),
        ("customer_fname", TEXT),
        ("customer_lname", TEXT),
        ("customer_gender", TEXT),
        ("customer_phone", TEXT),
    ),
    ("customer_id",),
    {"customer_fname": 100, "customer_lname": 100, "customer_gender": 100, "customer_phone": 100},
)
PRICE_CHANGE = SourceTable(
    "price_change",
    (("product_id", ID), ("price_change_ts", TS), ("new_price", LONG)),
    ("product_id", "price_change_ts"),
)
DELIVERIES = SourceTable(
    "deliveries",
    (
        ("delivery_id", ID),
        ("store_id", ID),
        ("product_id", ID),
        ("delivery_date", DATE),
        ("product_count", INT),
    ),
    ("delivery_id",),
)
PURCHASES = SourceTable(
    "purchases",
    (
        ("store_id", ID),
        ("customer_id", ID),
        ("purchase_id", ID),
        ("purchase_date", TS),
        ("purchase_payment_type", TEXT),
    ),
    ("purchase_id",),
    {"purchase_payment_type": 100},
)
PURCHASE_ITEMS = SourceTable(
    "purchase_items",
    (("product_id", ID), ("purchase_id", ID), ("product_count", LONG), ("product_price", LONG)),
    ("product_id", "purchase_id"),
)

SOURCE_TABLES: tuple[SourceTable, ...] = (
    CATEGORIES,
    MANUFACTURERS,
    PRODUCTS,
    STORES,
    CUSTOMERS,
    PRICE_CHANGE,
    DELIVERIES,
    PURCHASES,
    PURCHASE_ITEMS,
)
TABLES_BY_NAME = {t.name: t for t in SOURCE_TABLES}

# Foreign keys of the source schema: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("products", "manufacturer_id", "manufacturers", "manufacturer_id"),
    ("price_change", "product_id", "products", "product_id"),
    ("deliveries", "store_id", "stores", "store_id"),
    ("deliveries", "product_id", "products", "product_id"),
    ("purchases", "store_id", "stores", "store_id"),
    ("purchases", "customer_id", "customers", "customer_id"),
    ("purchase_items", "product_id", "products", "product_id"),
    ("purchase_items", "purchase_id", "purchases", "purchase_id"),
)


def wire_columns() -> list[tuple[str, str]]:
    """Union of all source columns (name, kind), first occurrence wins.

    Decoded change events carry this superset so that one decode serves every
    table; a table's events use only their own columns.
    """
    seen: dict[str, str] = {}
    for table in SOURCE_TABLES:
        for name, kind in table.columns:
            seen.setdefault(name, kind)
    return list(seen.items())
