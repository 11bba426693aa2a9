"""Shared inputs of the jobs: the source dump, the message log, feeds, states and sales lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.model import (
    CATEGORIES,
    DUMP_TAKEN_AT,
    PRODUCTS,
    PURCHASE_ITEMS,
    PURCHASES,
    SOURCE_TABLES,
    SourceTable,
)
from vaultflow.operators import decode, state
from vaultflow.session import configure
from vaultflow.sources.tables import read_dump, read_messages

SALES_LINE_COLUMNS = [
    "purchase_id",
    "product_id",
    "store_id",
    "customer_id",
    "purchase_date",
    "purchase_payment_type",
    "category_id",
    "product_count",
    "product_price",
    "amount",
]


class SourceData:
    """The dump and change messages of one data folder, with derived feeds and states."""

    def __init__(self, spark: SparkSession, folder: str, dump_at: _dt.datetime = DUMP_TAKEN_AT):
        self.spark = configure(spark)
        self.folder = folder
        self.dump_at = dump_at

    def dump(self, table: SourceTable) -> DataFrame:
        return read_dump(self.spark, self.folder, table)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.folder)

    def events(self, *tables: SourceTable) -> DataFrame:
        return decode.valid_events(self.messages(), tuple(tables) or SOURCE_TABLES)

    def feed(self, table: SourceTable, distinct_dump: bool = False, with_dump: bool = True) -> DataFrame:
        dump = self.dump(table) if with_dump else None
        return state.change_feed(dump, self.events(table), table, self.dump_at, distinct_dump)

    def state(
        self,
        table: SourceTable,
        as_of: _dt.datetime | None = None,
        arrived_before: _dt.datetime | None = None,
        wire: bool = False,
    ) -> DataFrame:
        return state.table_state(self.feed(table), table, as_of, arrived_before, wire)

    def sales_lines(self, as_of: _dt.datetime | None = None, arrived_before: _dt.datetime | None = None) -> DataFrame:
        return sales_lines(
            self.state(PURCHASE_ITEMS, as_of, arrived_before),
            self.state(PURCHASES, as_of, arrived_before),
            self.state(PRODUCTS, as_of, arrived_before),
        )

    def category_names(self, as_of=None, arrived_before=None) -> DataFrame:
        return self.state(CATEGORIES, as_of, arrived_before)


def sales_lines(items: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Present lines of present headers, with the product's present category and the line amount.

    Lines without a header are left out; a line whose product is absent keeps a
    null category.  The product side is a dimension: adaptive execution
    broadcasts it once its measured size is small, and otherwise keeps a
    shuffle join with skewed partitions split.
    """
    return (
        items.join(headers, "purchase_id", "inner")
        .join(products.select("product_id", "category_id"), "product_id", "left")
        .select(
            *SALES_LINE_COLUMNS[:-1],
            (F.col("product_count") * F.col("product_price")).alias("amount"),
        )
    )
