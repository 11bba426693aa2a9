"""Current-state and point-in-time views of the source tables, rebuilt from the dump and the change events."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.model import CUSTOMERS, PRICE_CHANGE, PRODUCTS, PURCHASES, SOURCE_TABLES, STORES
from vaultflow.operators.state import latest_per_key
from vaultflow.plans.common import SourceData

DEFAULT_AS_OF = _dt.datetime(2026, 7, 1)


def purchases_as_of(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The purchases table as it stood at ``as_of`` (UTC): dump, then events committed at or before it."""
    return SourceData(spark, folder).state(PURCHASES, as_of=as_of)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers after every change event; deleted ones hidden, restored ones shown with the restored image."""
    return SourceData(spark, folder).state(CUSTOMERS)


def current_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores after every change event; snapshot re-reads count like updates."""
    return SourceData(spark, folder).state(STORES)


def current_prices(src: SourceData) -> DataFrame:
    """Per product, the present price row with the greatest price_change_ts."""
    prices = src.state(PRICE_CHANGE)
    return prices.groupBy("product_id").agg(
        F.max_by(F.col("new_price"), F.col("price_change_ts")).alias("new_price"),
        F.max("price_change_ts").alias("price_since"),
    )


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Present products with their current category, manufacturer and list price."""
    src = SourceData(spark, folder)
    products = src.state(PRODUCTS)
    prices = current_prices(src)
    return products.join(prices, "product_id", "left").select(
        "product_id",
        "category_id",
        "manufacturer_id",
        "product_name",
        "product_picture_url",
        "product_description",
        "product_age_restriction",
        F.col("new_price").cast("decimal(18,2)").alias("current_price"),
        "price_since",
    )


def current_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Present purchase lines of present headers, with category and line amount."""
    return SourceData(spark, folder).sales_lines()


def deleted_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Source keys whose last valid event is a delete, with the delete's commit time and the key's event count."""
    src = SourceData(spark, folder)
    events = src.events()
    per_key = events.groupBy("table_name", "entity_key").agg(
        F.max_by(F.struct("op", "commit_ts"), F.struct("commit_ts", "offset", "partition")).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.filter(F.col("_last.op") == "d").select(
        "table_name", "entity_key", F.col("_last.commit_ts").alias("deleted_at"), "versions"
    )


def state_row_counts(src: SourceData) -> DataFrame:
    """Present rows per source table after all events (a quick health figure)."""
    parts = [
        latest_per_key(src.feed(t), t).filter(F.col("op") != "d").select(F.lit(t.name).alias("table_name"))
        for t in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").count()


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Present rows per source table after every change event: a health figure for a load."""
    return state_row_counts(SourceData(spark, folder))
