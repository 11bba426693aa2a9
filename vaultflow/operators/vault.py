"""Data Vault loaders: hubs, links and satellites from change feeds.

Three patterns, each declared once and instantiated per table:

* a **hub** holds one row per business key, with the earliest load date;
* a **link** holds one row per related pair of keys, from every non-delete image;
* a **satellite** holds one row per received version (dump row or event),
  deletes included as versions with null attributes.

Rows are built from change feeds (``state.change_feed``).  ``append_new`` writes
only rows whose key is not stored yet, so a load can be retried or rerun and
adds nothing the second time.  Hubs are written before links and links before
satellites, so a reader never sees a satellite row without its hub.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vaultflow.functions.hashing import framed_hash, hub_key
from vaultflow.functions.temporal import (
    days_to_date,
    floor_micros_to_second,
    micros_to_ntz,
)
from vaultflow.model import (
    CATEGORIES,
    CUSTOMERS,
    DELIVERIES,
    MANUFACTURERS,
    PRICE_CHANGE,
    PRODUCTS,
    PURCHASE_ITEMS,
    PURCHASES,
    RECORD_SOURCE,
    STORES,
    SourceTable,
)


@dataclass(frozen=True)
class HubSpec:
    name: str
    id_col: str
    pk_col: str
    tables: tuple[SourceTable, ...]

    @property
    def key(self) -> list[str]:
        return [self.id_col]


@dataclass(frozen=True)
class LinkSpec:
    name: str
    table: SourceTable
    pk_col: str
    ids: tuple[str, str]
    pks: tuple[str, str]

    @property
    def key(self) -> list[str]:
        return list(self.ids)


@dataclass(frozen=True)
class SatSpec:
    name: str
    table: SourceTable
    ids: tuple[str, ...]
    head: tuple[tuple[str, Callable[[], Column]], ...]
    hashdiff_col: str
    hashdiff_operands: tuple[str, ...]
    attributes: tuple[tuple[str, Callable[[], Column]], ...]
    effective_from: Callable[[], Column] = lambda: F.col("commit_ts")

    @property
    def key(self) -> list[str]:
        return [*self.ids, "source_partition", "source_seq"]


HUBS = (
    HubSpec("hub_categories", "category_id", "category_pk", (CATEGORIES,)),
    HubSpec("hub_manufacturers", "manufacturer_id", "manufacturer_pk", (MANUFACTURERS,)),
    HubSpec("hub_products", "product_id", "product_pk", (PRODUCTS,)),
    HubSpec("hub_stores", "store_id", "store_pk", (STORES,)),
    HubSpec("hub_customers", "customer_id", "customer_pk", (CUSTOMERS,)),
    HubSpec("hub_purchases", "purchase_id", "purchase_pk", (PURCHASES, PURCHASE_ITEMS)),
    HubSpec("hub_deliveries", "delivery_id", "delivery_pk", (DELIVERIES,)),
)

LINKS = (
    LinkSpec("link_product_category", PRODUCTS, "link_product_category_pk", ("product_id", "category_id"), ("product_pk", "category_pk")),
    LinkSpec("link_product_manufacture", PRODUCTS, "link_product_manufacture_pk", ("product_id", "manufacturer_id"), ("product_pk", "manufacturer_pk")),
    LinkSpec("link_product_delivery", DELIVERIES, "link_product_delivery_pk", ("product_id", "delivery_id"), ("product_pk", "delivery_pk")),
    LinkSpec("link_purchase_store", PURCHASES, "link_store_purchase_pk", ("store_id", "purchase_id"), ("store_pk", "purchase_pk")),
    LinkSpec("link_purchase_customer", PURCHASES, "link_customer_purchase_pk", ("purchase_id", "customer_id"), ("purchase_pk", "customer_pk")),
    LinkSpec("link_purchase_product", PURCHASE_ITEMS, "link_product_purchase_pk", ("product_id", "purchase_id"), ("product_pk", "purchase_pk")),
)


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _hub(id_col: str) -> Callable[[], Column]:
    return lambda: hub_key(id_col)


SATELLITES = (
    SatSpec(
        "sat_category", CATEGORIES, ("category_id",),
        (("category_pk", _hub("category_id")), ("category_id", _col("category_id"))),
        "category_hashdiff", ("category_id", "category_name"),
        (("category_name", _col("category_name")),),
    ),
    SatSpec(
        "sat_manufacture", MANUFACTURERS, ("manufacturer_id",),
        (("manufacturer_pk", _hub("manufacturer_id")), ("manufacturer_id", _col("manufacturer_id"))),
        "manufacturer_hashdiff", ("manufacturer_id", "manufacturer_name", "manufacturer_legal_entity"),
        (("manufacturer_name", _col("manufacturer_name")), ("manufacturer_legal_entity", _col("manufacturer_legal_entity"))),
    ),
    SatSpec(
        "sat_product", PRODUCTS, ("product_id",),
        (("product_pk", _hub("product_id")), ("product_id", _col("product_id"))),
        "product_hashdiff", ("product_id", "product_name", "product_picture_url", "product_description", "product_age_restriction"),
        (
            ("product_name", _col("product_name")),
            ("product_picture_url", _col("product_picture_url")),
            ("product_description", _col("product_description")),
            ("product_age_restriction", lambda: F.col("product_age_restriction").cast("int")),
            ("category_id", _col("category_id")),
            ("manufacturer_id", _col("manufacturer_id")),
        ),
    ),
    SatSpec(
        "sat_product_price", PRICE_CHANGE, ("product_id", "price_change_ts"),
        (
            ("product_pk", _hub("product_id")),
            ("product_id", _col("product_id")),
            ("price_change_ts", lambda: micros_to_ntz("price_change_ts")),
        ),
        "hashdiff", ("product_id", "price_change_ts", "new_price"),
        (("product_price", lambda: F.col("new_price").cast("decimal(18,2)")),),
        effective_from=lambda: micros_to_ntz(floor_micros_to_second("price_change_ts")),
    ),
    SatSpec(
        "sat_store", STORES, ("store_id",),
        (("store_pk", _hub("store_id")), ("store_id", _col("store_id"))),
        "store_hashdiff", ("store_id", "store_name", "store_country", "store_city", "store_address"),
        (
            ("store_name", _col("store_name")),
            ("store_country", _col("store_country")),
            ("store_city", _col("store_city")),
            ("store_address", _col("store_address")),
        ),
    ),
    SatSpec(
        "sat_customer", CUSTOMERS, ("customer_id",),
        (("customer_pk", _hub("customer_id")), ("customer_id", _col("customer_id"))),
        "customer_hashdiff", ("customer_id", "customer_fname", "customer_lname", "customer_gender", "customer_phone"),
        (
            ("customer_first_name", _col("customer_fname")),
            ("customer_last_name", _col("customer_lname")),
            ("customer_gender", _col("customer_gender")),
            ("customer_phone", _col("customer_phone")),
        ),
    ),
    SatSpec(
        "sat_delivery", DELIVERIES, ("delivery_id",),
        (("delivery_pk", _hub("delivery_id")), ("delivery_id", _col("delivery_id"))),
        "delivery_hashdiff", ("delivery_id", "delivery_date", "product_count"),
        (
            ("delivery_date", lambda: days_to_date("delivery_date")),
            ("product_count", lambda: F.col("product_count").cast("int")),
            ("store_id", _col("store_id")),
            ("product_id", _col("product_id")),
        ),
    ),
    SatSpec(
        "sat_purchase", PURCHASES, ("purchase_id",),
        (("purchase_pk", _hub("purchase_id")), ("purchase_id", _col("purchase_id"))),
        "purchase_hashdiff", ("purchase_id", "purchase_date", "purchase_payment_type"),
        (
            ("purchase_date", lambda: micros_to_ntz(floor_micros_to_second("purchase_date"))),
            ("purchase_payment_type", _col("purchase_payment_type")),
            ("store_id", _col("store_id")),
            ("customer_id", _col("customer_id")),
        ),
    ),
    SatSpec(
        "sat_purchase_item", PURCHASE_ITEMS, ("product_id", "purchase_id"),
        (
            ("link_product_purchase_pk", lambda: framed_hash("product_id", "purchase_id")),
            ("product_id", _col("product_id")),
            ("purchase_id", _col("purchase_id")),
        ),
        "hashdiff", ("product_id", "purchase_id", "product_count", "product_price"),
        (("product_count", _col("product_count")), ("product_price", _col("product_price"))),
    ),
)

HUBS_BY_NAME = {h.name: h for h in HUBS}
LINKS_BY_NAME = {lk.name: lk for lk in LINKS}
SATS_BY_NAME = {s.name: s for s in SATELLITES}
VAULT_TABLES = [h.name for h in HUBS] + [lk.name for lk in LINKS] + [s.name for s in SATELLITES]


def hub_rows(spec: HubSpec, feeds: list[DataFrame]) -> DataFrame:
    """One row per business key with the earliest load date among the feeds' rows."""
    ids = None
    for feed in feeds:
        part = feed.select(F.col(spec.id_col), "load_date")
        ids = part if ids is None else ids.unionByName(part)
    first = ids.filter(F.col(spec.id_col).isNotNull()).groupBy(spec.id_col).agg(F.min("load_date").alias("load_date"))
    return first.select(
        hub_key(spec.id_col).alias(spec.pk_col),
        spec.id_col,
        "load_date",
        F.lit(RECORD_SOURCE).alias("record_source"),
    )


def link_rows(spec: LinkSpec, feed: DataFrame) -> DataFrame:
    """One row per pair related by a non-delete image, with the earliest load date."""
    a, b = spec.ids
    pairs = (
        feed.filter((F.col("op") != "d") & F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.min("load_date").alias("load_date"))
    )
    return pairs.select(
        framed_hash(a, b).alias(spec.pk_col),
        hub_key(a).alias(spec.pks[0]),
        hub_key(b).alias(spec.pks[1]),
        a,
        b,
        "load_date",
        F.lit(RECORD_SOURCE).alias("record_source"),
    )


def sat_rows(spec: SatSpec, feed: DataFrame) -> DataFrame:
    """One row per feed row: a version of the key's attributes, deletes as versions.

    The hashdiff hashes wire values (day counts, microseconds) before any
    conversion.  A delete image has null attributes.
    """
    return feed.select(
        *[expr().alias(name) for name, expr in spec.head],
        framed_hash(*spec.hashdiff_operands).alias(spec.hashdiff_col),
        *[expr().alias(name) for name, expr in spec.attributes],
        spec.effective_from().alias("effective_from"),
        (F.col("op") == "d").alias("is_deleted"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_seq"),
        "load_date",
        F.lit(RECORD_SOURCE).alias("record_source"),
    )


# ---------------------------------------------------------------------------
# Stored tables


def _is_missing(error: AnalysisException) -> bool:
    """True only for a path that does not exist or holds no files; an unreadable table must not pass for a new one."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return False


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """A stored Parquet table, or None if it has not been created."""
    try:
        reader = spark.read
        if like is not None:
            reader = reader.schema(like.schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return None


def new_rows(rows: DataFrame, stored: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows whose key (compared null-safely) is not in ``stored``."""
    if stored is None:
        return rows
    have = stored.select(*[F.col(k).alias(f"_have_{k}") for k in key])
    cond = [F.col(k).eqNullSafe(F.col(f"_have_{k}")) for k in key]
    return rows.join(have, cond, "left_anti")


def append_new(
    spark: SparkSession, path: str, rows: DataFrame, key: list[str], partition_by: list[str] | None = None, all_new: bool = False
) -> None:
    """Append to the table at ``path`` only the rows whose key is not stored yet.

    Safe to retry: a write that failed part way left no committed files, and
    one that succeeded is skipped by the key comparison.  ``all_new`` says that no
    key can be stored yet, and saves the comparison.
    """
    stored = None if all_new else read_stored(spark, path, rows)
    fresh = new_rows(rows, stored, key)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None) -> None:
    """Create an empty table with the given schema if none exists at ``path``."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).repartition(1).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
