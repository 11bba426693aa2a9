"""Reading the stored vault: satellites as of an instant, current entities, and a star schema.

Nothing here reads change messages.  A satellite holds every version of an entity,
deletes included; *event order* puts the dump row first and then goes by commit time
and message offset.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.functions.temporal import as_datetime, instant_lit, ntz_to_instant
from vaultflow.model import PURCHASES
from vaultflow.operators.vault import SATELLITES, SATS_BY_NAME, SatSpec
from vaultflow.plans.common import sales_lines
from vaultflow.plans.vault_load import Warehouse, load_vault
from vaultflow.streaming.vault_stream import StagedData


def version_order() -> Column:
    """Event order of a satellite's versions."""
    return F.struct(F.col("source_seq").isNotNull(), F.col("effective_from"), F.col("source_seq"), F.col("source_partition"))


def current_entities(wh: Warehouse, satellite: str, loaded_before: _dt.date | None = None) -> DataFrame:
    """The ids and attributes of every entity whose last version, of those loaded before a date, is no delete."""
    spec = SATS_BY_NAME[satellite]
    versions = wh.read(satellite)
    if loaded_before is not None:
        versions = versions.filter(F.col("load_date") < F.lit(loaded_before))
    attributes = [name for name, _ in spec.attributes]
    last = versions.groupBy(*spec.ids).agg(F.max_by(F.struct(*attributes, "is_deleted"), version_order()).alias("last"))
    return last.filter(~F.col("last.is_deleted")).select(*spec.ids, *[F.col(f"last.{a}").alias(a) for a in attributes])


def stored_sales_lines(wh: Warehouse, loaded_before: _dt.date | None = None) -> DataFrame:
    """The present purchase lines with their headers, category and amount."""
    parts = [current_entities(wh, name, loaded_before) for name in ("sat_purchase_item", "sat_purchase", "sat_product")]
    return sales_lines(*parts)


def _satellite_as_of(wh: Warehouse, spec: SatSpec, instant: _dt.datetime) -> DataFrame:
    pk = spec.head[0][0]
    versions = wh.read(spec.name)
    if dict(versions.dtypes)["effective_from"] == "timestamp_ntz":
        versions = versions.withColumn("effective_from", ntz_to_instant("effective_from"))
    kept = [F.col(spec.hashdiff_col).alias("hashdiff"), "effective_from", "is_deleted", "source_partition", "source_seq", "load_date"]
    started = versions.filter(F.col("effective_from") <= instant_lit(instant))
    order = F.struct("effective_from", "source_seq", "source_partition")
    if spec.name == "sat_product_price":
        # one price per change time; a change that was deleted leaves the one before it in force
        changes = started.groupBy(pk, "price_change_ts").agg(F.max_by(F.struct(*kept), F.struct("source_seq", "source_partition")).alias("last"))
        started, order = changes.filter(~F.col("last.is_deleted")), F.col("price_change_ts")
        last = started.groupBy(pk).agg(F.max_by("last", order).alias("last"))
    else:
        last = started.groupBy(pk).agg(F.max_by(F.struct(*kept), order).alias("last"))
    return last.select(F.lit(spec.name).alias("satellite"), F.col(pk).alias("pk"), "last.*")


def satellites_as_of(wh: Warehouse, instant: _dt.datetime) -> DataFrame:
    """Per satellite and entity, the last version effective at or before an instant, as stored.

    A deleted entity shows its delete until it is restored; one that first appears later
    has no row.  Prices are those in force: a deleted price change is passed over.
    """
    return reduce(DataFrame.unionByName, [_satellite_as_of(wh, spec, instant) for spec in SATELLITES])


def vault_satellite_as_of(spark: SparkSession, folder: str, instant: _dt.datetime = _dt.datetime(2026, 6, 1), warehouse: str | None = None) -> DataFrame:
    """Load the vault, then read the version of every satellite valid at an instant."""
    return satellites_as_of(load_vault(spark, folder, warehouse=warehouse), as_datetime(instant))


# ---------------------------------------------------------------------------
# Star schema

DIMENSIONS = {
    "dim_product": "sat_product",
    "dim_category": "sat_category",
    "dim_manufacturer": "sat_manufacture",
    "dim_store": "sat_store",
    "dim_customer": "sat_customer",
}


def dimension(wh: Warehouse, satellite: str) -> DataFrame:
    """An entity's attributes with half-open validity ranges, the first open at the start and the last at the end.

    Deletes are left out, so the last known attributes stay valid after one.
    """
    spec = SATS_BY_NAME[satellite]
    by_entity = Window.partitionBy(*spec.ids).orderBy(version_order())
    versions = wh.read(satellite).filter(~F.col("is_deleted"))
    return versions.select(
        *spec.ids,
        *[name for name, _ in spec.attributes],
        F.when(F.lag(F.lit(1)).over(by_entity).isNotNull(), F.col("effective_from")).alias("valid_from"),
        F.lead("effective_from").over(by_entity).alias("valid_to"),
    )


def _with_valid(lines: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``lines`` with the columns of the dimension row valid at each line's purchase, null if there is none."""
    sold = ntz_to_instant("purchase_date")
    right = dim.select(F.col(key).alias("_key"), "valid_from", "valid_to", *columns)
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= sold)) & (F.col("valid_to").isNull() | (sold < F.col("valid_to")))
    return lines.join(right, (F.col(key) == F.col("_key")) & valid, "left").drop("_key", "valid_from", "valid_to")


def build_star_schema(wh: Warehouse, headers: DataFrame) -> DataFrame:
    """Write five dimensions and the sales fact table to the warehouse; returns the fact table.

    Every fact row carries the attributes in force when the purchase was made, so a later
    rename or move does not change it.  ``headers`` are the present purchases with their
    exact times, of which the vault keeps only the seconds.
    """
    for name, satellite in DIMENSIONS.items():
        dimension(wh, satellite).write.mode("overwrite").parquet(wh.mart_path(name))
    dims = {name: wh.spark.read.parquet(wh.mart_path(name)) for name in DIMENSIONS}
    lines = sales_lines(current_entities(wh, "sat_purchase_item"), headers, current_entities(wh, "sat_product"))
    lines = lines.select("purchase_id", "product_id", "store_id", "customer_id", "purchase_date", "product_count", "amount")
    lines = _with_valid(lines, dims["dim_product"], "product_id", ["product_name", "category_id", "manufacturer_id"])
    lines = _with_valid(lines, dims["dim_category"], "category_id", ["category_name"])
    lines = _with_valid(lines, dims["dim_manufacturer"], "manufacturer_id", ["manufacturer_legal_entity"])
    lines = _with_valid(lines, dims["dim_store"], "store_id", ["store_address"])
    lines = _with_valid(lines, dims["dim_customer"], "customer_id", ["customer_last_name"])
    fact = lines.select(
        *("purchase_id", "product_id", "store_id", "customer_id", "purchase_date", "product_count", "amount", "product_name"),
        *("category_id", "category_name", "manufacturer_id", "manufacturer_legal_entity", "store_address", "customer_last_name"),
    )
    fact.write.mode("overwrite").parquet(wh.mart_path("fact_sales"))
    return wh.spark.read.parquet(wh.mart_path("fact_sales"))


def sales_star_schema(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the vault and build the star schema from it."""
    wh = load_vault(spark, folder, warehouse=warehouse)
    return build_star_schema(wh, StagedData(spark, folder, wh).state(PURCHASES))
