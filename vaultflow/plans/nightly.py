"""The scheduled nightly run: load what has arrived into the vault, then refresh both daily marts from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.temporal import as_datetime, instant_lit
from vaultflow.operators.vault import ensure_table
from vaultflow.plans.common import SourceData
from vaultflow.plans.marts import (
    CATEGORY_GMV_SCHEMA,
    CUSTOMERS_CATEGORIES_SCHEMA,
    GMV,
    category_gmv_for_days,
    customers_categories_rows,
    overwrite_partition,
    purchase_day,
)
from vaultflow.plans.stored_vault import current_entities, stored_sales_lines
from vaultflow.plans.vault_load import Warehouse, open_warehouse

RUN_TIMES = tuple(_dt.datetime(2026, month, day, 4, 55) for month, day in ((6, 30), (7, 1), (7, 2)))


def refresh_category_gmv(wh: Warehouse, run_ts: _dt.datetime) -> None:
    """Replace yesterday in ``category_gmv`` by what the stored vault says now."""
    day = run_ts.date() - _dt.timedelta(days=1)
    lines = stored_sales_lines(wh).filter(purchase_day() == F.lit(day))
    rows = category_gmv_for_days(lines, current_entities(wh, "sat_category"), current_entities(wh, "sat_product"), day, day, run_ts)
    path = wh.mart_path("category_gmv")
    ensure_table(wh.spark, path, CATEGORY_GMV_SCHEMA, ["business_date"])
    overwrite_partition(rows, path, "business_date", day.isoformat())


def refresh_customers_categories(wh: Warehouse, run_ts: _dt.datetime) -> None:
    """Replace the run date in ``customers_categories`` by what was loaded before that date."""
    day = run_ts.date()
    rows = customers_categories_rows(stored_sales_lines(wh, day), current_entities(wh, "sat_category", day), run_ts)
    path = wh.mart_path("customers_categories")
    ensure_table(wh.spark, path, CUSTOMERS_CATEGORIES_SCHEMA, ["run_date"])
    overwrite_partition(rows.withColumn("run_date", F.lit(day)), path, "run_date", day.isoformat())


def run_nightly(wh: Warehouse, messages: DataFrame, run_ts: _dt.datetime) -> None:
    """One run: load the messages that arrived before it and are not loaded yet, then refresh both marts.

    A run after a skipped or failed one loads that one's messages too.  Dates of earlier
    runs stay as they were published, and repeating the latest run changes nothing.
    """
    wh.load_messages(messages.filter(F.col("timestamp") < instant_lit(run_ts)))
    refresh_category_gmv(wh, run_ts)
    refresh_customers_categories(wh, run_ts)


def mart_rows(wh: Warehouse) -> DataFrame:
    """All rows of both daily marts under common column names."""
    none = F.lit(None).cast("string")
    categories = wh.spark.read.parquet(wh.mart_path("category_gmv")).select(
        F.lit("category_gmv").alias("mart"),
        F.date_add("business_date", 1).alias("run_date"),
        F.col("category_name").alias("row_key"),
        F.col("category_gmv").cast(GMV).alias("gmv"),
        none.alias("customer_category"),
        none.alias("customer_group"),
    )
    customers = wh.spark.read.parquet(wh.mart_path("customers_categories")).select(
        F.lit("customers_categories").alias("mart"),
        F.col("run_date").cast("date").alias("run_date"),
        F.col("customer_id").cast("string").alias("row_key"),
        F.col("customer_gmv").cast(GMV).alias("gmv"),
        "customer_category",
        "customer_group",
    )
    return categories.unionByName(customers)


def nightly_warehouse_run(spark: SparkSession, folder: str, run_times: tuple[_dt.datetime, ...] = RUN_TIMES, warehouse: str | None = None) -> DataFrame:
    """Load the dump into a warehouse, run the nights given, and return both marts."""
    src = SourceData(spark, folder)
    wh = open_warehouse(spark, warehouse)
    wh.load_dump(src)
    for run_ts in run_times:
        run_nightly(wh, src.messages(), as_datetime(run_ts))
    return mart_rows(wh)
