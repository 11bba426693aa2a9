"""Restate the daily category mart: which published figures have been overtaken by later messages.

Each business date was published once, from what had arrived by the next morning.
Recomputing every one of those runs would read the history once per date.  Instead,
every version of a row is given the range of runs that saw it as the current one, so
that all dates are computed together: a purchase header belongs to the one run of its
own date, and its lines, products and categories are joined as that run saw them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.functions.temporal import MICROS_PER_DAY, as_date, floor_div, instant_micros
from vaultflow.model import CATEGORIES, PRODUCTS, PURCHASE_ITEMS, PURCHASES, SourceTable
from vaultflow.operators.state import event_order, to_typed
from vaultflow.operators.vault import ensure_table
from vaultflow.plans.common import SourceData
from vaultflow.plans.marts import CATEGORY_GMV_SCHEMA, GMV, MART_RUN_TIME, category_gmv_backfill_rows, purchase_day
from vaultflow.session import new_run_dir

FIRST_DATE, LAST_DATE = _dt.date(2026, 3, 1), _dt.date(2026, 6, 30)

# Before every run, and after every run.
_NEVER, _ALWAYS = -(2**31), 2**31 - 1


def versions_by_run(src: SourceData, table: SourceTable, columns: list[str]) -> DataFrame:
    """Key, ``columns`` and the half-open range of runs (``from_run``, ``to_run``) that saw each row version as present.

    Runs are numbered by the day they run on, counted from 1970.  A run sees what arrived
    before it, and of that the last version in event order.
    """
    after_run_time = (MART_RUN_TIME.hour * 60 + MART_RUN_TIME.minute) * 60_000_000
    # a message that arrives on the stroke of a run is seen by the next one
    seen_by = floor_div(instant_micros("arrival_ts") - F.lit(after_run_time), MICROS_PER_DAY) + 1
    feed = src.feed(table).select(
        *table.key,
        F.struct(*[to_typed(table, c).alias(c) for c in columns], (F.col("op") == "d").alias("deleted")).alias("row"),
        event_order().alias("order"),
        F.coalesce(seen_by, F.lit(_NEVER)).cast("int").alias("from_run"),
    )
    # of what one run sees for the first time, only the last version counts
    newest = feed.groupBy(*table.key, "from_run").agg(F.max_by("row", "order").alias("row"), F.max("order").alias("order"))
    by_key = Window.partitionBy(*table.key).orderBy("from_run")
    best = F.max("order").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    current = newest.withColumn("best", best).filter(F.col("order") == F.col("best"))
    ranged = current.withColumn("to_run", F.coalesce(F.lead("from_run").over(by_key), F.lit(_ALWAYS)))
    return ranged.filter(~F.col("row.deleted")).select(*table.key, *[F.col(f"row.{c}").alias(c) for c in columns], "from_run", "to_run")


def published_gmv(src: SourceData, start: _dt.date, end: _dt.date) -> DataFrame:
    """What the daily run published for every business date with sales, per category name."""
    day = purchase_day()
    run = (F.unix_date("business_date") + 1).alias("run")
    headers = (
        versions_by_run(src, PURCHASES, ["purchase_date"])
        .withColumn("business_date", day)
        .filter(F.col("business_date").between(F.lit(start), F.lit(end)))
        .select("purchase_id", "business_date", run, "from_run", "to_run")
        .filter((F.col("from_run") <= F.col("run")) & (F.col("run") < F.col("to_run")))
        .drop("from_run", "to_run")
    )
    seen = headers
    for table, columns, key in ((PURCHASE_ITEMS, ["product_count", "product_price"], "purchase_id"), (PRODUCTS, ["category_id"], "product_id"), (CATEGORIES, ["category_name"], "category_id")):
        versions = versions_by_run(src, table, columns)
        seen = seen.join(versions, key).filter((F.col("from_run") <= F.col("run")) & (F.col("run") < F.col("to_run"))).drop("from_run", "to_run")
    return seen.groupBy("business_date", "category_name").agg(F.sum(F.col("product_count") * F.col("product_price")).cast(GMV).alias("published_gmv"))


def restate_category_gmv(src: SourceData, table_path: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Replace the out-of-date dates of a category mart; returns the figures that differ.

    Dates whose figures all still hold are left untouched.
    """
    restated = category_gmv_backfill_rows(src, _dt.datetime.combine(end + _dt.timedelta(days=1), MART_RUN_TIME), start, end).checkpoint(eager=True)
    both = published_gmv(src, start, end).join(restated, ["business_date", "category_name"], "full").select(
        "business_date",
        "category_name",
        *[F.coalesce(c, F.lit(0)).cast(GMV).alias(name) for c, name in (("published_gmv", "published_gmv"), ("category_gmv", "restated_gmv"))],
    )
    changed = both.withColumn("change", (F.col("restated_gmv") - F.col("published_gmv")).cast(GMV)).filter("change != 0").checkpoint(eager=True)
    ensure_table(src.spark, table_path, CATEGORY_GMV_SCHEMA, ["business_date"])
    (
        restated.join(changed.select("business_date").distinct(), "business_date", "left_semi")
        .repartition("business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(table_path)
    )
    return changed


def category_gmv_restatement(
    spark: SparkSession, folder: str, start: _dt.date = FIRST_DATE, end: _dt.date = LAST_DATE, warehouse: str | None = None
) -> DataFrame:
    """Published and restated GMV per business date and category name where they differ."""
    path = f"{warehouse or new_run_dir(spark, 'warehouse')}/presentation/category_gmv"
    return restate_category_gmv(SourceData(spark, folder), path, as_date(start), as_date(end))
