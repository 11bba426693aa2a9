"""Retail marts: sales by store and category, daily category GMV, and the customer mart.

Every mart reads sales *lines* (count times unit price per purchase and
product), so a purchase with several products is credited to each product's
category with that line's own amount.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.functions.spend import spend_group
from vaultflow.functions.temporal import as_date, as_datetime, days_to_date, floor_div, instant_lit, ntz_to_micros
from vaultflow.model import CATEGORIES, PRODUCTS, PURCHASE_ITEMS, PURCHASES
from vaultflow.operators.ranking import value_counts_cumulative
from vaultflow.operators.state import table_state
from vaultflow.operators.vault import ensure_table
from vaultflow.plans.common import SourceData
from vaultflow.session import new_run_dir

GMV = "decimal(18,2)"
SHARE_EPSILON = 0.001
MART_RUN_TIME = _dt.time(4, 55)
BACKFILL_START = _dt.date(2026, 1, 1)
BACKFILL_END = _dt.date(2026, 6, 30)

CATEGORY_GMV_SCHEMA = "created_at timestamp, business_date date, category_name string, category_gmv decimal(18,2)"
CUSTOMERS_CATEGORIES_SCHEMA = (
    "created_at timestamp, customer_id bigint, customer_gmv decimal(18,2), customer_category string, "
    "customer_group string, run_date date"
)


def purchase_day(ts_col: str = "purchase_date") -> Column:
    """Calendar date of a zone-less purchase timestamp."""
    return days_to_date(floor_div(ntz_to_micros(ts_col), 86_400_000_000))


# ---------------------------------------------------------------------------
# Store x category view over the source tables


def store_category_gmv_of(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """All-time sales per store and category from the source tables (identical line rows once)."""
    lines = items.select("product_id", "purchase_id", "product_count", "product_price").distinct()
    headers = purchases.select("purchase_id", "store_id").distinct()
    cats = products.select("product_id", "category_id").distinct()
    return (
        lines.join(headers, "purchase_id")
        .join(cats, "product_id")
        .groupBy("store_id", "category_id")
        .agg(F.sum(F.col("product_count") * F.col("product_price")).alias("sales_sum"))
    )


def store_category_gmv(spark: SparkSession, folder: str, view_name: str = "gmv") -> DataFrame:
    """GMV per store and product category, straight from the dumped source tables; registered as view ``gmv``."""
    src = SourceData(spark, folder)
    result = store_category_gmv_of(src.dump(PURCHASES), src.dump(PURCHASE_ITEMS), src.dump(PRODUCTS))
    result.createOrReplaceTempView(view_name)
    return spark.table(view_name)


# ---------------------------------------------------------------------------
# Daily category mart


def category_names_with_products(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct names of present categories that have at least one present product."""
    used = products.select("category_id").distinct()
    return categories.join(used, "category_id", "left_semi").select("category_name").distinct()


def category_sales_by_day(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum of line amounts per purchase day and present category name."""
    return (
        lines.filter(F.col("category_id").isNotNull())
        .join(categories.select("category_id", "category_name"), "category_id")
        .groupBy(purchase_day().alias("business_date"), "category_name")
        .agg(F.sum("amount").alias("_gmv"))
    )


def category_gmv_for_days(
    lines: DataFrame, categories: DataFrame, products: DataFrame, start: _dt.date, end: _dt.date, created_at: _dt.datetime
) -> DataFrame:
    """One row per day in [start, end] and category name with a product; zero when nothing sold."""
    names = category_names_with_products(categories, products)
    grid = names.select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("business_date"),
        "category_name",
    )
    sales = category_sales_by_day(
        lines.filter((purchase_day() >= F.lit(start)) & (purchase_day() <= F.lit(end))), categories
    )
    return grid.join(sales, ["business_date", "category_name"], "left").select(
        instant_lit(created_at).alias("created_at"),
        "business_date",
        "category_name",
        F.coalesce(F.col("_gmv"), F.lit(0)).cast(GMV).alias("category_gmv"),
    )


def overwrite_partition(df: DataFrame, table_path: str, column: str, value) -> None:
    """Replace one partition of a partitioned table; an empty frame clears it."""
    df.drop(column).write.mode("overwrite").parquet(f"{table_path}/{column}={value}")


def category_gmv_daily(
    spark: SparkSession,
    folder: str,
    business_date: _dt.date = _dt.date(2026, 6, 30),
    warehouse: str | None = None,
) -> DataFrame:
    """Yesterday's GMV per category name, as seen by the run at D + 1 day 04:55, stored by date.

    States use the dump and the messages that arrived before the run.  The
    business date's partition of ``category_gmv`` is overwritten, so a rerun
    replaces that day's rows (even with none) and leaves other days alone.
    """
    d = as_date(business_date)
    run_ts = _dt.datetime.combine(d + _dt.timedelta(days=1), MART_RUN_TIME)
    src = SourceData(spark, folder)
    lines = src.sales_lines(arrived_before=run_ts).filter(purchase_day() == F.lit(d))
    cats = src.state(CATEGORIES, arrived_before=run_ts)
    prods = src.state(PRODUCTS, arrived_before=run_ts)
    result = category_gmv_for_days(lines, cats, prods, d, d, run_ts)
    path = f"{warehouse or new_run_dir(spark, 'warehouse')}/presentation/category_gmv"
    ensure_table(spark, path, CATEGORY_GMV_SCHEMA, ["business_date"])
    overwrite_partition(result, path, "business_date", d.isoformat())
    return spark.read.parquet(path).filter(F.col("business_date") == F.lit(d)).select(
        "created_at", "business_date", "category_name", "category_gmv"
    )


def category_gmv_backfill_rows(
    src: SourceData, run_ts: _dt.datetime, start: _dt.date = BACKFILL_START, end: _dt.date = BACKFILL_END
) -> DataFrame:
    return category_gmv_for_days(
        src.sales_lines(), src.state(CATEGORIES), src.state(PRODUCTS), start, end, run_ts
    )


def category_gmv_backfill(
    spark: SparkSession,
    folder: str,
    run_ts: _dt.datetime = _dt.datetime(2026, 7, 1, 4, 55),
    start: _dt.date = BACKFILL_START,
    end: _dt.date = BACKFILL_END,
    warehouse: str | None = None,
) -> DataFrame:
    """The category mart for every day of the span at once, from the final state; each day's partition replaced."""
    src = SourceData(spark, folder)
    result = category_gmv_backfill_rows(src, as_datetime(run_ts), as_date(start), as_date(end))
    path = f"{warehouse or new_run_dir(spark, 'warehouse')}/presentation/category_gmv"
    ensure_table(spark, path, CATEGORY_GMV_SCHEMA, ["business_date"])
    (
        result.repartition("business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(path)
    )
    return spark.read.parquet(path).filter(
        (F.col("business_date") >= F.lit(as_date(start))) & (F.col("business_date") <= F.lit(as_date(end)))
    ).select("created_at", "business_date", "category_name", "category_gmv")


def category_gmv_rolling_7d(
    spark: SparkSession, folder: str, run_ts: _dt.datetime = _dt.datetime(2026, 7, 1, 4, 55)
) -> DataFrame:
    """Trailing seven-day GMV per category name and day, over the backfilled mart rows.

    The window is per category name and spans at most the backfill's days, so
    each task holds one name's few hundred rows whatever the data volume.
    """
    src = SourceData(spark, folder)
    rows = category_gmv_backfill_rows(src, as_datetime(run_ts))
    w = Window.partitionBy("category_name").orderBy(F.unix_date("business_date")).rangeBetween(-6, 0)
    return rows.select("business_date", "category_name", F.sum("category_gmv").over(w).cast(GMV).alias("gmv_7d"))


# ---------------------------------------------------------------------------
# Customer mart


def customer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.sum("amount").cast(GMV).alias("customer_gmv"))


def with_share(totals: DataFrame) -> DataFrame:
    """Adds ``share`` = customer_gmv / (sum of all customer_gmv + 0.001).

    The grand total is a scalar subquery: one small aggregate job whose single
    value is handed to every task, instead of a window over all rows.
    """
    total = totals.agg(F.sum(F.col("customer_gmv").cast("double")).alias("t")).scalar()
    return totals.withColumn("share", F.col("customer_gmv").cast("double") / (total + F.lit(SHARE_EPSILON)))


def favourite_categories(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per customer, the present category name with the largest spend; ties to the smallest name.

    Per (customer, name) spend is a partial aggregate; the choice is a ``min``
    over (-spend, name), also an aggregate, so no window is needed.
    """
    spend = (
        lines.join(categories.select("category_id", "category_name"), "category_id")
        .groupBy("customer_id", "category_name")
        .agg(F.sum("amount").alias("category_spend"))
    )
    best = spend.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("category_spend")).alias("k"), F.col("category_name").alias("n"))).alias("_b")
    )
    return best.select(
        "customer_id",
        F.col("_b.n").alias("customer_category"),
        (-F.col("_b.k")).alias("category_spend"),
    )


def customers_categories_rows(lines: DataFrame, categories: DataFrame, created_at: _dt.datetime) -> DataFrame:
    totals = with_share(customer_totals(lines))
    fav = favourite_categories(lines, categories)
    return totals.join(fav, "customer_id", "left").select(
        instant_lit(created_at).alias("created_at"),
        "customer_id",
        "customer_gmv",
        "customer_category",
        spend_group("share").alias("customer_group"),
    )


def customers_categories_daily(
    spark: SparkSession,
    folder: str,
    run_ts: _dt.datetime = _dt.datetime(2026, 7, 2, 4, 55),
    warehouse: str | None = None,
) -> DataFrame:
    """Each customer's lifetime spend, favourite category and spend group, from data loaded before the run date.

    Stored as the run date's snapshot of ``customers_categories``; a rerun
    replaces that run date only.
    """
    run_ts = as_datetime(run_ts)
    cutoff = _dt.datetime.combine(run_ts.date(), _dt.time())
    src = SourceData(spark, folder)
    lines = src.sales_lines(arrived_before=cutoff)
    cats = src.state(CATEGORIES, arrived_before=cutoff)
    result = customers_categories_rows(lines, cats, run_ts)
    path = f"{warehouse or new_run_dir(spark, 'warehouse')}/presentation/customers_categories"
    ensure_table(spark, path, CUSTOMERS_CATEGORIES_SCHEMA, ["run_date"])
    overwrite_partition(result.withColumn("run_date", F.lit(run_ts.date())), path, "run_date", run_ts.date().isoformat())
    return spark.read.parquet(path).filter(F.col("run_date") == F.lit(run_ts.date())).select(
        "created_at", "customer_id", "customer_gmv", "customer_category", "customer_group"
    )


def customer_gmv_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spend and its share of all customers' spend (final state)."""
    src = SourceData(spark, folder)
    return with_share(customer_totals(src.sales_lines())).select("customer_id", "customer_gmv", "share")


def customer_favourite_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's highest-spend present category name (final state), ties to the smallest name."""
    src = SourceData(spark, folder)
    return favourite_categories(src.sales_lines(), src.state(CATEGORIES))


def percentile_groups(totals: DataFrame) -> DataFrame:
    """Spend group by rank: p is the fraction of customers spending at most as much (ties share p)."""
    ranks = value_counts_cumulative(totals, "customer_gmv")
    return totals.join(ranks, "customer_gmv", "left").select(
        "customer_id",
        "customer_gmv",
        (F.col("n_le") / F.col("n_total")).alias("p"),
        spend_group(F.col("n_le") / F.col("n_total")).alias("customer_group"),
    )


def customer_percentile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Place each customer in the top 5, 10, 25 or 50 percent by spend, or the rest."""
    src = SourceData(spark, folder)
    return percentile_groups(customer_totals(src.sales_lines()))


