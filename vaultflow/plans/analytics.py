"""Retail analytics over the current state: store, product, customer and basket reports.

All jobs read the final state (dump plus every change event) through
``SourceData``; sales lines are present lines of present purchase headers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.functions.spend import group_by_thresholds
from vaultflow.functions.temporal import as_date, ntz_to_micros
from vaultflow.model import CUSTOMERS, DELIVERIES, MANUFACTURERS, PRICE_CHANGE, PRODUCTS, PURCHASE_ITEMS, PURCHASES
from vaultflow.operators.asof import asof_lookup
from vaultflow.operators.graph import bipartite_components
from vaultflow.operators.ranking import value_counts_cumulative
from vaultflow.operators.sketches import frequent_items
from vaultflow.plans.common import SourceData
from vaultflow.plans.marts import GMV, category_gmv_backfill_rows, customer_totals, purchase_day
from vaultflow.session import scratch_root

DATA_END = _dt.date(2026, 7, 1)


def month_start(ts_col: str = "purchase_date"):
    return F.trunc(purchase_day(ts_col), "month")


def store_daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day with sales: distinct purchases, GMV and average basket value."""
    lines = SourceData(spark, folder).sales_lines()
    per_purchase = lines.groupBy("store_id", purchase_day().alias("sales_date"), "purchase_id").agg(
        F.sum("amount").alias("_amount")
    )
    return (
        per_purchase.groupBy("store_id", "sales_date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("_amount").alias("amount"))
        .withColumn("avg_basket", F.col("amount") / F.col("purchases"))
    )


def manufacturer_monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly GMV and units per present manufacturer of each line's present product."""
    src = SourceData(spark, folder)
    lines = src.sales_lines()
    products = src.state(PRODUCTS).select("product_id", "manufacturer_id")
    names = src.state(MANUFACTURERS).select("manufacturer_id", "manufacturer_name")
    monthly = (
        lines.join(products, "product_id")
        .groupBy("manufacturer_id", month_start().alias("month_start"))
        .agg(F.sum("amount").alias("amount"), F.sum("product_count").alias("units"))
    )
    return monthly.join(names, "manufacturer_id", "left").select(
        "manufacturer_id", "month_start", "manufacturer_name", "amount", "units"
    )


def top_products_per_category(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products of every category by all-time GMV (ties by product id).

    Lines are summed per product before products are joined, so a product that is in
    every basket reaches the join as one row.  The rank filter becomes a per-partition top-k before the shuffle, so a
    large category sends only its local leaders across the network.
    """
    src = SourceData(spark, folder)
    lines = src.state(PURCHASE_ITEMS).join(src.state(PURCHASES), "purchase_id", "left_semi")
    sold = lines.groupBy("product_id").agg(F.sum(F.col("product_count") * F.col("product_price")).alias("amount"))
    per_product = sold.join(src.state(PRODUCTS).filter(F.col("category_id").isNotNull()).select("product_id", "category_id"), "product_id")
    w = Window.partitionBy("category_id").orderBy(F.col("amount").desc(), F.col("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("category_id", "rank", "product_id", "amount")
    )


def store_product_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Units delivered minus units sold per store and product over the whole history."""
    src = SourceData(spark, folder)
    delivered = src.state(DELIVERIES).groupBy("store_id", "product_id").agg(
        F.sum(F.col("product_count").cast("long")).alias("delivered")
    )
    sold = src.sales_lines().groupBy("store_id", "product_id").agg(F.sum("product_count").alias("sold"))
    both = delivered.join(sold, ["store_id", "product_id"], "full_outer")
    return both.select(
        "store_id",
        "product_id",
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
        (F.coalesce("delivered", F.lit(0)) - F.coalesce("sold", F.lit(0))).cast("long").alias("balance"),
    )


def price_mismatch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose unit price differs from the list price in force at the purchase (or has none)."""
    src = SourceData(spark, folder)
    lines = src.sales_lines().select(
        "purchase_id", "product_id", "purchase_date", "product_price", ntz_to_micros("purchase_date").alias("_t")
    )
    prices = src.state(PRICE_CHANGE).select("product_id", "new_price", ntz_to_micros("price_change_ts").alias("_pt"))
    matched = asof_lookup(lines, prices, "product_id", "_t", "_pt", ["new_price"])
    return matched.filter(F.col("new_price").isNull() | (F.col("new_price") != F.col("product_price"))).select(
        "purchase_id",
        "product_id",
        "purchase_date",
        "product_price",
        F.col("new_price").alias("list_price"),
        (F.col("product_price") / F.col("new_price")).alias("ratio"),
    )


def rfm_metrics(lines: DataFrame, as_of: _dt.date = DATA_END) -> DataFrame:
    """Recency, frequency and spend per customer, computed once and kept: their readers go over them several times."""
    scratch_root(lines.sparkSession)
    per_purchase = lines.groupBy("customer_id", "purchase_id").agg(
        F.max("purchase_date").alias("_last"), F.sum("amount").alias("_amount")
    )
    return per_purchase.groupBy("customer_id").agg(
        F.datediff(F.lit(as_date(as_of)), F.max(purchase_day("_last"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_amount").alias("monetary"),
    ).checkpoint(eager=True)


def _score(worse):
    return (F.lit(1) + F.floor(F.lit(5) * worse / F.col("n_total"))).cast("int")


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: _dt.date = DATA_END) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer with sales; ties share a score.

    Each score counts the customers strictly worse on that metric; the counts
    come from the distributed cumulative counts of each metric's values.
    """
    m = rfm_metrics(SourceData(spark, folder).sales_lines(), as_of)
    r = value_counts_cumulative(m, "recency_days").select(
        "recency_days", _score(F.col("n_total") - F.col("n_le")).alias("r_score")
    )
    f = value_counts_cumulative(m, "frequency").select(
        "frequency", _score(F.col("n_le") - F.col("n_eq")).alias("f_score")
    )
    mo = value_counts_cumulative(m, "monetary").select("monetary", _score(F.col("n_le") - F.col("n_eq")).alias("m_score"))
    return (
        m.join(r, "recency_days")
        .join(f, "frequency")
        .join(mo, "monetary")
        .select("customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary", "r_score", "f_score", "m_score")
    )


def _per_purchase_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"), F.sum("product_count").alias("_units")
    )


def payment_mix_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and GMV per store, day and normalised payment type (trimmed, lower case)."""
    src = SourceData(spark, folder)
    headers = src.state(PURCHASES)
    per = _per_purchase_lines(src.sales_lines())
    payment = F.lower(F.regexp_replace("purchase_payment_type", r"^\s+|\s+$", ""))
    return (
        headers.join(per, "purchase_id", "left")
        .groupBy("store_id", purchase_day().alias("sales_date"), payment.alias("payment_type"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("_amount"), F.lit(0)).cast("long").alias("amount"))
    )


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many present purchases have 0, 1, 2, ... lines, and their total units."""
    src = SourceData(spark, folder)
    per = _per_purchase_lines(src.sales_lines())
    return (
        src.state(PURCHASES)
        .join(per, "purchase_id", "left")
        .groupBy(F.coalesce("_lines", F.lit(0)).cast("int").alias("lines"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"))
    )


def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    headers = SourceData(spark, folder).state(PURCHASES)
    active = headers.select("customer_id", month_start().alias("activity_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            "cohort_month",
            "activity_month",
            F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
            "customers",
        )
    )


def product_co_purchase_pairs(spark: SparkSession, folder: str, min_support: int = 20) -> DataFrame:
    """Pairs of distinct products bought in at least ``min_support`` common purchases.

    A pair can only reach the support if both products do, so lines of
    products below it are dropped before pairs are formed (the a-priori
    rule); pair counts are partially aggregated before their shuffle.
    """
    lines = SourceData(spark, folder).sales_lines().select("purchase_id", "product_id").distinct()
    frequent = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_support)
    kept = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("purchase_id", F.col("product_id").alias("product_a"))
    b = kept.select("purchase_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "purchase_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= min_support)
    )


def normalised_phone(c):
    digits = F.regexp_replace(c, r"[^0-9]", "")
    dropped = F.when((F.length(digits) == 12) & digits.startswith("1"), F.substring(digits, 2, 11)).otherwise(digits)
    return F.when(F.length(dropped) >= 7, dropped)


def shared_phone_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked by a shared phone number, now or in their history; one row per member of a group of 2+."""
    src = SourceData(spark, folder)
    feed = src.feed(CUSTOMERS)
    edges = feed.filter(F.col("op") != "d").select("customer_id", normalised_phone("customer_phone").alias("phone"))
    comps = bipartite_components(edges, "customer_id", "phone")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        comps.join(sizes, "component")
        .filter(F.col("size") >= 2)
        .select("customer_id", F.col("component").alias("group_id"), "size")
    )


def approx_daily_shoppers_per_store(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per store and day from mergeable HLL sketches (exact for small counts)."""
    headers = SourceData(spark, folder).state(PURCHASES)
    return headers.groupBy("store_id", purchase_day().alias("sales_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("shoppers")
    )


def approx_basket_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value per store (rank error about 1/accuracy)."""
    lines = SourceData(spark, folder).sales_lines()
    baskets = lines.groupBy("store_id", "purchase_id").agg(F.sum("amount").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return baskets.groupBy("store_id").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")).select(
        "store_id",
        "purchases",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


def approx_top_products(spark: SparkSession, folder: str, counters: int = 250, report_share: float = 0.005) -> DataFrame:
    """Products sold in the most lines per month, from bounded-memory Misra-Gries summaries.

    With ``counters`` counters an estimate is at most N/(counters+1) below the
    true line count and never above it; products whose estimate reaches
    ``report_share`` of the month's lines are reported.
    """
    lines = SourceData(spark, folder).sales_lines().select(month_start().alias("month_start"), "product_id")
    totals = lines.groupBy("month_start").agg(F.count(F.lit(1)).alias("_n"))
    est = frequent_items(lines, "month_start", "product_id", counters)
    return (
        est.join(totals, "month_start")
        .filter(F.col("est") >= F.lit(report_share) * F.col("_n"))
        .select("month_start", "product_id", F.col("est").alias("est_lines"))
    )


def approx_customer_spend_groups(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Spend groups from approximate 50/75/90/95th percentiles of customer spend."""
    totals = customer_totals(SourceData(spark, folder).sales_lines())
    q = totals.agg(F.percentile_approx("customer_gmv", [0.5, 0.75, 0.9, 0.95], accuracy).alias("q")).scalar()
    thresholds = {"50": q[0], "25": q[1], "10": q[2], "5": q[3]}
    return totals.select("customer_id", "customer_gmv", group_by_thresholds("customer_gmv", thresholds).alias("customer_group"))


def customer_spend_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customer segments learned by k-means on recency, log frequency and log spend (standardised)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    m = rfm_metrics(SourceData(spark, folder).sales_lines())
    feats = m.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("_m"),
    )
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("customer_id", "recency_days", "frequency", "monetary", "segment")


def category_demand_forecast(
    spark: SparkSession,
    folder: str,
    history_end: _dt.date = _dt.date(2026, 6, 30),
    half_life_weeks: float = 3.0,
    horizon_days: int = 7,
    run_ts: _dt.datetime = _dt.datetime(2026, 7, 1, 4, 55),
) -> DataFrame:
    """Next week's daily GMV per category name: a weighted mean of all its past same weekdays.

    A day's weight halves every ``half_life_weeks``, so recent weeks lead without
    any of the history being left out.  The work is one grouped aggregate over the
    daily category mart.
    """
    end = as_date(history_end)
    rows = category_gmv_backfill_rows(SourceData(spark, folder), run_ts, end=end)
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(end), "business_date") / (7 * half_life_weeks))
    profile = rows.groupBy("category_name", F.dayofweek("business_date").alias("_dow")).agg(
        (F.sum(weight * F.col("category_gmv")) / F.sum(weight)).alias("_mean"), F.count(F.lit(1)).alias("basis_days")
    )
    days = profile.select(
        "category_name",
        "_dow",
        "_mean",
        "basis_days",
        F.explode(F.sequence(F.lit(end + _dt.timedelta(days=1)), F.lit(end + _dt.timedelta(days=horizon_days)))).alias(
            "forecast_date"
        ),
    )
    return days.filter(F.dayofweek("forecast_date") == F.col("_dow")).select(
        "category_name", "forecast_date", F.col("_mean").cast(GMV).alias("forecast_gmv"), "basis_days"
    )
