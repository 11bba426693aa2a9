"""Products to recommend to each customer, learned from what all customers bought.

A product scores by its popularity times the customer's taste for its category:

* popularity counts a product's buyers, recent ones more than early ones;
* taste compares a category's share in the customer's purchases with its share in all
  purchases.  How much that comparison counts is learned: where customers keep to their
  categories more than chance explains, it counts more.

No customer meets the whole catalogue.  Within a category the order of the scores is that
of popularity, so a customer's best products are among the first of each category they buy
from, or the first of all categories; going down each list by as many places as the customer
has bought products there leaves enough that are new to them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.functions.temporal import ntz_lit
from vaultflow.model import CUSTOMERS, PRODUCTS
from vaultflow.operators.ranking import global_row_numbers
from vaultflow.plans.common import SourceData
from vaultflow.session import scratch_root

NO_CATEGORY = -1


def taste_weight(taste: DataFrame, shares: DataFrame) -> float:
    """How strongly customers keep to their categories: 0 if no more than chance explains.

    Two purchases of one customer share a category with a probability of (chance + w) / (1 + w),
    where ``chance`` is that of two purchases of different customers; solved for w.
    """
    pairs = taste.where("n_all > 1").select(
        F.sum(F.col("n") * (F.col("n") - 1) / (F.col("n_all") - 1)).alias("same"), F.sum("n").alias("all")
    )
    same, all_ = pairs.first()
    chance = shares.select(F.sum(F.col("share") * F.col("share"))).first()[0]
    if not all_ or same / all_ <= chance:
        return 0.0
    return (same / all_ - chance) / max(1 - same / all_, 1 / all_)


def recommend_products(
    lines: DataFrame, customers: DataFrame, products: DataFrame, before: _dt.datetime, k: int = 10, half_life_days: float = 90.0
) -> DataFrame:
    """For each customer with a sales line before ``before``, the ``k`` best products that they have not bought by then.

    ``lines`` are sales lines, of which only those before ``before`` are used; only rows
    of ``customers`` get and only rows of ``products`` are recommendations.  A customer with
    fewer than ``k`` products left gets all of them.  Products without a buyer come last.
    A buyer counts half after ``half_life_days``.  Equal scores are ordered by product id.
    """
    scratch_root(lines.sparkSession)
    age = F.date_diff(F.lit(before.date()), F.max("purchase_date"))
    bought = (
        lines.where(F.col("purchase_date") < ntz_lit(before))
        .where("customer_id is not null and product_id is not null")
        .groupBy("customer_id", "product_id")
        .agg(F.pow(F.lit(0.5), age / half_life_days).alias("weight"))
        .checkpoint(eager=True)
    )
    popularity = bought.groupBy("product_id").agg(F.sum("weight").alias("popularity"))
    offered = (
        products.select("product_id", F.coalesce("category_id", F.lit(NO_CATEGORY)).alias("category_id"))
        .join(popularity, "product_id", "left")
        .withColumn("popularity", F.coalesce("popularity", F.lit(0.0)))
        .withColumn("unpopularity", -F.col("popularity"))
        .checkpoint(eager=True)
    )
    overall = global_row_numbers(offered, ["unpopularity", "product_id"]).withColumnRenamed("row_number", "place")
    in_order = global_row_numbers(offered, ["category_id", "unpopularity", "product_id"])
    first = in_order.groupBy("category_id").agg(F.min("row_number").alias("first"))
    by_category = in_order.join(first, "category_id").withColumn("place", F.col("row_number") - F.col("first") + 1)

    # products that are gone have no category and count nothing, but their buyers are customers all the same
    active = bought.join(customers, "customer_id", "left_semi").join(offered.select("product_id", "category_id"), "product_id", "left")
    counts = active.groupBy("customer_id", "category_id").agg(F.count("category_id").alias("n")).checkpoint(eager=True)
    totals = counts.groupBy("customer_id").agg(F.sum("n").alias("n_all"))
    taste = counts.where("category_id is not null").join(totals, "customer_id")
    total = F.sum("n_in_category").over(Window.partitionBy())
    shares = taste.groupBy("category_id").agg(F.sum("n").alias("n_in_category")).select("category_id", (F.col("n_in_category") / total).alias("share"))
    weight = taste_weight(taste, shares)

    def places(bought_there: str) -> Column:
        return F.explode(F.sequence(F.lit(1).cast("long"), F.col(bought_there) + k)).alias("place")

    from_all = totals.select("customer_id", places("n_all")).join(overall, "place")
    from_categories = taste.select("customer_id", "category_id", places("n")).join(by_category, ["category_id", "place"])
    columns = ["customer_id", "product_id", "category_id", "popularity"]
    new = from_all.select(columns).union(from_categories.select(columns)).distinct().join(bought, ["customer_id", "product_id"], "left_anti")

    liking = taste.join(shares, "category_id").select("customer_id", "category_id", (F.col("n") / F.col("share")).alias("liking"))
    score = F.col("popularity") * (1 + weight * F.coalesce("liking", F.lit(0.0))) / (1 + weight * F.col("n_all"))
    scored = new.join(liking, ["customer_id", "category_id"], "left").join(totals, "customer_id").withColumn("score", score)
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "score")
    )


def customer_product_recommendations(
    spark: SparkSession, folder: str, before: _dt.datetime = _dt.datetime(2026, 6, 1), k: int = 10
) -> DataFrame:
    """Ten new products for every present customer who bought something before ``before``."""
    src = SourceData(spark, folder)
    return recommend_products(src.sales_lines(), src.state(CUSTOMERS), src.state(PRODUCTS), before, k)
