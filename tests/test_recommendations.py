"""Product recommendations against scores of all allowed pairs in plain Python, and against later purchases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vaultflow.model import CUSTOMERS, PRODUCTS
from vaultflow.plans.common import SourceData
from vaultflow.plans.recommendations import customer_product_recommendations, recommend_products

BEFORE = dt.datetime(2026, 6, 1)
LINE = "customer_id long, product_id long, purchase_date timestamp_ntz"


def plain(lines, customers, products, k):
    """The same model with every allowed pair scored."""
    last = {}
    for customer, product, when in lines:
        if customer is not None and product is not None and when < BEFORE:
            last[customer, product] = max(when, last.get((customer, product), when))
    popularity = Counter()
    for (_, product), when in last.items():
        popularity[product] += 0.5 ** ((BEFORE.date() - when.date()).days / 90)
    taste = defaultdict(Counter)
    for customer, product in last:
        if customer in customers:
            taste[customer].update([products[product]] if product in products else [])
    counts = Counter()
    for own in taste.values():
        counts.update(own)
    share = {category: n / counts.total() for category, n in counts.items()}
    several = [own for own in taste.values() if own.total() > 1]
    same = sum(n * (n - 1) / (own.total() - 1) for own in several for n in own.values()) / sum(own.total() for own in several)
    chance = sum(s * s for s in share.values())
    weight = max(same - chance, 0) / (1 - same)
    found = {}
    for customer, own in taste.items():
        scores = {
            product: popularity[product] * (1 + weight * (own[category] / share[category] if own[category] else 0)) / (1 + weight * own.total())
            for product, category in products.items()
            if (customer, product) not in last
        }
        found[customer] = sorted(scores.values(), reverse=True)[:k]
    return found, set(last), weight


@pytest.mark.parametrize("loyal", [False, True])
def test_against_all_pairs(spark, loyal):
    rng = random.Random(3)
    products = {p: None if p % 6 == 5 else p % 6 for p in range(60)}
    lines = []
    for customer in range(50):
        for _ in range(rng.choice([1, 3, 12])):
            product = int(70 * rng.random() ** 2)  # some products no longer exist
            if loyal and rng.random() < 0.8:
                product = product // 6 * 6 + customer % 6
            lines.append((customer, product, BEFORE + dt.timedelta(hours=rng.randrange(-4000, 300))))
    lines += [(50, p, BEFORE - dt.timedelta(days=1)) for p in range(57)]  # has bought nearly everything
    lines += [(51, 65, BEFORE - dt.timedelta(days=1)), (None, 1, BEFORE - dt.timedelta(days=1)), (52, None, BEFORE - dt.timedelta(days=1))]
    lines += lines[:20]
    customers = set(range(5, 54))
    frames = (
        spark.createDataFrame(lines, LINE),
        spark.createDataFrame([(c,) for c in customers], "customer_id long"),
        spark.createDataFrame(list(products.items()), "product_id long, category_id long"),
    )
    expected, bought, weight = plain(lines, customers, products, 10)
    assert (weight > 0.3) == loyal
    got = defaultdict(list)
    for row in recommend_products(*frames, BEFORE).orderBy("customer_id", "rank").collect():
        got[row.customer_id].append(row)
    assert set(got) == set(expected) and len(got[50]) == 3
    for customer, rows in got.items():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.product_id for r in rows}) == len(rows)
        assert all(r.product_id in products and (customer, r.product_id) not in bought for r in rows)
        assert [r.score for r in rows] == pytest.approx(expected[customer])
    assert recommend_products(frames[0].limit(0), *frames[1:], BEFORE).count() == 0
    assert recommend_products(*frames[:2], frames[2].limit(0), BEFORE).count() == 0


def test_customers_buy_what_is_recommended(spark, sf_small):
    """The share of recommendations bought later is at least 1.5 times that of all products new to a customer."""
    src = SourceData(spark, sf_small)
    lines = src.sales_lines().select("customer_id", "product_id", "purchase_date").join(src.state(PRODUCTS), "product_id", "left_semi")
    lines = lines.join(src.state(CUSTOMERS), "customer_id", "left_semi").checkpoint()
    earlier = F.col("purchase_date") < F.lit(BEFORE).cast("timestamp_ntz")
    before = lines.where(earlier).select("customer_id", "product_id").distinct()
    later = lines.where(~earlier).select("customer_id", "product_id").distinct()
    found = customer_product_recommendations(spark, sf_small).checkpoint()
    assert found.join(before, ["customer_id", "product_id"]).count() == 0
    hits = found.join(later, ["customer_id", "product_id"]).count() / found.count()
    active = found.select("customer_id").distinct()
    allowed = active.count() * src.state(PRODUCTS).count() - before.join(active, "customer_id").count()
    by_chance = later.join(before, ["customer_id", "product_id"], "left_anti").join(active, "customer_id").count() / allowed
    assert hits >= 1.5 * by_chance
