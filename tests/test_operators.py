"""Distributed operators checked against brute force on rows built here (with ties and nulls)."""

from __future__ import annotations

import random
from collections import Counter
from vaultflow.operators.graph import bipartite_components, connected_components
from vaultflow.operators.ranking import global_row_numbers, value_counts_cumulative
from vaultflow.operators.sketches import frequent_items


def test_value_counts_cumulative(spark):
    values = [5, 5, 1, None, 3, 3, 3, 9, 0, 5]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: (r.n_eq, r.n_le, r.n_total) for r in value_counts_cumulative(df, "v", partitions=3).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert got[v] == (present.count(v), sum(1 for x in present if x <= v), len(present))


def test_global_row_numbers(spark):
    keys = random.Random(1).sample(range(1000), 200)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.row_number for r in global_row_numbers(df, ["k"], partitions=5).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_frequent_items_guarantee(spark):
    rnd = random.Random(3)
    items = [("m", min(int(rnd.paretovariate(1.2)), 500)) for _ in range(20000)]
    df = spark.createDataFrame(items, "g string, item long").repartition(4)
    k = 50
    est = {r.item: r.est for r in frequent_items(df, "g", "item", k).collect()}
    true = Counter(i for _, i in items)
    n = len(items)
    for item, f in true.items():
        e = est.get(item, 0)
        assert e <= f and e >= f - n / (k + 1)


def test_components_match_brute_force(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "e"), (6, "e"), (7, None)]
    df = spark.createDataFrame(edges, "e long, v string")
    got = {r.e: r.component for r in bipartite_components(df, "e", "v").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_components_of_a_long_chain_and_a_star(spark):
    order = random.Random(4).sample(range(10, 4010), 4000)
    chain = list(zip(order, order[1:]))
    star = [(5000, i) for i in range(5001, 5400)] + [(5399, 5000), (6000, 6000), (None, 7000)]
    df = spark.createDataFrame(chain + star, "x long, y long")
    got = {r.node: r.component for r in connected_components(df, "x", "y").collect()}
    assert got == {i: 10 for i in range(10, 4010)} | {i: 5000 for i in range(5000, 5400)}
