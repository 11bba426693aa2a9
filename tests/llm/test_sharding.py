"""Shards: one place per row, even counts, and the same places whatever the partitions are."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from vaultflow.llm.sharding import assign_shards, permuted, shuffled_place


@pytest.mark.parametrize("rows", [1, 2, 5, 10, 17, 101, 1000])
def test_places_are_a_permutation(spark, rows):
    for seed in (1, 2):
        places = [r[0] for r in spark.range(rows).select(shuffled_place(spark, F.col("id"), rows, seed)).collect()]
        assert sorted(places) == list(range(rows))


def test_feistel_is_a_permutation_that_depends_on_the_seed(spark):
    a, b = ([r[0] for r in spark.range(400).select(permuted(F.col("id"), 20, s)).collect()] for s in (1, 2))
    assert sorted(a) == sorted(b) == list(range(400))
    assert a != b and sum(abs(x - i) for i, x in enumerate(a)) / 400 > 80


def test_shards(spark):
    rows = [(i, f"té{i}") for i in range(203)] + [(7, "again"), (7, "again"), (None, None), (None, "x"), (300, None)]
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, slot string")
    got = sorted(map(tuple, assign_shards(df.repartition(6), 8).collect()), key=repr)
    assert got == sorted(map(tuple, assign_shards(df.repartition(2), 8).collect()), key=repr)
    sizes = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows if i is not None)
    assert sorted(r[:3] for r in got if r[0] is not None) == sizes
    slots = {}
    for *_, shard, slot in got:
        slots.setdefault(shard, []).append(slot)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(df.limit(0), 8).count() == 0
