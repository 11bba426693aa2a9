"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest

from vaultflow.llm import hard_negatives as mining
from vaultflow.llm.hard_negatives import hard_negatives, spanning_tree
from pyspark.sql import functions as F


def plain(rows, every, positives=5, negatives=10):
    """rows: (id, label, whole-number vector)."""
    out = set()
    for a, label, vector in (r for r in rows if r[0] % every == 0):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)}
    return out


def clustered(n, seed):
    """Made-up vectors around a few centres, with exact copies and labels that cross the clusters."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, 8))
    x = np.floor(256 * (centres[rng.integers(0, 6, n)] + rng.normal(0, 0.15, (n, 8)))) / 256
    x[n // 2 : n // 2 + n // 5] = x[3]
    return [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(x.tolist())]


@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_scores(spark, monkeypatch, seed):
    for name, value in (("SLICE_ROWS", 150), ("BLOCK_ANCHORS", 30), ("BOUNDS", 1000)):
        monkeypatch.setattr(mining, name, value)
    rows = clustered(500, seed)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = plain([(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows], 5)
    assert len(got) == len(expected) > 3000 and {tuple(r) for r in got} == expected


def test_only_rows_in_reach_are_scored_again(spark):
    """Anchors in one tight cluster: the bounds of the first one's scores rule out rows far from a window."""
    rng = np.random.default_rng(0)
    anchors = 1000 + rng.integers(-3, 3, (20, 4))
    order, parent, edge = spanning_tree(anchors.astype(float))
    assert sorted(order) == list(range(20)) and all(p < i for i, p in enumerate(parent) if i)
    for i in range(1, 20):
        distances = [np.linalg.norm(anchors[order[i]] - anchors[order[j]]) for j in range(i)]
        assert edge[i] == pytest.approx(distances[parent[i]]) and edge[i] == pytest.approx(min(distances))


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [0.5, 0.0]), (4, 2, [0.95, 0.0]),
        (None, 2, [0.5, 0.0]), (5, None, [0.5, 0.0]), (6, 2, None), (7, 2, [nan, 0.0]), (8, 2, [None, 0.0]), (9, 2, [0.5]), (10, 3, [-1.0, 0.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got) == [(0, 1, 1, 2), (0, 1, 2, 3)]
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
