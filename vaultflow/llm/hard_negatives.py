"""Mine hard negatives: rows of another label that score close to an anchor's positives.

A score is the inner product with the anchor.  The anchors of a block are joined into a
spanning tree of short edges.  The score of a row at an anchor differs from its score
at the tree parent by at most the edge's length times the row's norm, so the parent's
scores bound the child's, and only rows whose bounds reach into a window of wanted
scores are scored again.  A window narrows while better rows are found.

Two searches of this kind follow each other: one for the best rows of the anchor's own
label, its positives, and one for the best rows of other labels in a window of scores
below each positive.  Rows are dealt into slices and anchors into blocks of bounded
sizes, and every pair of a slice and a block is one task's work.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.vectors import grid_vectors
from vaultflow.session import scratch_root

SLICE_ROWS, BLOCK_ANCHORS = 1 << 14, 1 << 13
# Bounds that a task holds at once (32 MB each for the lower and the upper ones).
BOUNDS = 1 << 22

_NODE = "anchor_id long, label long, vector array<double>, block long, place int, parent int, edge double"
_FOUND = "anchor_id long, window_id long, found_id long, score long"


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def spanning_tree(vectors: np.ndarray) -> tuple[list[int], list[int], list[float]]:
    """The shortest tree that joins all vectors: their order from the root on, each one's parent in that order, and the edge's length."""
    squares = (vectors * vectors).sum(axis=1)
    nearest, parent, left = np.full(len(vectors), np.inf), np.zeros(len(vectors), dtype=int), np.ones(len(vectors), dtype=bool)
    order, at = [], 0
    while len(order) < len(vectors):
        left[at] = False
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], len(order)
        order.append(at)
        at = int(np.where(left, nearest, np.inf).argmin())
    nearest[order[:1]] = 0
    return order, parent[order].tolist(), np.sqrt(nearest[order]).tolist()


def _as_tree(anchors: pa.Table) -> pa.Table:
    order, parent, edge = spanning_tree(_matrix(anchors))
    columns = {"place": pa.array(range(len(order)), pa.int32()), "parent": pa.array(parent, pa.int32()), "edge": pa.array(edge, pa.float64())}
    ordered = anchors.take(order)
    return pa.Table.from_arrays([*ordered.columns, *columns.values()], names=[*ordered.column_names, *columns])


class ScoreWindow:
    """The best rows with a score from ``low`` to ``high``; ``low`` rises once there are enough."""

    def __init__(self, id_: int, low: float, high: float, most: int):
        self.id, self.low, self.high, self.most = id_, low, high, most
        self.scores, self.ids = np.empty(0), np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if inside.any():
            scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
            best = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.most:
                self.low = self.scores[-1]


def _searcher(same_label: bool, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            anchors = anchors.sort_by("place")
            points, nodes = _matrix(rows), _matrix(anchors)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            norms = np.sqrt((points * points).sum(axis=1)) * (1 + 1e-9)  # more than rounding can take away
            anchor_ids, anchor_labels, parents, edges = (anchors[c].to_pylist() for c in ("anchor_id", "label", "parent", "edge"))
            windows = [[ScoreWindow(w["id"], w["low"], w["high"], most) for w in ws or []] for ws in anchors["windows"].to_pylist()]
            step = max(BOUNDS // len(nodes), 1)
            for part in (slice(first, first + step) for first in range(0, len(points), step)):
                low, high = (np.empty((len(nodes), len(ids[part]))) for _ in range(2))
                low[0] = high[0] = points[part] @ nodes[0]
                for i, node in enumerate(nodes):
                    if i:
                        reach = edges[i] * norms[part]
                        low[i], high[i] = low[parents[i]] - reach, high[parents[i]] + reach
                    if not windows[i]:
                        continue
                    wanted = (high[i] >= min(w.low for w in windows[i])) & (low[i] <= max(w.high for w in windows[i]))
                    wanted &= ((labels[part] == anchor_labels[i]) == same_label) & (ids[part] != anchor_ids[i])
                    unsure = np.flatnonzero(wanted & (low[i] < high[i]))
                    low[i, unsure] = high[i, unsure] = points[part][unsure] @ node
                    for window in windows[i]:
                        window.add(low[i, wanted], ids[part][wanted])
            found = [(a, w.id, r, int(s)) for a, ws in zip(anchor_ids, windows) for w in ws for r, s in zip(w.ids.tolist(), w.scores.tolist())]
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window_id", "found_id", "score"])

    return search


def _best_in_windows(points: DataFrame, tree: DataFrame, windows: DataFrame, slices: int, blocks: int, same_label: bool, most: int) -> DataFrame:
    """For every window of an anchor, the ``most`` rows with the highest scores in it, ranked from 1."""
    copies = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    by_anchor = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "low", "high")).alias("windows"))
    anchors = tree.join(by_anchor, "anchor_id", "left").withColumn("slice", copies(slices))
    rows = points.withColumn("block", copies(blocks))
    found = rows.groupBy("block", "slice").cogroup(anchors.groupBy("block", "slice")).applyInArrow(_searcher(same_label, most), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives with ``percent`` of the positive's score.

    Vectors are put on the integer grid of ``grid_vectors``, so scores are exact; of equal
    scores the smaller id comes first.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.  Rows without an
    id, a label or a usable vector take no part; of several rows with one id, only the one
    with the smallest label and vector does.  A positive without negatives in its window,
    such as one with a score of 0 or less, has no row.  Other columns are ignored.
    """
    scratch_root(rows.sparkSession)
    named = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("embedding"), is_anchor.alias("anchor")
    )
    usable = grid_vectors(named, "embedding", "id", "label", "anchor")
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    points = one.select("id", "row.label", F.col("row.vector").cast("array<double>").alias("vector"), "row.anchor").checkpoint(eager=True)
    chosen = points.where("anchor")
    slices, blocks = -(-points.count() // SLICE_ROWS) or 1, -(-chosen.count() // BLOCK_ANCHORS) or 1
    points = points.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"))
    chosen = chosen.select(F.col("id").alias("anchor_id"), "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    tree = chosen.groupBy("block").applyInArrow(_as_tree, _NODE).checkpoint(eager=True)

    everything = tree.select("anchor_id", F.lit(0).cast("long").alias("id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    best = _best_in_windows(points, tree, everything, slices, blocks, True, positives)
    best = best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint(eager=True)

    low, high = (F.col("positive_score") * p / 100 for p in percent)
    below = best.select("anchor_id", F.col("positive_id").alias("id"), F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    found = _best_in_windows(points, tree, below.where("low <= high"), slices, blocks, False, negatives)
    return found.withColumnRenamed("window_id", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
