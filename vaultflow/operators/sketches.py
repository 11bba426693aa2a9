"""Frequent items with bounded memory: mergeable Misra-Gries summaries.

A Misra-Gries summary with ``k`` counters estimates every item's frequency
``f`` with ``f - N/(k+1) <= estimate <= f`` over ``N`` items, and two summaries
merge into one with the same guarantee: add the counters, then subtract the
(k+1)-th largest count from all and keep the positive ones.

Each task folds its Arrow batches into a summary per group (exact counts of a
batch are a zero-error summary), so a task never holds more than ``k``
counters per group whatever its input size.  The per-task summaries are then
merged with a grouped sum and a rank over at most ``tasks * k`` rows per group.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count, drop non-positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def frequent_items(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Per group, Misra-Gries estimates (``est``) of the items' frequencies, at most ``k`` per group."""
    group_type = df.schema[group].dataType
    item_type = df.schema[item].dataType
    schema = T.StructType(
        [T.StructField(group, group_type), T.StructField(item, item_type), T.StructField("est", T.LongType())]
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        for batch in batches:
            counts = batch.groupby([group, item], dropna=False).size()
            for g, part in counts.groupby(level=0, dropna=False):
                part = part.droplevel(0)
                prev = summaries.get(g)
                merged = part if prev is None else prev.add(part, fill_value=0)
                summaries[g] = _shrink(merged, k)
        rows = [
            pd.DataFrame({group: g, item: s.index, "est": s.values.astype("int64")}) for g, s in summaries.items() if len(s)
        ]
        if rows:
            yield pd.concat(rows, ignore_index=True)

    partial = df.select(group, item).mapInPandas(summarise, schema)
    summed = partial.groupBy(group, item).agg(F.sum("est").alias("est"))
    ranked = summed.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(F.col("est").desc(), F.col(item))))
    cut = ranked.filter(F.col("_rank") == k + 1).select(group, F.col("est").alias("_cut"))
    return (
        ranked.filter(F.col("_rank") <= k)
        .join(cut, group, "left")
        .select(group, item, (F.col("est") - F.coalesce(F.col("_cut"), F.lit(0))).alias("est"))
        .filter(F.col("est") > 0)
    )
