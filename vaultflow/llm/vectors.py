"""Embedding vectors on an integer grid, so that sums and inner products of them are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 256


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def grid_vectors(rows: DataFrame, vector_col: str, *others: str, grid: int = GRID) -> DataFrame:
    """The columns ``others`` and ``vector``: every component times ``grid``, rounded down to a whole number.

    Left out are null and empty vectors, those with a null or non-finite component,
    and those of another length than most have (of two equally frequent lengths the
    greater counts).
    """
    whole = F.coalesce(F.forall(vector_col, _finite), F.lit(False)) & (F.size(vector_col) > 0)
    usable = rows.where(whole).select(*others, F.col(vector_col).alias("vector"))
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rounded = F.transform("vector", lambda x: F.floor(x.cast("double") * grid).cast("long"))
    return usable.where(F.size("vector") == (common["length"] if common else 0)).withColumn("vector", rounded)
