"""Exact global ranks without funnelling data through one task.

``rank``, ``cume_dist`` and ``row_number`` over a window with no partition
move every row into a single task.  Here the same numbers are computed in a
distributed way:

1. count rows per distinct value (a partial aggregate);
2. range-partition the distinct values and checkpoint them, so each value's
   partition is fixed;
3. sum counts per partition -- one row per partition -- and turn those sums
   into offsets with a window over that small, bounded frame;
4. a running sum inside each partition plus the partition's offset gives, for
   every value, how many rows are less than or equal to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultflow.session import scratch_root


def value_counts_cumulative(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Per distinct non-null value: ``n_eq`` rows equal, ``n_le`` rows less or equal, ``n_total`` rows in all."""
    spark = df.sparkSession
    scratch_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_eq"))
    ranged = (
        counts.repartitionByRange(parts, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_pid").agg(F.sum("n_eq").alias("_part"))
    offsets = per_part.select(
        "_pid",
        F.coalesce(
            F.sum("_part").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_part").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_total"),
    )
    local = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_local", F.sum("n_eq").over(local))
        .join(F.broadcast(offsets), "_pid")
        .select(
            value,
            "n_eq",
            (F.col("_offset") + F.col("_local")).cast("long").alias("n_le"),
            F.col("n_total").cast("long").alias("n_total"),
        )
    )


def global_row_numbers(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``row_number`` (1-based) in ascending order of ``order_cols``, which must be unique.

    Same scheme as ``value_counts_cumulative``: range partitions, per-partition
    counts, broadcast offsets.
    """
    spark = df.sparkSession
    scratch_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_part"))
    offsets = per_part.select(
        "_pid",
        F.coalesce(
            F.sum("_part").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = Window.partitionBy("_pid").orderBy(*order_cols)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), "_pid")
        .withColumn("row_number", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
