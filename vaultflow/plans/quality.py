"""Constraint checks on the dumped source tables: primary keys, foreign keys, not-null and text length.

Parquet enforces none of the source database's constraints, so each becomes a
job that returns the violating values; clean tables give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.model import FOREIGN_KEYS, SOURCE_TABLES, TABLES_BY_NAME, SourceTable
from vaultflow.operators.state import to_wire
from vaultflow.plans.common import SourceData


def key_text(table: SourceTable):
    """Key values in DDL key order joined by '|': integers in decimal, timestamps as epoch microseconds."""
    return F.concat_ws("|", *[F.coalesce(to_wire(table, k).cast("string"), F.lit("")) for k in table.key])


def primary_key_violations(src: SourceData) -> DataFrame:
    parts = [
        src.dump(t)
        .groupBy(key_text(t).alias("key_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(t.name).alias("table_name"), "key_text", "rows")
        for t in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def source_primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values held by more than one dumped row (identical repeats included), per table."""
    return primary_key_violations(SourceData(spark, folder))


def foreign_key_violations(src: SourceData) -> DataFrame:
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        values = src.dump(TABLES_BY_NAME[child]).filter(F.col(col).isNotNull())
        keys = src.dump(TABLES_BY_NAME[parent]).select(F.col(parent_col).alias(col)).distinct()
        parts.append(
            values.join(keys, col, "left_anti")
            .groupBy(F.col(col).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f"{child}.{col}").alias("reference"), "missing_id", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def source_foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Child values of each reference that no parent row holds, with the number of child rows."""
    return foreign_key_violations(SourceData(spark, folder))


def column_violations(src: SourceData) -> DataFrame:
    parts = []
    for t in SOURCE_TABLES:
        rows = src.dump(t)
        checks = []
        for name in t.column_names:
            checks.append(F.when(F.col(name).isNull(), F.struct(F.lit(name).alias("c"), F.lit("not_null").alias("r"), F.lit(None).cast("int").alias("n"))))
            if name in t.text_limits:
                n = F.char_length(name)
                checks.append(F.when(n > t.text_limits[name], F.struct(F.lit(name).alias("c"), F.lit("max_length").alias("r"), n.cast("int").alias("n"))))
        found = rows.select(key_text(t).alias("key_text"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"))
        parts.append(
            found.groupBy("key_text", F.col("_v.c").alias("column_name"), F.col("_v.r").alias("rule"))
            .agg(F.max("_v.n").alias("length"))
            .select(F.lit(t.name).alias("table_name"), "key_text", "column_name", "rule", "length")
        )
    return reduce(DataFrame.unionByName, parts)


def source_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped rows breaking a declared column rule: a null anywhere, or text longer than its limit."""
    return column_violations(SourceData(spark, folder))
