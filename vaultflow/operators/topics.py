"""Topic routing and renaming rules of the change capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.model import SOURCE_TABLES

# The capture's table include pattern and its (unused) topic-renaming rule.
DEFAULT_INCLUDE = r"public\.(.*)"
DEFAULT_REWRITE_REGEX = r"pg-dev.public.(.*)"
DEFAULT_REWRITE_REPLACEMENT = "data.cdc.dbname"


def _whole(regex: str) -> str:
    return f"^(?:{regex})$"


def routed_table(topic: Column, include: str = DEFAULT_INCLUDE, server: str = "postgres") -> Column:
    """The source table a topic ``<server>.<schema>.<table>`` feeds, or null if it is not routed.

    The whole ``schema.table`` text must match the include pattern and the
    table must be one of the source tables.  Matching is case-sensitive.
    """
    parts = F.split(topic, r"\.", -1)
    well_formed = (F.size(parts) == 3) & (F.element_at(parts, 1) == F.lit(server))
    qualified = F.concat_ws(".", F.element_at(parts, 2), F.element_at(parts, 3))
    name = F.element_at(parts, 3)
    known = name.isin(*[t.name for t in SOURCE_TABLES])
    return F.when(well_formed & qualified.rlike(_whole(include)) & known, name)


def route_topics(messages: DataFrame, include: str = DEFAULT_INCLUDE) -> DataFrame:
    """One row per topic: its routed table (or null) and its number of distinct messages."""
    distinct = messages.select("topic", "partition", "offset").dropDuplicates()
    return (
        distinct.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("topic", routed_table(F.col("topic"), include).alias("table_name"), "messages")
    )


def rewritten_topic(topic: Column, regex: str = DEFAULT_REWRITE_REGEX, replacement: str = DEFAULT_REWRITE_REPLACEMENT) -> Column:
    """``replacement`` with $1.. filled from the groups when ``regex`` matches the whole topic, else the topic."""
    pattern = _whole(regex)
    return F.when(topic.rlike(pattern), F.regexp_replace(topic, pattern, replacement)).otherwise(topic)


def rewrite_topics(messages: DataFrame, regex: str = DEFAULT_REWRITE_REGEX, replacement: str = DEFAULT_REWRITE_REPLACEMENT) -> DataFrame:
    return messages.select("topic").distinct().select("topic", rewritten_topic(F.col("topic"), regex, replacement).alias("new_topic"))
