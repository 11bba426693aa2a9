"""Connected components of graphs that do not fit one machine.

Edges are rewritten until every node points straight at the smallest node of
its component.  One pass first hangs each node's larger neighbours on its
smallest neighbour, then does the same with its smaller ones.  Long chains
shorten by a factor in every pass, so the number of passes grows with the
logarithm of the longest chain.  A node's smallest neighbour is a grouped
``min``, partially aggregated before its shuffle, and no pairs of neighbours are
ever formed.  Each pass is checkpointed to the shared checkpoint folder; the
driver only compares a count and a checksum of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.session import release_finished, scratch_root


def _hang_on_smallest(neighbours: DataFrame) -> DataFrame:
    """(node, other) -> the same rows with ``low``, the smallest of the node and its neighbours."""
    lows = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return neighbours.join(lows, "node")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node with a neighbour: ``node`` and ``component``, the smallest node it is connected to.

    Edges count in both directions; loops and edges with a null end are ignored.
    """
    scratch_root(edges.sparkSession)

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = df.where("node > other").distinct().checkpoint(eager=True)
        checksum = F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
        return kept, tuple(kept.agg(F.count(F.lit(1)), checksum).first())

    links, state = settled(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(f"{a} != {b}"))
    while state[0]:
        both = links.union(links.select("other", "node"))
        # every larger neighbour of a node moves to the node's smallest neighbour ...
        larger = _hang_on_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        # ... and then the smaller ones, with the node itself
        smaller = _hang_on_smallest(larger.distinct())
        rewritten = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        links, after = settled(rewritten)
        del both, larger, smaller, rewritten
        release_finished(edges.sparkSession)
        if after == state:
            break
        state = after
    heads = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(heads)


def bipartite_components(edges: DataFrame, entity: str, value: str) -> DataFrame:
    """Entities linked through shared values: per entity with a value, the smallest entity connected to it.

    Every entity of a value is linked to the value's smallest entity, so a value
    shared by a third of all entities gives as many edges as it has entities.
    """
    held = edges.select(entity, value).where(F.col(entity).isNotNull() & F.col(value).isNotNull()).distinct()
    hubs = held.groupBy(value).agg(F.min(entity).alias("_hub"))
    components = connected_components(held.join(hubs, value), entity, "_hub").withColumnRenamed("node", entity)
    return (
        held.select(entity)
        .distinct()
        .join(components, entity, "left")
        .select(entity, F.coalesce("component", entity).alias("component"))
    )
