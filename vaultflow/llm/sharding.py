"""Deal documents into shards by a keyed permutation of their row numbers.

Every row has a global number in the order of its id.  A Feistel network permutes
the numbers below the next square; a result that is not a row number is permuted
again until it is one (cycle walking).  The place of any row in the shuffled order,
and so its shard and slot, follows from its number, the number of rows and the seed
alone: nothing is sorted randomly, and a lost task gives the same answer again.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators.ranking import global_row_numbers

ROUNDS = 6


def permuted(number: Column, side: int, seed: int) -> Column:
    """A keyed permutation of the numbers from 0 to ``side`` * ``side`` - 1."""
    rounds = F.array(*(F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)))
    halves = F.struct(F.floor(number / side).alias("left"), F.pmod(number, F.lit(side)).alias("right"))

    def one_round(half: Column, key: Column) -> Column:
        moved = F.pmod(half["left"] + F.pmod(F.xxhash64(half["right"], key), F.lit(side)), F.lit(side))
        return F.struct(half["right"].alias("left"), moved.alias("right"))

    return F.aggregate(rounds, halves, one_round, lambda half: half["left"] * side + half["right"])


def shuffled_place(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` (from 0) in a shuffle of ``rows`` rows."""
    side = math.isqrt(max(rows - 1, 0)) + 1

    def walk(start: Column, steps: int) -> Column:
        if not steps:
            return start
        steps_left = F.array_repeat(F.lit(0), steps)
        return F.aggregate(steps_left, start, lambda at, _: F.when(at < rows, at).otherwise(permuted(at, side, seed)))

    # How often a number must be permuted again at most: walk from all numbers that are no rows (under 2 * side) until
    # only those remain that lead round in a circle among themselves, which no row reaches.
    spare, left = spark.range(rows, side * side), side * side - rows
    for steps in count(1):
        after = spare.where(walk(F.col("id"), steps) >= rows).count() if left else 0
        if after == left:
            return walk(permuted(number, side, seed), steps - 1)
        left = after


def assign_shards(docs: DataFrame, shards: int, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard and a slot for every row of ``docs``, in a reproducible random order.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one for its end),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in its
    shard).  Shards differ by one row at most.  A null text counts as empty.  Rows are
    numbered by id, a null first, then by checksum and size, so that repeated ids get
    places of their own; only rows equal in all three may swap places.  Other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    numbered = global_row_numbers(keys, ["doc_id", "text_crc32", "size"])
    rows = numbered.agg(F.max("row_number")).first()[0] or 0
    place = shuffled_place(docs.sparkSession, F.col("row_number") - 1, rows, seed)
    return numbered.withColumn("place", place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents dealt into shards of equal row counts."""
    dealt = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
