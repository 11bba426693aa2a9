"""Find benchmark passages in training documents.

A window is ten consecutive words of a benchmark item, or the whole of a shorter
item.  Documents are scanned for half windows first: every occurrence of a window
holds a half window that starts at a multiple of the step, so a fraction of the
positions is hashed and looked up in a set of the benchmark's half windows that
every task holds.  Only documents with a hit there are searched in full, and a
window counts only if its words are equal, not its hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.native_text import NOT_ALPHANUMERIC, ascii_lower, broadcast_up_to, joined, windows_of, words_of

WINDOW = 10
# Benchmark windows (about 100 bytes each) and ids of suspicious documents that are sent to every task at most.
BROADCAST_WINDOWS, BROADCAST_IDS = 500_000, 1_000_000


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold a benchmark window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z as a-z.  Returns one row per distinct id and text:
    ``doc_id``, ``text_hash``, ``hits`` (the positions of the words that lie in an
    occurrence, from 0) and ``items`` (the distinct item ids that occur, as strings, sorted).
    Null and empty texts and items have no words and match nothing; an item without
    an id is searched for but not listed.
    """
    texts = docs.select("doc_id", "text")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words")
    ).where("size(words) > 0")
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect())
    if not lengths:
        lengths = [WINDOW]

    # not lower(): it writes a Greek sigma by what follows the word, so that equal words may differ
    scanned = texts.withColumn("words", words_of(ascii_lower(F.col("text")), NOT_ALPHANUMERIC))
    suspicious = []
    for length in lengths:
        half = (length + 1) // 2
        parts = items.where(F.size("words") >= length if length == WINDOW else F.size("words") == length)
        wanted = parts.select(F.explode(windows_of(F.col("words"), half, F.xxhash64)).alias("part")).distinct()
        probes = windows_of(F.col("words"), half, F.xxhash64, step=length - half + 1)
        found = scanned.select("doc_id", F.explode(probes).alias("part")).join(broadcast_up_to(wanted, BROADCAST_WINDOWS), "part", "left_semi")
        suspicious.append(found.select("doc_id"))
    ids = reduce(DataFrame.union, suspicious).distinct().checkpoint(eager=True)
    named = texts.join(broadcast_up_to(ids, BROADCAST_IDS), texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")

    exact = named.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    hits = []
    for length in lengths:
        whole = items.where(F.size("words") >= length if length == WINDOW else F.size("words") == length)
        windows = whole.select("item_id", F.explode(windows_of(F.col("words"), length, joined)).alias("window")).distinct()
        placed = exact.select("doc_id", "text_hash", F.posexplode(windows_of(F.col("words"), length, joined)).alias("at", "window"))
        hits.append(
            placed.join(broadcast_up_to(windows, BROADCAST_WINDOWS), "window").select(
                "doc_id", "text_hash", "item_id", F.sequence("at", F.col("at") + length - 1).alias("words")
            )
        )
    return (
        reduce(DataFrame.union, hits)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("words"))).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated`` in a struct column ``benchmark_hits``.

    All rows and columns of ``docs`` stay; a column of that name is replaced.
    """
    found = find_benchmark_passages(docs, benchmark).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.size("hits").cast("long").alias("_hit"), F.col("items").alias("_items")
    )
    found = broadcast_up_to(found.checkpoint(eager=True), BROADCAST_IDS // 10)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    report = F.struct(
        F.size(words_of(F.col("text"), NOT_ALPHANUMERIC)).cast("long").alias("n_words"),
        F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        F.col("_hit").isNotNull().alias("contaminated"),
    )
    return docs.join(found, same, "left").withColumn("benchmark_hits", report).drop("_id", "_hash", "_hit", "_items")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    report = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return report.select(
        "doc_id",
        "benchmark_hits.n_words",
        "benchmark_hits.n_hit",
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"),
        "benchmark_hits.contaminated",
    )
