"""Quality rules: fixed limits, and a robust test for documents unlike the rest of their source.

Every document gets a few statistics of its text.  For each language and source the
centre and spread of these statistics are estimated by minimum covariance
determinant: from the half of the documents that lie closest together, found by
estimating and re-selecting in turns.  Junk therefore doesn't widen the estimate that
is to reveal it, as long as most documents are clean.  Documents too far from the centre, by Mahalanobis
distance, are rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.native_text import SPACES, bound, broadcast_up_to, windows_of, words_of
from vaultflow.session import scratch_root

# A source with fewer documents in a language is judged with the language's other small sources.
SMALLEST_GROUP = 100
CORE_SHARE = 0.5
RESELECTIONS = 4
# What makes the spread of the closest half of a four-dimensional normal distribution that of all of it.
CORE_TO_ALL = 2.1091
# Squared distance that one normally distributed document in a hundred million exceeds: clean texts have longer tails.
FARTHEST = 43.0
# Up to this many distinct repeated windows are looked up one by one; more are found by sorting.
FEW_WINDOWS = 48
# Ids of rejected documents that are sent to every task at most; more are joined by a shuffle.
BROADCAST_REJECTED = 1_000_000

# Transformed statistics, and the least standard deviation that each is given, so that a statistic
# which is zero for most documents doesn't reject all others.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1), 0.05),
    "symbols": (lambda: F.sqrt(F.least(F.col("n_symbols") / F.greatest("n_words", F.lit(1)), F.lit(4))), 0.06),
    "repeated": (lambda: F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))), 0.12),
    "same_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.greatest("n_words", F.lit(1))), 0.06),
}


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(*(i + k for k in range(window)))))))

    def neighbours_after_sorting(hashes: Column) -> Column:
        def repeated(placed: Column) -> Column:
            last = F.size(placed) - 1
            same = lambda i, j: placed[i]["hash"] == placed[j]["hash"]
            at = F.filter(
                F.sequence(F.lit(0), last),
                lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i)) | ((i < last) & same(F.least(i + 1, last), i)),
            )
            return covered(F.transform(at, lambda i: placed[i]["at"]))

        return bound(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), repeated)

    def looked_up(hashes: Column) -> Column:
        twice = bound(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, i: (i > 0) & (s[F.greatest(i - 1, F.lit(0))] == h))))

        def count(twice: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.array_contains(twice, hashes[i]))
            return (
                F.when(F.size(twice) == 0, F.lit(0)).when(F.size(twice) <= FEW_WINDOWS, covered(starts)).otherwise(neighbours_after_sorting(hashes))
            )

        return bound(twice, count)

    return F.when(F.size(words) > window, bound(windows_of(words, window, F.xxhash64), looked_up)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, a hash of the text and the counts that the rules use.

    Words are separated by white space.  ``n_dup_lines`` are lines with a word that
    equal an earlier line; ``n_repeat_words`` lie in a window of three words that occurs
    twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    length_without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    return docs.withColumn("_words", words_of(F.col("text"), SPACES)).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
        F.size("_words").cast("long").alias("n_words"),
        length_without(SPACES).alias("word_chars"),
        length_without(r"[^#*$%&|<>]+").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def _distances(points: DataFrame, core: DataFrame) -> DataFrame:
    """``points`` with ``distance``, the squared Mahalanobis distance from the centre of their group's core.

    ``core`` has the moments of each group.  Its covariance is split into triangular
    factors, which turns the distance into a chain of differences.
    """
    names = list(FEATURES)
    factors = core
    for i, row in enumerate(names):
        for j, column in enumerate(names[: i + 1]):
            known = sum((F.col(f"l_{row}_{names[k]}") * F.col(f"l_{column}_{names[k]}") for k in range(j)), F.lit(0.0))
            rest = F.col(f"v_{column}_{row}") * CORE_TO_ALL - known
            if i == j:
                least = FEATURES[row][1] ** 2
                factors = factors.withColumn(f"l_{row}_{row}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least))
            else:
                factors = factors.withColumn(f"l_{row}_{column}", rest / F.col(f"l_{column}_{column}"))
    placed = points.join(factors, "group", "left")
    for i, row in enumerate(names):
        known = sum((F.col(f"l_{row}_{names[k]}") * F.col(f"z_{names[k]}") for k in range(i)), F.lit(0.0))
        placed = placed.withColumn(f"z_{row}", (F.col(row) - F.col(f"m_{row}") - known) / F.col(f"l_{row}_{row}"))
    return placed.select(*points.columns, sum((F.col(f"z_{n}") ** 2 for n in names), F.lit(0.0)).alias("distance"))


def _core_moments(points: DataFrame) -> DataFrame:
    """Means and covariances of the closest ``CORE_SHARE`` of each group, from the distances so far."""
    names = list(FEATURES)
    edge = points.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 10_000).alias("edge"))
    moments = [F.avg(n).alias(f"m_{n}") for n in names]
    moments += [F.covar_pop(a, b).alias(f"v_{a}_{b}") for a, b in combinations_with_replacement(names, 2)]
    return points.join(edge, "group").where("distance <= edge").groupBy("group").agg(*moments).checkpoint(eager=True)


def judge_quality(docs: DataFrame) -> DataFrame:
    """The statistics of each document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows.  ``kept``: passes that and lies within the robust limits of its language
    and source.  A null text has no words and fails.  A null language or source is a
    group like any other, rows with equal or null ids are judged one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    scratch_root(docs.sparkSession)
    counted = text_statistics(docs)
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    judged = counted.withColumn("base_failed", failed)
    judged = judged.withColumns({name: value().cast("double") for name, (value, _) in FEATURES.items()}).checkpoint(eager=True)

    # documents that fail anyway take no part in the estimates
    sizes = judged.where("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("size"))
    small = F.col("size") < SMALLEST_GROUP
    group = F.to_json(F.struct("lang", F.when(~small, F.col("source")).alias("source"), small.alias("pooled")))
    groups = sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), group.alias("group"))
    placed = judged.join(groups, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")
    points = placed.where("not base_failed").select("group", *FEATURES)

    # the first core: documents near the medians, each statistic by itself
    middle = points.groupBy("group").agg(*(F.percentile_approx(n, 0.5, 10_000).alias(f"m_{n}") for n in FEATURES))
    near = sum((((F.col(n) - F.col(f"m_{n}")) / least) ** 2 for n, (_, least) in FEATURES.items()), F.lit(0.0))
    core = _core_moments(points.join(middle, "group").withColumn("distance", near))
    for _ in range(RESELECTIONS):
        core = _core_moments(_distances(points, core))
    within = F.coalesce(F.col("distance") <= FARTHEST, F.lit(False))
    return _distances(placed, core).withColumn("kept", ~F.col("base_failed") & within).drop("group", *FEATURES)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all columns.

    A row goes when its id and text were rejected, under whatever language and source.
    """
    rejected = judge_quality(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rejected = broadcast_up_to(rejected.distinct().checkpoint(eager=True), BROADCAST_REJECTED)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(rejected, same, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
