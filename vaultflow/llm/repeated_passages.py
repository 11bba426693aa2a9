"""Remove passages that already occur in an earlier document.

A window is ``window`` consecutive words of one document.  A word goes when a
window that covers it also occurs in a document with a smaller id; windows are
judged on the texts as given, not on what is left of them.

Hashing every window of a corpus would shuffle one row per word.  Instead only
short anchors at the positions of a *difference cover* are hashed: a set of
residues modulo a period such that any two positions can be moved by one common
offset onto the set.  Two equal windows therefore always share an anchor at the
same offset, with about a fifth of the positions hashed.  Only windows around an
anchor found in two documents are then compared whole.

Each task compares its own documents before the shuffle and sends a hash on for
its smallest document only, so a passage that a third of all documents share
reaches the shuffle once per task.  The texts are shuffled once: the plan reads
the same exchange for extending anchors and for cutting words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.llm.wordhash import Words, chunks, mix

# Perfect difference covers: every residue modulo the period is a difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (3, 6, 7, 12, 14),
    31: (1, 5, 11, 24, 25, 27),
}

# Hashes that a task holds before it compares and sends them: about 100 MB of arrays.
HELD_HASHES = 2_000_000

_MARKS = "bucket long, hash long, doc long, known boolean"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors at least two fifths of a window long."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, DIFFERENCE_COVERS[period]


def _doc_words(batch: pa.RecordBatch, text: int) -> Iterator[tuple[int, Words]]:
    texts = batch.column(text).cast(pa.binary()).to_pylist()
    for first, held in chunks(t or b"" for t in texts):
        yield first, Words(held)


def _marks(hashes: np.ndarray, docs: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """What a task can tell by itself about its hashes, and one row per hash for the other tasks.

    Rows that are already known to repeat get a bucket of their own; the smallest
    document of each hash goes to the hash's bucket.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[fresh], docs[fresh]
    lead = np.ones(len(hashes), dtype=bool)
    lead[1:] = hashes[1:] != hashes[:-1]
    known = ~lead
    if not later_only:
        known[:-1] |= ~lead[1:]
    bucket = np.where(lead, hashes, mix(hashes ^ mix(docs.view(np.uint64))))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(docs), pa.array(known)],
        names=["bucket", "hash", "doc", "known"],
    )


def _emit(parts: Iterator[tuple[np.ndarray, np.ndarray]], later_only: bool) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD_HASHES:
            yield _marks(*map(np.concatenate, zip(*held)), later_only)
            held, size = [], 0
    if size:
        yield _marks(*map(np.concatenate, zip(*held)), later_only)


def _positions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its text's index, its position in the text, and the words from it to the end."""
    counts = np.diff(words.offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text))
    return text, at - words.offsets[text], words.offsets[text + 1] - at


def _anchor_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period, cover = cover_for(window)
    length = window - period + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_cover = np.isin(np.arange(period), cover)

        def parts():
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for first, words in _doc_words(batch, 1):
                    text, position, left = _positions(words)
                    # a text too short for a window needs no anchors
                    whole = np.diff(words.offsets)[text] >= window
                    at = np.flatnonzero(whole & (left >= length) & on_cover[position % period])
                    if len(at):
                        yield words.windows(length)[at], ids[first + text[at]]

        yield from _emit(parts(), later_only=False)

    return rows


def _window_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the whole windows that hold a shared anchor."""
    period, cover = cover_for(window)
    length = window - period + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_cover = np.isin(np.arange(period), cover)

        def parts():
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                shared = batch.column(2)
                for first, words in _doc_words(batch, 1):
                    if len(words.hashes) < window:
                        continue
                    anchors, whole = words.windows(length), words.windows(window)
                    for i in range(len(words.offsets) - 1):
                        begin, end = words.offsets[i], words.offsets[i + 1]
                        starts = end - begin - window + 1
                        if starts < 1:
                            continue
                        at = np.flatnonzero(on_cover[np.arange(end - begin - length + 1) % period])
                        marks = shared[first + i].values.to_numpy().view(np.uint64)
                        at = at[np.isin(anchors[begin + at], marks)]
                        # a window from p on holds the anchors at p to p + period - 1
                        edge = np.zeros(end - begin + 2, dtype=np.int64)
                        np.add.at(edge, np.maximum(at - period + 1, 0), 1)
                        np.add.at(edge, at + 1, -1)
                        near = np.flatnonzero(np.cumsum(edge)[:starts])
                        if len(near):
                            yield whole[begin + near], np.full(len(near), ids[first + i])

        yield from _emit(parts(), later_only=True)

    return rows


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def covered(text: bytes, marks: np.ndarray) -> np.ndarray:
        words = Words([text])
        hits = np.flatnonzero(np.isin(words.windows(window), marks))
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        edge[hits] += 1
        edge[hits + window] -= 1
        return np.cumsum(edge)[:-1] > 0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            repeats = batch.column(2)
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                if repeats[i].is_valid:
                    gone = covered(text, repeats[i].values.to_numpy().view(np.uint64))
                    words = list(compress(words, ~gone))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``window`` or more words that an earlier document also has.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words that stay, joined by one space.  A null text has no words.
    A row without an id is compared with nothing and stays whole.  Rows that share
    an id are one document: they take nothing from each other.  Texts shorter than
    a window stay whole.  Other columns are ignored, and an empty table gives an
    empty result.  Windows are compared by 64-bit hashes of their words.
    """
    texts = docs.select(id_col, text_col)
    if texts.dtypes != [("doc_id", "bigint"), ("text", "string")]:
        # renaming columns that have their names already would keep Spark from reading one exchange twice
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    with_id = texts.where("doc_id is not null")

    def by_doc(marks: DataFrame, repeats) -> DataFrame:
        bucket = Window.partitionBy("bucket")
        return (
            marks.select("*", F.min("doc").over(bucket).alias("lowest"), F.max("doc").over(bucket).alias("highest"))
            .where(F.col("known") | repeats)
            .groupBy(F.col("doc").alias("doc_id"))
            .agg(F.collect_list("hash").alias("hashes"))
        )

    anchors = by_doc(with_id.mapInArrow(_anchor_rows(window), _MARKS), F.col("lowest") < F.col("highest"))
    near = with_id.join(anchors, "doc_id").select("doc_id", "text", "hashes")
    repeats = by_doc(near.mapInArrow(_window_rows(window), _MARKS), F.col("lowest") < F.col("doc"))
    judged = with_id.join(repeats, "doc_id", "left").select("doc_id", "text", "hashes")
    unnamed = texts.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("hashes"))
    return judged.unionByName(unnamed).mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word count, how many words repeat an earlier document, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
