"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its distinct five-word shingles, hashed once.  The hash
range is cut into bins and a document's signature holds its smallest hash of
each bin; an empty bin borrows the value of the first filled bin in an order that
is random per bin and the same for all documents (optimal densification).  Two
documents agree on a bin with a probability equal to their similarity.  Bins are
joined into bands, and documents that agree on a whole band share a bucket.

Documents with equal sets are one node.  In a bucket only a star is compared: the
document that meets most others in its buckets, such as the text that copies were
made from, with every other one.  Buckets whose documents are then still in
different components are compared again with more centres, 256 times as many
each time, until every pair of a bucket is either compared or already connected, so
the stars lose no link that a bucket holds.  Most distant variants of one text would
then be compared with each other.  Counts rule their pairs out beforehand: how many
shingles a document shares with the bucket's centre, for each part of the hash range, and
how many others occur in any second document.  Two documents share at most the smaller
of each count, and variants that changed different words differ in most parts.
Signatures rule out most wrong candidates before any text is fetched; each remaining
pair is decided on the full shingle sets.

With 50 bands of 5 bins, a pair with a similarity of 0.75 shares no bucket once
in 700,000 cases, and a more similar pair less often.  Very small sets fill too few bins
for that.  Two sets that are similar enough have one of their first few shingles in
common, in any order that is the same for all sets, so those make the buckets of small
sets, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.llm.wordhash import Words, chunks, mix
from vaultflow.operators.graph import connected_components
from vaultflow.session import release_finished, scratch_root

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_BINS = 50, 5
BINS = BANDS * BAND_BINS
MORE_CENTRES = 256
# Sets with fewer shingles are not judged by their signatures.
FEW_SHINGLES = 10
# Shingles shared with a bucket's centre are counted for 2**4 parts of the hash range.
PART_BITS = 4
# Lists of ids up to this length (16 MB) are sent to every task instead of shuffling the texts.
BROADCAST_IDS = 1_000_000

_FINGERPRINT = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch binary"
_LENDERS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS), axis=1)
_BAND_FACTORS = mix(np.arange(1, BAND_BINS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    for _, held in chunks(t.lower() for t in texts):
        words = Words(held)
        shingles = words.windows(SHINGLE_WORDS)
        for begin, end in zip(words.offsets[:-1], words.offsets[1:]):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(shingles[begin : end - SHINGLE_WORDS + 1])
            elif end > begin:
                factors = mix(np.arange(end - begin, dtype=np.uint64) + np.uint64(1000 * (end - begin)))
                yield mix(np.array([(words.hashes[begin:end] * factors).sum()], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow one."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.ones(len(bins), dtype=bool)
    first[1:] = bins[1:] != bins[:-1]
    filled = np.zeros(BINS, dtype=bool)
    values = np.zeros(BINS, dtype=np.uint64)
    at = bins[first].astype(np.int64)
    filled[at] = True
    values[at] = shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        lenders = _LENDERS[empty]
        values[empty] = values[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    return values


def buckets(shingles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The buckets of a sorted, non-empty set with the signature ``values``."""
    keys = []
    size = len(shingles)
    if size >= FEW_SHINGLES:
        keys.append(mix((values.reshape(BANDS, BAND_BINS) * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)))
    if size * SIMILAR_PERCENT < FEW_SHINGLES * 100:  # can be similar to a set that has few
        first = size - -(-size * SIMILAR_PERCENT // 100) + 1
        keys.append(mix(shingles[:first] ^ np.uint64(FEW_SHINGLES)))
    return np.concatenate(keys)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        rows = []
        for shingles in shingle_sets(texts):
            if len(shingles):
                values = signature(shingles)
                keys = buckets(shingles, values)
                spread = mix(shingles)
                digest = [int(x.view(np.int64)) for x in (spread.sum(), np.bitwise_xor.reduce(spread * spread))]
                rows.append((len(shingles), *digest, keys.view(np.int64), mix(values).astype(np.uint8).tobytes()))
            else:
                rows.append((0, 0, 0, None, None))
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        arrays = [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of very small sets, and those whose signatures agree on at least 60 % of the bins.

    At a similarity of 0.75 the expected share is 0.75 with a deviation of 0.03.
    """
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(-1, BINS) for i in (2, 3))
        small = batch.column(4).to_numpy() < FEW_SHINGLES
        yield batch.select([0, 1]).filter(pa.array(small | ((a == b).sum(axis=1) * 5 >= BINS * 3)))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        for doc, shingles in zip(batch.column(0).to_pylist(), shingle_sets(texts)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), doc)), pa.array(shingles.view(np.int64))], names=["doc_id", "shingle"])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = pa.list_(pa.int32())
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = [batch.column(i).cast(pa.binary()).to_pylist() for i in (2, 3)]
        common, total, centre, centre_set = [], [], None, None
        for i, other in enumerate(shingle_sets(texts[1])):
            if centre != (ids[i], texts[0][i]):
                centre, centre_set = (ids[i], texts[0][i]), next(shingle_sets([texts[0][i]]))
            both = np.intersect1d(centre_set, other, assume_unique=True)
            common.append(np.bincount((both >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=1 << PART_BITS))
            total.append(len(centre_set) + len(other))
        columns = [*batch.columns[:2], pa.array([c.sum() for c in common], pa.int64()), pa.array(common, counts), pa.array(total, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "common", "parts", "total"])


def _similar(common: Column, total: Column) -> Column:
    """Whether two sets with ``total`` members together, of which they share ``common``, are similar enough."""
    return common * (100 + SIMILAR_PERCENT) >= total * SIMILAR_PERCENT


def _needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the distinct ``doc_id`` in ``ids``."""
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return texts.join(ids, "doc_id", "left_semi")


def _overlaps(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``common``, the shingles both have, also by ``parts``, and ``total``, the sum of their set sizes."""
    side = lambda id_: needed.select(F.col("doc_id").alias(id_), F.col("text").alias(f"text_{id_}"))
    needed = _needed(texts, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    # the centre, which many pairs have in common, is joined last, so that its text is not copied through a shuffle
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_common, "a long, b long, common long, parts array<int>, total long")


def _bounded(held: DataFrame, texts: DataFrame) -> DataFrame:
    """Bucket entries with counts that bound what two of them can share; documents that can't have a link are left out.

    ``near`` counts the shingles shared with the bucket's first centre, ``parts`` the same by
    part of the hash range, ``far`` the others that a second document has.  Ids with several
    texts have no bound of their own.
    """
    needed = _needed(texts, held.select("doc_id").distinct().checkpoint(eager=True))
    owners = needed.mapInArrow(_shingle_rows, "doc_id long, shingle long").groupBy("shingle")
    owners = owners.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
    own = owners.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    single = needed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("texts")).where("texts = 1")
    known = single.join(own, "doc_id", "left").select("doc_id", F.coalesce("own", F.lit(0)).alias("own"))
    open_ = (
        held.drop("near", "far", "parts")
        .join(known, "doc_id", "left")
        .where(F.col("own").isNull() | ((F.col("n_shingles") - F.col("own")) * 100 >= F.col("n_shingles") * SIMILAR_PERCENT))
        .checkpoint(eager=True)
    )
    centres = open_.where("own is not null").groupBy("bucket").agg(F.min_by("doc_id", F.struct(-F.col("met"), "doc_id")).alias("centre"))
    placed = open_.join(centres, "bucket", "left").checkpoint(eager=True)
    pairs = placed.where("own is not null").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct().checkpoint(eager=True)
    shared = _overlaps(pairs, texts).select(F.col("a").alias("centre"), F.col("b").alias("doc_id"), F.col("common").alias("near"), "parts")
    far = F.greatest(F.col("n_shingles") - F.col("own") - F.col("near"), F.lit(0))
    bounds = placed.join(shared, ["centre", "doc_id"], "left").withColumn("far", F.coalesce(far, "n_shingles"))
    return bounds.withColumn("near", F.when(F.col("own").isNull(), F.col("n_shingles")).otherwise(F.col("near"))).drop("own", "centre")


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full shingle sets, checkpointed."""
    side = lambda id_: sketches.select(F.col("doc_id").alias(id_), F.col("sketch").alias(f"sketch_{id_}"), F.col("n_shingles").alias(f"n_{id_}"))
    likely = (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .select("a", "b", "sketch_a", "sketch_b", F.least("n_a", "n_b"))
        .mapInArrow(_alike, "a long, b long")
        .checkpoint(eager=True)
    )
    return _overlaps(likely, texts).where(_similar(F.col("common"), F.col("total"))).select("a", "b").checkpoint(eager=True)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are connected by pairs with a shingle similarity of 0.75 or more.

    A-Z count as a-z.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``
    (true for that document).  A null or empty text has no shingles and is linked
    with nothing.  A row without an id is linked with nothing, has no component and
    is kept.  Rows that share an id are one document, linked by any of their texts.
    Other columns are ignored.
    """
    scratch_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = texts.mapInArrow(_fingerprints, _FINGERPRINT).checkpoint(eager=True)
    same_set = ["n_shingles", "set_sum", "set_xor"]
    sets = (
        prints.where("doc_id is not null and n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
        .checkpoint(eager=True)
    )

    placed = sets.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles")
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = placed.join(shared, "bucket").checkpoint(eager=True)
    met = members.groupBy("doc_id").agg(F.sum("size").alias("met"))

    components = docs.sparkSession.createDataFrame([], "node long, component long")
    done, centres = 0, 1
    held = members.join(met, "doc_id").withColumns({"component": F.col("doc_id"), "near": F.col("n_shingles"), "far": F.lit(0), "parts": F.lit(None).cast("array<int>")})
    while not held.isEmpty():
        best_first = Window.partitionBy("bucket").orderBy(F.desc("met"), "doc_id")
        entry, as_centre = ["doc_id", "n_shingles", "component", "near", "far", "parts"], ["centre", "centre_size", "centre_component", "centre_near", "centre_far", "centre_parts"]
        if centres == 1:
            first = held.withColumn("first", F.first(F.struct(*entry)).over(best_first))
            met_centres = first.select(*entry, *[F.col(f"first.{c}").alias(name) for c, name in zip(entry, as_centre)])
        else:
            ranked = held.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= centres)
            met_centres = ranked.select("bucket", *entry).toDF("bucket", *as_centre).join(held, "bucket")
        near, far, total = F.least("near", "centre_near"), F.least("far", "centre_far"), F.col("n_shingles") + F.col("centre_size")
        near_by_part = sum(F.least(F.get("parts", F.lit(i)), F.get("centre_parts", F.lit(i))) for i in range(1 << PART_BITS))
        pairs = (
            met_centres.where("component != centre_component")
            .where(_similar(near + far, total) & _similar(F.coalesce(near_by_part, near) + far, total))
            .select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))
            .distinct()
        )
        found = _links(pairs, sets, texts)
        if not found.isEmpty():
            # earlier components are stars already, so only the new links take passes
            components = connected_components(found.union(components), "a", "b").checkpoint(eager=True)
        done, centres = centres, centres * MORE_CENTRES
        # buckets that had more documents than centres and still have several components
        now = components.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "joined")
        current = held.join(now, "doc_id", "left").withColumn("component", F.coalesce("joined", "doc_id")).drop("joined")
        state = current.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("left"))
        open_ = state.where((F.col("low") < F.col("high")) & (F.col("left") > done)).select("bucket")
        held = current.join(open_, "bucket").checkpoint(eager=True)
        if done == 1:
            held = _bounded(held, texts).checkpoint(eager=True)
        del met_centres, pairs, found, now, current, state, open_
        release_finished(docs.sparkSession)

    # an id with several texts joins the groups of all of them
    repeated = prints.where("n_shingles > 0").groupBy("doc_id").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shown_by = sets.select(*same_set, F.col("doc_id").alias("shown_by"))
    same_id = prints.join(repeated, "doc_id").join(shown_by, same_set).select("doc_id", "shown_by").where("doc_id != shown_by").checkpoint(eager=True)
    if not same_id.isEmpty():
        components = connected_components(same_id.toDF("a", "b").union(components), "a", "b")
    joined = components.withColumnRenamed("node", "doc_id")
    heads = sets.join(joined, "doc_id", "left").select(*same_set, F.coalesce("component", "doc_id").alias("component_id"))
    return (
        prints.select("doc_id", *same_set)
        .join(heads, same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct().checkpoint(eager=True)
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
