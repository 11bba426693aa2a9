"""Pack tokenised documents into training sequences of a fixed length, wasting little room.

Documents are cut only where they are longer than a whole sequence.  The pieces are
dealt at random into groups of a bounded size, and every group is packed in one pass,
longest piece first, by the sum-of-squares rule: of all open sequences with enough
room, a piece goes where the sum over all rooms of the squared number of open
sequences with that room becomes smallest.  This keeps the rooms diverse, so that later
pieces find one that they fill exactly.  A new sequence is begun only where no open one
has room.  Only the rooms and the numbers of the open sequences are held in memory,
never the pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultflow.llm.pieces import tokenizer_file
from vaultflow.session import scratch_root

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces that are packed together: one task's work of a few seconds.
GROUP_PIECES = 50_000

# Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 19
# Words and word parts that a Python worker remembers (about 90 MB each), and the longest of them.
KNOWN_WORDS, KNOWN_CHARS = 400_000, 32
_BATCH_WORDS = 2000
# Ids are handed to Spark in batches of about this size.
OUTPUT_BYTES = 1 << 22
# Words of these characters alone can be lower-cased and cut between letters and signs without changing their ids.
_PLAIN = re.compile("[a-zà-öø-ÿ.,;:!?#*$%&]+")
_PLAIN_PART = re.compile("[a-zà-öø-ÿ]+|[^a-zà-öø-ÿ]+")


class WordEncoder:
    """Token ids of texts, as little-endian 4-byte integers, from a tokenizer that never joins across a space.

    Most words of a corpus come again and again, so the library encodes each new word
    once and the ids of a text are looked up.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # new words are encoded together, with a control character between them
        self.mark = "\x01"
        self.mark_ids = self.tokenizer.encode(self.mark, add_special_tokens=False).ids

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        if len(self.mark_ids) != 1:
            yield from ((w, self._alone(w)) for w in words)
            return
        yield from ((w, self._alone(w)) for w in words if self.mark in w)
        words = [w for w in words if self.mark not in w]
        for first in range(0, len(words), _BATCH_WORDS):
            batch = words[first : first + _BATCH_WORDS]
            joined = self.tokenizer.encode_batch_fast([f" {self.mark} ".join(batch)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, dtype="<u4")
            marks, raw = np.flatnonzero(ids == self.mark_ids[0]), ids.tobytes()
            begins, ends = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(raw)]
            yield from ((w, raw[b:e]) for w, b, e in zip(batch, begins, ends, strict=True))

    def _learn(self, words: list[str]) -> None:
        cut = [_PLAIN_PART.findall(w.lower()) if _PLAIN.fullmatch(w.lower()) else [w] for w in words]
        new = list({p for parts in cut for p in parts}.difference(self.parts))
        self.parts.update(self._encoded(new))
        self.words.update((w, b"".join([self.parts[p] for p in parts])) for w, parts in zip(words, cut))
        _forget_long(self.parts, new)

    def encode(self, texts: list[str]) -> list[bytes]:
        for held in (self.words, self.parts):
            if len(held) > KNOWN_WORDS:
                held.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.words))
        self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        _forget_long(self.words, new)
        return ids


def _forget_long(held: dict[str, bytes], words: list[str]) -> None:
    for word in words:
        if len(word) > KNOWN_CHARS:
            del held[word]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder, kept between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def _parts(text: str) -> Iterator[str]:
    """A text cut at spaces into parts of about ``PART_CHARS``."""
    begin = 0
    while len(text) - begin > PART_CHARS:
        end = text.find(" ", begin + PART_CHARS)
        if end < 0:
            break
        yield text[begin:end]
        begin = end + 1
    yield text[begin:]


def _encoded_texts(encoder: WordEncoder, texts: list[str]) -> Iterator[bytes]:
    held, size = [], 0
    for text in texts:
        if len(text) > PART_CHARS:
            yield from encoder.encode(held)
            yield b"".join([encoder.encode([part])[0] for part in _parts(text)])
            held, size = [], 0
            continue
        held.append(text)
        size += len(text)
        if size > PART_CHARS:
            yield from encoder.encode(held)
            held, size = [], 0
    yield from encoder.encode(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document, its end id included, in pieces of at most ``longest`` ids.

    The tokenizer must drop spaces and line breaks and never join text across them.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``token_ids`` (little-endian 4-byte integers).  Every row of
    ``docs`` gives at least one piece: a null or empty text is its end id alone.  Rows
    with equal or null ids are documents of their own.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            held, size = [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), _encoded_texts(encoder, texts)):
                ids += end
                cut = [ids[at : at + 4 * longest] for at in range(0, len(ids), 4 * longest)]
                held += [(doc, i, i * longest, len(c) // 4, c) for i, c in enumerate(cut)]
                size += len(ids)
                if size > OUTPUT_BYTES:
                    yield _batch(held)
                    held, size = [], 0
            yield _batch(held)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, piece int, start long, length long, token_ids binary")


class OpenSequences:
    """The open sequences of a group by the room they have left, filled by the sum-of-squares rule."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[int]] = {}
        self.count = np.zeros(capacity + 1, dtype=np.int64)
        self.begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its place there."""
        count, room = self.count, self.capacity
        rooms = np.flatnonzero(count[length:room]) + length
        if len(rooms):
            # how the sum of squares changes; a full sequence is no longer open
            change = np.where(rooms == length, 1 - 2 * count[rooms], 2 * (count[rooms - length] - count[rooms] + 1))
            room = int(rooms[change.argmin()])
            sequence = self.open[room].pop()
            count[room] -= 1
        else:
            sequence = self.begun
            self.begun += 1
        if room > length:
            self.open.setdefault(room - length, []).append(sequence)
            count[room - length] += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each row is packed at.

    Rows of a sequence follow each other without gaps from offset 0 and have at most
    ``capacity`` tokens together.  A row whose length is null, below 1 or over the
    capacity can't be packed: both columns are null.  All columns and rows stay; only
    columns that already have the two names are replaced.
    """
    scratch_root(pieces.sparkSession)
    held = F.struct(*[pieces[c] for c in pieces.columns if c not in ("sequence_id", "offset")])
    # written once with a number per row, so that a repeated task packs the same rows in the same order
    rows = pieces.select(held.alias("held"), F.col(length_col).cast("long").alias("length"), F.monotonically_increasing_id().alias("number")).checkpoint(eager=True)
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    groups = -(-rows.count() // GROUP_PIECES) or 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = None, None
        for batch in batches:
            found = []
            for its_group, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if its_group != group:
                    group, sequences = its_group, OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                found.append((group << 32 | sequence, offset))
            ids, offsets = zip(*found) if found else ((), ())
            columns = [batch.column("held"), pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["held", "sequence_id", "offset"])

    out = rows.select("held", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    dealt = rows.where(fits).withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    packed = (
        dealt.repartition(groups, "group")
        .sortWithinPartitions("group", F.desc("length"), "number")
        .mapInArrow(placed, out.schema)
    )
    return packed.unionByName(out.where(~fits)).select("held.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
