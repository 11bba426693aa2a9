"""Encode texts to SentencePiece ids and back with a streaming Viterbi search.

The search keeps, for every position of a text, the piece that ends there on the
best path, and a backpointer to where that piece begins.  A later piece can begin
at most the longest piece's length back, so once the paths of all those positions
meet in one boundary, everything before it is final: its ids are given out and
forgotten.  Memory is therefore bounded by the window, not by the text.

For a unigram model the best path has the highest sum of scores.  For a
byte-pair model the path must be the one that merging by rank would give: a
sequence of pieces is that result exactly when every two neighbours are the
result for their own joined text, so the search admits a piece only next to one
it is stable with, and one path survives per position.  Both give the ids of the
SentencePiece library.

The path to a position depends only on the text before it, so the short parts that a
slice of texts holds are searched in sorted order, each from where it begins to differ
from the one before.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.pieces import SPACE, PieceModel, load, read_model, tokenizer_file

# Encoded runs, parts of runs and judged neighbours that a Python worker remembers: about 30 MB each.
KNOWN_RUNS, KNOWN_PARTS, KNOWN_PAIRS = 150_000, 150_000, 300_000
# Longer runs and parts are not remembered.
KNOWN_CHARS = 48
# Texts are worked through in slices of about this many characters.
SLICE_CHARS = 1 << 20


class Encoder:
    def __init__(self, model: PieceModel):
        self.model = model
        # the lengths of the pieces that can end with given characters, longest first: by the last three of them,
        # and where no piece ends with those, by the last two and the last one
        lengths: dict[str, set[int]] = {}
        for piece in model.ids:
            ends = {n for n in range(1, min(len(piece), 3)) if piece[-n:] in model.ids}
            lengths.setdefault(piece[-3:], set()).update(ends | {len(piece)})
        self.lengths = {c: sorted(n, reverse=True) for c, n in lengths.items()}
        self.unknown_score = min(model.score[i] for i in model.ids.values()) - 10
        # whether a piece (or none, or an unknown character) and the next one stay as they are when merged together
        self.stable: dict[int, bool] = {}
        self.edges: dict[int, tuple | None] = {}
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # two characters that follow each other in no piece are always in different pieces: all paths meet there
        self.inside = {piece[i : i + 2] for piece in model.ids for i in range(len(piece) - 1)}

    def _edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the left and at the right edge of a piece before each merge of its characters.

        Merges go by score, the leftmost of equals first.  Each entry is a part and the
        score of the next merge.  None if merging does not give the piece.
        """
        if piece not in self.edges:
            ids, score, parts = self.model.ids, self.model.score, list(self.model.text[piece])
            left, right = [], []
            while len(parts) > 1:
                joined = [ids.get(a + b) for a, b in zip(parts, parts[1:])]
                best = max((i for i in range(len(joined)) if joined[i] is not None), key=lambda i: (score[joined[i]], -i), default=None)
                if best is None:
                    break
                left.append((parts[0], score[joined[best]]))
                right.append((parts[-1], score[joined[best]]))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            whole = [(parts[0], float("-inf"))]
            self.edges[piece] = (left + whole, right + whole) if len(parts) == 1 else None
        return self.edges[piece]

    def _fits(self, left: int, right: int) -> bool:
        if len(self.stable) >= KNOWN_PAIRS:
            self.stable.clear()
        fits = self._edges(right) is not None
        if fits and left >= 0:
            # both sides merge as they would alone, the higher score first, unless the parts that meet merge before
            before, after = iter(self._edges(left)[1]), iter(self._edges(right)[0])
            (a, a_next), (b, b_next) = next(before), next(after)
            while fits:
                joined = self.model.ids.get(a + b)
                if joined is not None and self.model.score[joined] > a_next and self.model.score[joined] >= b_next:
                    fits = False
                elif a_next == b_next == float("-inf"):
                    break
                elif a_next >= b_next:
                    a, a_next = next(before)
                else:
                    b, b_next = next(after)
        self.stable[(left + 1) * len(self.model.text) + right] = fits
        return fits

    def _extend(self, text: str, base: int, path: list[tuple[int, int, float]], until: int) -> None:
        """Search on up to position ``until``.

        ``path`` has an entry for every position from ``base`` on: where the piece that ends
        there begins, its id (-1 for an unknown character), and the path's score.
        """
        ids, score, lengths, stable, size = self.model.ids, self.model.score, self.lengths, self.stable, len(self.model.text)
        for end in range(base + len(path), until + 1):
            best = None
            for length in lengths.get(text[max(end - 3, 0) : end]) or lengths.get(text[max(end - 2, 0) : end]) or lengths.get(text[end - 1], ()):
                start = end - length
                if start < base:
                    continue
                piece = ids.get(text[start:end])
                if piece is None:
                    continue
                left = path[start - base]
                if self.model.additive:
                    total = left[2] + score[piece]
                    if best is None or total > best[2]:
                        best = (start, piece, total)
                    continue
                fits = stable.get((left[1] + 1) * size + piece)
                if fits or fits is None and self._fits(left[1], piece):
                    best = (start, piece, 0.0)
                    break
            if best is None or self.model.additive and text[end - 1] not in ids:
                total = path[end - 1 - base][2] + self.unknown_score
                if best is None or total > best[2]:
                    best = (end - 1, -1, total)
            path.append(best)

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a marked text, given out as soon as they are final."""
        longest = self.model.longest
        base, path = 0, [(0, -1, 0.0)]
        while base + len(path) <= len(text):
            self._extend(text, base, path, min(base + max(len(path), 7 * longest) + longest, len(text)))
            end = base + len(path) - 1
            # the paths of all positions where a later piece can begin, followed back until they meet
            open_ends = set(range(max(end - longest + 1, base), end + 1))
            while len(open_ends) > 1 and max(open_ends) > base:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(path[last - base][0])
            meeting = max(open_ends)
            if meeting > base:
                yield from (text[begin:end] for begin, end, _ in self._back(path, base, meeting))
                path = path[meeting - base :]
                base = meeting
        yield from (text[begin:end] for begin, end, _ in self._back(path, base, len(text)))

    @staticmethod
    def _back(path: list[tuple[int, int, float]], base: int, end: int) -> list[tuple[int, int, int]]:
        """Begin, end and id of the pieces on the path to ``end``."""
        out = []
        while end > base:
            begin, piece, _ = path[end - base]
            out.append((begin, end, piece))
            end = begin
        return out[::-1]

    def _bytes_of(self, text: str) -> list[int]:
        return [self.model.byte_ids[b] for b in text.encode()]

    def _learn_parts(self, parts: list[str]) -> None:
        window = 8 * self.model.longest
        before, path = "", [(0, -1, 0.0)]
        for part in sorted(parts):
            out = array("i")
            if len(part) > window:
                for piece in self.pieces(part):
                    out.extend([self.model.ids[piece]] if piece in self.model.ids else self._bytes_of(piece))
            else:
                same = 0
                for a, b in zip(before, part):
                    if a != b:
                        break
                    same += 1
                del path[same + 1 :]
                self._extend(part, 0, path, len(part))
                before = part
                for begin, end, piece in self._back(path, 0, len(part)):
                    if piece < 0:
                        out.extend(self._bytes_of(part[begin:end]))
                    else:
                        out.append(piece)
            self.parts[part] = out.tobytes()

    def _cut(self, run: str) -> list[str]:
        """A run with its space mark, cut where two characters follow each other in no piece."""
        text, inside = SPACE + run, self.inside
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in inside]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        runs = [self.model.runs(text) for text in texts]
        needed = set().union(*runs)
        if len(self.known) >= KNOWN_RUNS:
            self.known = {run: self.known[run] for run in needed if run in self.known}
        if len(self.parts) >= KNOWN_PARTS:
            self.parts.clear()
        new = list(needed.difference(self.known))
        cut = [self._cut(run) for run in new]
        new_parts = list({part for parts in cut for part in parts}.difference(self.parts))
        self._learn_parts(new_parts)
        self.known.update((run, b"".join([self.parts[part] for part in parts])) for run, parts in zip(new, cut))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, r)), dtype=np.int32) for r in runs]
        for held, words in ((self.known, new), (self.parts, new_parts)):
            for word in words:
                if len(word) > KNOWN_CHARS:
                    del held[word]
        return ids

    def encode(self, text: str) -> Iterator[int]:
        return iter(self.encode_all([text])[0].tolist())


_ENCODERS: dict[int, Encoder] = {}


def encoder(data: bytes) -> Encoder:
    """This Python worker's encoder for a model, kept between tasks."""
    model = load(data)
    if id(model) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[id(model)] = Encoder(model)
    return _ENCODERS[id(model)]


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE_CHARS`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text, as the SentencePiece library gives them, without begin and end ids.

    A null text gives null, an empty one an empty list.  All other columns and
    rows stay; a column that is already named ``ids_col`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = docs.drop(ids_col)
    names, at = [*kept.columns, ids_col], kept.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model.value)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for begin, end in slices(texts):
                found = codec.encode_all([t or "" for t in texts[begin:end]])
                ids = [None if t is None else i for t, i in zip(texts[begin:end], found)]
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))], names=names)

    schema = kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return kept.mapInArrow(rows, schema)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text its ids stand for in ``text_col``, which replaces a column of that name.

    Null ids give null.  Bytes that are not valid UTF-8 become U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = encoded.drop(text_col)
    names, at = [*kept.columns, text_col], kept.columns.index(ids_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = load(model.value).raw_bytes()
        for batch in batches:
            texts = []
            for ids in batch.column(at):
                if not ids.is_valid:
                    texts.append(None)
                    continue
                joined = b"".join(map(raw.__getitem__, ids.values.to_numpy().tolist()))
                texts.append(joined.removeprefix(b" ").decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    schema = kept.withColumn(text_col, F.lit(None).cast("string")).schema
    return kept.mapInArrow(rows, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids, their number, and whether decoding them gives the text back.

    A text that holds the space mark U+2581 itself does not come back: the model can't tell it from a space.
    """
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, model_path), model_path, text_col="decoded")
    return both.select(
        "doc_id",
        F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )
