"""Count SentencePiece tokens by merging many runs of text at once.

The distinct runs of a slice of texts lie end to end in one array of symbols, cut
where two characters follow each other in no piece.  In every round each part merges
the pair of neighbours with its lowest rank, all parts in the same few array
operations, until no part has a pair left; what survives are its tokens.  Only pairs
next to a merge are looked up again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.pieces import SPACE, PieceModel, load, read_model, tokenizer_file
from vaultflow.llm.sentencepiece_codec import Encoder, slices

# Counts of runs that a Python worker remembers: about 100 MB.
KNOWN_RUNS = 800_000
# A round costs as much as the part is long.  Longer parts, which only a repeated pattern gives, are counted by the streaming search.
LONGEST_MERGED = 2_000
_NO_RANK = np.iinfo(np.int32).max


class Merger:
    """Ranks and results of all merges of a byte-pair vocabulary, as sorted arrays."""

    def __init__(self, model: PieceModel):
        if model.additive:
            raise ValueError("only byte-pair models merge by rank")
        if {c for piece in model.ids for c in piece} - set(model.ids):
            raise ValueError("every character of a piece must be a piece")
        single = sorted({c for piece in model.ids for c in piece})
        longer = [piece for piece in model.ids if len(piece) > 1]
        symbols = {text: i for i, text in enumerate([*single, *longer])}
        self.unknown = len(symbols)
        self.symbol_of = np.full(0x110000, self.unknown, dtype=np.int32)
        self.symbol_of[[ord(c) for c in single]] = np.arange(len(single))
        # a character without a piece of its own becomes its UTF-8 bytes
        code = np.arange(0x110000)
        self.tokens_of = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        self.tokens_of[[ord(c) for c in single if c in model.ids]] = 1
        scores = sorted({model.score[model.ids[piece]] for piece in longer}, reverse=True)
        rank = {score: i for i, score in enumerate(scores)}
        merges = []
        for piece in longer:
            for cut in range(1, len(piece)):
                if piece[:cut] in symbols and piece[cut:] in symbols:
                    pair = symbols[piece[:cut]] * (self.unknown + 1) + symbols[piece[cut:]]
                    merges.append((pair, rank[model.score[model.ids[piece]]], symbols[piece]))
        self.pairs, self.ranks, self.results = np.array(sorted(merges)).T.copy()
        self.search = Encoder(model)
        # every two characters that follow each other in a piece
        self.followers = np.unique([ord(a) << 32 | ord(b) for piece in longer for a, b in zip(piece, piece[1:])])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[at] == pairs
        return np.where(found, self.ranks[at], _NO_RANK), self.results[at]

    def count(self, runs: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty run."""
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
        starts = np.cumsum(lengths) - lengths
        counts = np.add.reduceat(self.tokens_of[codes], starts)
        run = np.repeat(np.arange(len(runs)), lengths)
        pairs = codes[:-1].astype(np.int64) << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.followers, pairs), len(self.followers) - 1)
        cut = (self.followers[at] != pairs) | (run[1:] != run[:-1])
        symbols, owner = self.symbol_of[codes], np.r_[0, np.cumsum(cut)]
        begins = np.flatnonzero(np.r_[True, cut])
        run = run[begins]  # of every part
        ends = np.r_[begins[1:], len(codes)]
        long = ends - begins >= LONGEST_MERGED
        if long.any():
            for part in np.flatnonzero(long):
                text = codes[begins[part] : ends[part]].tobytes().decode("utf-32-le")
                tokens = sum(1 if piece in self.search.model.ids else len(piece.encode()) for piece in self.search.pieces(text))
                counts[run[part]] += tokens - self.tokens_of[codes[begins[part] : ends[part]]].sum()
            short = ~long[owner]
            symbols, owner = symbols[short], owner[short]
        # rank and result of the pair that each symbol forms with the next one of its run
        rank = np.full(len(symbols), _NO_RANK, dtype=np.int64)
        result = np.zeros(len(symbols), dtype=np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner], result[inner] = self.lookup(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            live = np.repeat(lowest < _NO_RANK, sizes)
            if not live.all():
                symbols, owner, rank, result = symbols[live], owner[live], rank[live], result[live]
                sizes, lowest = sizes[lowest < _NO_RANK], lowest[lowest < _NO_RANK]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]]  # the leftmost of each part
            symbols[at] = result[at]
            np.subtract.at(counts, run[owner[at]], 1)
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            rank[at] = _NO_RANK
            symbols, owner, rank, result = symbols[keep], owner[keep], rank[keep], result[keep]
            at = at - np.arange(len(at))
            again = np.concatenate([at, at[at > 0] - 1])
            again = again[again + 1 < len(symbols)]
            same = owner[again] == owner[again + 1]
            again = again[same]
            rank[again], result[again] = self.lookup(symbols[again], symbols[again + 1])
        return counts


_WORKERS: dict[int, tuple[Merger, dict[str, int]]] = {}


def _worker(data: bytes) -> tuple[Merger, dict[str, int]]:
    model = load(data)
    if id(model) not in _WORKERS:
        _WORKERS.clear()
        _WORKERS[id(model)] = Merger(model), {}
    return _WORKERS[id(model)]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` as the SentencePiece library counts them.

    No begin and end tokens are added.  A null or empty text has neither bytes nor
    tokens.  Rows are counted one by one, so repeated and null ids are kept; other
    columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = _worker(model.value)
        pieces = load(model.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens: list[int] = []
            for begin, end in slices(texts):
                runs = [pieces.runs(t or "") for t in texts[begin:end]]
                if len(known) >= KNOWN_RUNS:
                    known.clear()
                fresh = set().union(*runs).difference(known)
                if fresh:
                    known.update(zip(fresh, merger.count([SPACE + run for run in fresh]).tolist()))
                tokens += [sum(map(known.__getitem__, r)) for r in runs]
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
