"""Turn conversations into training texts with token ids and a mask for the loss.

A conversation is rendered whole and encoded once, with the offsets of its tokens.
The places of the assistant's texts are known from rendering; a binary search of
the token offsets in those sorted places tells which tokens count for the loss.

Turns are marked with control tokens that texts can't forge: in every text a
backslash is put between ``<`` and ``|``.  Control tokens also end a token on both
sides, so no token holds text of two turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from vaultflow.llm.pieces import tokenizer_file

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Conversations encoded in one call, which bounds the tokens and offsets held.
ENCODED_TOGETHER = 64

_FORGED = re.compile(r"<(\\*)\|")
_SCHEMA = (
    "conv_id long, text string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start: int, end: int>>"
)


def escape(text: str) -> str:
    return _FORGED.sub(r"<\\\1|", text)


def unescaped(text: Column) -> Column:
    """The reverse of ``escape`` for a column."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where each assistant text lies in it."""
    parts, size, spans = [], 0, []
    for turn in turns:
        head = f"{START}{escape(turn['role'] or '')}{TEXT}"
        text = escape(turn["text"] or "")
        if turn["role"] == "assistant":
            spans.append((size + len(head), size + len(head) + len(text)))
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), spans


def loss_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each token the index of the span it lies in, or -1; both are sorted."""
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    inside = (at >= 0) & (offsets[:, 1] <= spans[at, 1]) & (offsets[:, 1] > offsets[:, 0])
    return np.where(inside, at, -1)


_TOKENIZERS: dict[int, Tokenizer] = {}


def _tokenizer(source: str) -> Tokenizer:
    key = hash(source)
    if key not in _TOKENIZERS:
        tokenizer = Tokenizer.from_str(source)
        tokenizer.encode_special_tokens = False
        tokenizer.add_special_tokens([START, TEXT, END])
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _TOKENIZERS[key] = tokenizer
    return _TOKENIZERS[key]


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids`` are those of a byte-level tokenizer with the three control tokens
    added; ``loss_mask`` marks the tokens of assistant texts, and ``loss_spans`` are
    the characters of ``text`` that these tokens cover, one span per text.  Turns
    are ordered by ``turn``, a null first; ties and repeated rows all stay, ordered
    by role and text.  A null role or text is empty, rows without a ``conv_id`` are one
    conversation, and other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = turns.sparkSession.sparkContext.broadcast(file.read())
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, ENCODED_TOGETHER):
                part = batch.slice(begin, ENCODED_TOGETHER)
                rendered = [render(t) for t in part.column(1).to_pylist()]
                ids, masks, covered = [], [], []
                for encoding, (_, spans) in zip(tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False), rendered):
                    ids.append(np.array(encoding.ids, dtype=np.int32))
                    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
                    span = loss_tokens(offsets, np.array(spans)) if spans else np.full(len(offsets), -1)
                    masks.append(span >= 0)
                    first = np.flatnonzero((span >= 0) & np.r_[True, span[1:] != span[:-1]])
                    last = np.flatnonzero((span >= 0) & np.r_[span[1:] != span[:-1], True])
                    covered.append([{"start": s, "end": e} for s, e in zip(offsets[first, 0].tolist(), offsets[last, 1].tolist())])
                span_kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                arrays = [
                    part.column(0),
                    pa.array([r[0] for r in rendered], pa.string()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                    pa.array(covered, span_kind),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "text", "token_ids", "loss_mask", "loss_spans"])

    return whole.mapInArrow(rows, _SCHEMA)


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and read back, from the formatted text and the mask, what a model would be trained on."""
    made = format_conversations(turns, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    turn = rf"(?s)\Q{START}\E(.*?)\Q{TEXT}\E(.*?)\Q{END}\E"
    read = made.select(
        "conv_id",
        F.length("text").cast("long").alias("formatted_chars"),
        F.regexp_extract_all("text", F.lit(turn), 1).alias("roles"),
        F.regexp_extract_all("text", F.lit(turn), 2).alias("texts"),
        F.transform("loss_spans", lambda s: unescaped(F.substring("text", s["start"] + 1, s["end"] - s["start"]))).alias("learned"),
        "token_ids",
        "loss_mask",
    )
    said = F.zip_with("roles", "texts", lambda r, t: F.concat(unescaped(r), F.lit("\n"), unescaped(t), F.lit("\n")))
    learned = F.concat_ws("", "learned")
    return read.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", said), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.size(F.filter("loss_mask", lambda m: m)).cast("long").alias("n_loss_tokens"),
    )
