"""Packed sequences are whole and nearly full, and token ids are those of the tokenizer library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultflow.llm import packing
from vaultflow.llm.packing import OpenSequences, pack, packed_documents, token_pieces
from vaultflow.llm.pieces import tokenizer_file

TOKENIZER = "word_bpe_49k.json"


def plain_choice(open_rooms, capacity, length):
    """The smallest sum of squared counts over all open rooms that fit, by trying every one, and the sum for a room."""
    def total(room):
        counts = defaultdict(int)
        for r in open_rooms + [room - length]:
            counts[r] += 1
        counts[room] -= room != capacity
        return sum(n * n for r, n in counts.items() if r > 0)

    return min(map(total, {r for r in open_rooms if r >= length} or {capacity})), total


def test_pieces_go_where_the_sum_of_squares_is_smallest():
    rng = random.Random(5)
    sequences, rooms = OpenSequences(20), {}
    for _ in range(400):
        length = rng.randint(1, 20)
        open_rooms = [r for r in rooms.values() if r > 0]
        smallest, total = plain_choice(open_rooms, 20, length)
        sequence, offset = sequences.place(length)
        assert offset == 20 - rooms.get(sequence, 20)
        assert total(20 - offset) == smallest
        rooms[sequence] = 20 - offset - length
        assert rooms[sequence] >= 0


def test_all_rows_are_packed_once_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 300)
    rng = random.Random(1)
    lengths = [rng.choice([3, 7, 64, rng.randint(1, 40)]) for _ in range(1000)]
    rows = [(i % 900, n, f"kept {i}", None) for i, n in enumerate(lengths)] + [(5, None, "none", "x"), (None, 65, "long", "x"), (6, 0, "zero", "x")]
    table = spark.createDataFrame(rows, "doc_id long, length long, held string, offset string")
    out = pack(table, 64).collect()
    assert sorted(r.held for r in out) == sorted(r[2] for r in rows)
    assert {r.held for r in out if r.sequence_id is None} == {"none", "long", "zero"}
    sequences = defaultdict(list)
    for r in out:
        if r.sequence_id is not None:
            sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(lengths) // 64) + 8  # four groups, each with up to two that are not full


def test_ids_are_those_of_the_library(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_CHARS", 3000)
    library = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    texts = [
        None, "", " ", "\n\n", "One two, THREE... isn't it?\tTabs\x0b\x0cand\r\nmore", "a\x01b \x01 c \x01\x01", "ÀÉ ß İI ǅ µ é ́x Ünïcödé ΣΑΣ",
        "<|endoftext|>x <|startoftext|> y<|endoftext|>", "漢字かな交じり文" * 700, "word " * 5000, "x" * 7000, "1234 5,6.7 a1b2 don't 'll 's", " sep nbsp　wide",
    ]
    table = spark.createDataFrame([(i // 2, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    got = defaultdict(bytes)
    for r in token_pieces(table.repartition(1).sortWithinPartitions("doc_id", "text"), tokenizer_file(TOKENIZER), 100).orderBy("doc_id").collect():
        assert r.start == 100 * r.piece and 0 < r.length <= 100 and len(r.token_ids) == 4 * r.length
        got[r.doc_id] += r.token_ids
    ends = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 1]
    for doc in range(len(texts) // 2):
        held = sorted(texts[2 * doc : 2 * doc + 2], key=lambda t: (t is not None, (t or "").encode()))
        assert np.frombuffer(got[doc], dtype="<u4").tolist() == [i for t in held for i in ends(t)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(empty, tokenizer_file(TOKENIZER))).count() == 0


@pytest.fixture(scope="module")
def packed(spark, sf_small):
    return packed_documents(spark, sf_small).collect()


def test_documents_fill_nearly_every_sequence(packed):
    total = sum(r.length for r in packed)
    assert len({r.sequence_id for r in packed}) <= total / 4096 + 2


def test_documents_longer_than_a_sequence_are_the_only_ones_cut(packed):
    pieces = defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.piece, r.length))
    for cut in pieces.values():
        assert [n for _, n in sorted(cut)[:-1]] == [4096] * (len(cut) - 1)
