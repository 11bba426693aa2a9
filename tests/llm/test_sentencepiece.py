"""Token ids and counts against the SentencePiece library, and round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from vaultflow.llm.pieces import PieceModel, read_model
from vaultflow.llm.sentencepiece_codec import Encoder, decode, encode
from vaultflow.llm.token_counts import count_tokens

ODD = [
    None, "", " ", "   ", "a", "  a", "a b  c   d ", "\n\n x\t", "a" * 3000, " " * 37, "ab" * 4000, "É  ñ́", "ゼ梦벨 🎉🎉 \x00",
    "1234567890" * 30, "isn't  it" + " " * 19 + "end", "<s> </s> <unk> <0x0A>", "the\r\nend x",
]


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    syllables = ["th", "er", "ing", "tion", "é", "qu", " ", " ", " ", ".", "\n", "X", "9", "ß", "  ", "un", "ed", "漢"]
    return ODD + ["".join(rng.choice(syllables) for _ in range(rng.randrange(400))) for _ in range(300)]


def test_ids_counts_and_round_trip(spark, model_path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    expected = {t: library.encode(t or "") for t in texts}
    out = decode(encode(df, model_path), model_path, text_col="back").collect()
    assert len(out) == len(texts)
    for row in out:
        assert row.token_ids == (None if row.text is None else expected[row.text])
        assert row.back == row.text
    counts = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(df, model_path).collect())
    assert counts == sorted((d or 0, len((t or "").encode()), len(expected[t])) for d, t, _ in rows)
    assert encode(df.limit(0), model_path).count() == count_tokens(df.limit(0), model_path).count() == 0


def test_highest_score_path_of_a_unigram_model(model_path, texts):
    """The same vocabulary declared a unigram model: the library then searches for the best sum of scores."""
    model = model_pb2.ModelProto.FromString(read_model(model_path))
    model.trainer_spec.model_type = 1
    for piece in model.pieces:  # small scores, so that the library's 32-bit sums are exact
        if piece.type == 1:
            piece.score = max(piece.score, -40_000.0) / 64
    data = model.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoder = Encoder(PieceModel(data))
    for text in texts:
        assert list(encoder.encode(text or "")) == library.encode(text or "")


def test_ids_are_final_within_a_bounded_window(model_path):
    encoder = Encoder(PieceModel(read_model(model_path)))

    class Watched(str):
        furthest = 0

        def __getitem__(self, at):
            end = at.stop if isinstance(at, slice) else at + 1
            self.furthest = max(self.furthest, end)
            return super().__getitem__(at)

    text = Watched("▁" + "thereisnospaceinhere" * 300)
    given = 0
    for piece in encoder.pieces(text):
        assert text.furthest - given <= 20 * encoder.model.longest
        given += len(piece)
    assert given == len(text)
