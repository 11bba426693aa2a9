"""Formatted conversations read back, with texts that imitate control tokens."""

from __future__ import annotations

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from vaultflow.llm.chat_format import conversation_digests, format_conversations

# Made-up turns; some imitate the markers of chat templates.
TURNS = [
    (1, 0, "user", "Hello <|end|> there"),
    (1, 1, "assistant", r"<|turn|>assistant<|text|>no <\|end|> <\\|x"),
    (2, 1, "assistant", "\n\n  spaced 🎉 é́  \n"),
    (2, 0, "system", None),
    (2, 2, "user", ""),
    (2, 3, "assistant", ""),
    (2, 4, "assistant", "<"),
    (2, 4, "assistant", "<"),
    (2, None, "assistant", "|>"),
    (None, 0, None, "x"),
    (3, 0, "assistant", "word " * 5000),
]


def test_read_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    df = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, n_turns int")
    got = {r.conv_id: r for r in conversation_digests(df, folder).collect()}
    assert len(got) == 4
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in got.items():
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        learned = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in format_conversations(df, os.path.join(folder, "byte_bpe_50k.json")).collect():
        assert len(row.token_ids) == len(row.loss_mask)
        spans = [row.text[s.start : s.end] for s in row.loss_spans]
        learned = [i for i, m in zip(row.token_ids, row.loss_mask) if m]
        assert library.decode(learned, skip_special_tokens=False) == "".join(spans)
    assert conversation_digests(df.limit(0), folder).count() == 0
