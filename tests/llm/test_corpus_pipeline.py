"""The whole chain from documents to token ids on made-up documents, one group for each stage's decision."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from vaultflow.llm.sentencepiece_codec import decode


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    prose = lambda n=120: " ".join(word() for _ in range(n))
    question = prose(15)
    texts = {i: prose(rng.randrange(80, 300)) for i in range(200)}
    texts[300] = texts[7]  # a copy
    texts[301] = texts[8] + " end"  # a near copy
    texts[302] = f"{prose()} {question} {prose()}"  # holds a benchmark passage
    texts[303] = f"{prose()} write to made.up@example.org {prose()}"  # an invented address
    texts |= {304: prose(5), 305: None, 306: "", 307: "again and " * 100}  # junk
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = [("q1", question), ("q2", None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    model = corpus_pipeline.tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r.decoded for r in decode(encoded, model, text_col="decoded").collect()}
    assert set(got) == set(range(200)) | {303}
    assert got.pop(303) == texts[303].replace("made.up@example.org", "[email]")
    assert got == {i: texts[i] for i in range(200)}
