"""Text statistics against a plain count, and the robust limits on planted junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from vaultflow.llm.quality import judge_quality, keep_good_documents, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a", "a\n\na\n \nb #|", "x y z\x0bx y z", "é 🎉 <b>"]
    for size in (5, 40, 300, 3000):  # few and many repeated windows
        for kinds in (3, 20, 400):
            texts.append("".join(f"w{rng.randrange(kinds)}" + rng.choice("  \n") for _ in range(size)))
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: tuple(r)[4:] for r in text_statistics(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_junk_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 10)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = []
    for i in range(900):
        source = "big" if i % 3 else f"small{i % 7}"
        junk = i % 10 == 0  # made-up junk: a symbol behind every other word
        text = " ".join(w + rng.choice(["###", ""]) if junk else w for w in prose(rng.randrange(60, 600)).split())
        rows.append((i, text, "en", source, junk))
    rows += [(2000, None, "en", "big", True), (2001, prose(100), None, None, False), (2001, prose(100), None, None, False), (None, "few words", "xx", "y", True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance boolean").repartition(5)
    got = judge_quality(df).collect()
    assert len(got) == len(rows)
    junk = {r[0] for r in rows if r[4]}
    assert {r.doc_id for r in got if not r.kept} == junk
    assert sorted(r.doc_id for r in keep_good_documents(df).collect()) == sorted(r[0] for r in rows if not r[4])
    assert judge_quality(df.limit(0)).count() == 0


def test_junk_is_rejected_where_a_third_is_junk(spark):
    rng = random.Random(12)
    rows = []
    for i in range(900):
        junk = i % 20 < 7  # made-up junk: a symbol behind every other word
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 10))) for _ in range(rng.randrange(60, 600))]
        rows.append((i, " ".join(w + rng.choice(["###", ""]) if junk else w for w in words), "en", "web", junk))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean").repartition(5)
    assert {r.doc_id for r in judge_quality(df).collect() if not r.kept} == {r[0] for r in rows if r[4]}
