"""Passage removal against a plain comparison of every window with every earlier document."""

from __future__ import annotations

import random

from vaultflow.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages


def plain(rows, window):
    """rows: (id, text).  Same result, by holding every window of every document."""
    first: dict[tuple, int] = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=repr)


def test_every_difference_is_covered():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_against_plain_comparison(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "be", "cé", "D", "eé f", "x" * 30]) + str(rng.randrange(60))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 120)]
    rows = [(None, " ".join(passages[3])), (3, None), (4, ""), (5, " \t\n "), (6, "a b")]
    for doc in range(10, 90):
        words: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)[rng.randrange(3) :]
        rows.append((doc, rng.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(200, rows[-1][1]), (200, rows[-1][1]), (201, " ".join(["same"] * 400)), (202, " ".join(["same"] * 70))]
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_words int").repartition(5)
    for window in (50, 10):
        got = sorted((tuple(r) for r in remove_repeated_passages(df, window).collect()), key=repr)
        assert got == plain(rows, window)
    assert remove_repeated_passages(df.limit(0)).count() == 0
