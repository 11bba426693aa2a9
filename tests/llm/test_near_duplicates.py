"""Near-duplicate groups against a comparison of all pairs, and signatures against true similarities."""

from __future__ import annotations

import random
import re

import numpy as np

from vaultflow.llm.near_duplicates import BINS, near_duplicates, shingle_sets, signature


def plain(rows):
    """rows: (id, text).  Components by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    root = {doc: doc for doc, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, _) in enumerate(rows):
        for j in range(i):
            b = rows[j][0]
            both = len(sets[i] & sets[j])
            if both and None not in (a, b) and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    out = [(doc, len(s), None if doc is None else find(doc), doc is None or find(doc) == doc) for (doc, _), s in zip(rows, sets)]
    return sorted(out, key=repr)


def test_against_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "w%d" % rng.randrange(3000)
    rows = [(None, "a b c d e f"), (1, "A b c d e f"), (2, None), (3, ""), (4, " \n"), (5, "One two"), (6, "one TWO"), (7, "É two"), (8, "é two")]
    common = [word() for _ in range(60)]
    for doc in range(100, 160):  # a passage that all share, with different rests
        rows.append((doc, " ".join(common[:40] + [word() for _ in range(rng.randrange(10, 90))])))
    text = [word() for _ in range(200)]
    for doc in range(200, 260):  # a chain: each text changes the one before, so that its ends differ
        text = list(text)
        text[rng.randrange(len(text))] = word()
        if doc % 3 == 0:
            text[rng.randrange(len(text))] = word()
        rows.append((doc, " ".join(text)))
    for doc in range(300, 330):  # around the threshold
        own = list(common)
        for _ in range(rng.randrange(1, 3)):
            own[rng.randrange(60)] = word()
        rows.append((doc, "\n".join(own)))
    rows += [(doc, rows[20][1]) for doc in range(400, 440)]
    rows += [(450, rows[30][1] + " end"), (450, rows[80][1] + " end")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_shingles int").repartition(4)
    assert sorted((tuple(r) for r in near_duplicates(df).collect()), key=repr) == plain(rows)
    assert near_duplicates(df.limit(0)).count() == 0


def test_distant_variants_of_one_text(spark):
    """Links among variants that are not linked with the text they were made from, some under an id with two texts."""
    rng = random.Random(5)
    text = ["w%d" % i for i in range(120)]
    rows = [(1, " ".join(text))]
    families = []
    for _ in range(12):
        family = list(text)
        for at in rng.sample(range(120), 6):
            family[at] = "f%d" % rng.randrange(10**6)
        families.append(family)
    for doc in range(2, 150):
        own = list(rng.choice(families))
        for at in rng.sample(range(120), rng.randrange(0, 5)):
            own[at] = "x%d" % rng.randrange(10**6)
        rows.append((doc, " ".join(own)))
    rows += [(doc, " ".join("y%d" % rng.randrange(10**6) for _ in range(20))) for doc in range(2, 150, 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = {(doc, component) for doc, _, component, _ in plain(rows)}
    assert len({component for _, component in expected}) > 5
    assert {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()} == expected


def test_signatures_estimate_similarity():
    rng = random.Random(3)
    for size, changed in ((8, 1), (40, 3), (400, 10), (4000, 300)):
        shares = []
        for _ in range(30):
            a = ["w%d" % rng.randrange(10**6) for _ in range(size)]
            b = a + ["x%d" % rng.randrange(10**6) for _ in range(changed)]
            x, y = shingle_sets([" ".join(a).encode(), " ".join(b).encode()])
            both = len(np.intersect1d(x, y))
            shares.append((signature(x) == signature(y)).sum() / BINS - both / (len(x) + len(y) - both))
        assert abs(np.mean(shares)) < 0.04


def test_very_short_near_copies_are_all_linked(spark):
    """Made-up texts of eight words next to their first seven: three of four shingles in common."""
    rows = [row for i in range(4000) for row in ((2 * i, " ".join(f"w{i}x{j}" for j in range(8))), (2 * i + 1, " ".join(f"w{i}x{j}" for j in range(7))))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("component_id != doc_id - doc_id % 2").count() == 0
