"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from vaultflow.llm.decontamination import contamination, find_benchmark_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items):
    out = []
    for doc, text in docs:
        mine, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(mine) - size + 1):
                if tuple(mine[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item)}
        out.append((doc, len(mine), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


def test_against_plain_search(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "be", "Cé", "É", "é", "x9"]) + rng.choice(["", str(rng.randrange(40))])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([10, 12, 30, 45, 9, 4, 11, 10])]
    items += [(20, None), (21, " .,! "), (22, items[2][1]), (22, items[2][1])]
    docs = [(None, items[2][1]), (0, None), (0, ""), (1, "..."), (2, items[4][1].upper()), (3, items[5][1] * 2)]
    for doc in range(10, 120):
        part = items[rng.randrange(8)][1].split(" ")
        cut = part[rng.randrange(3) : len(part) - rng.randrange(3)]
        text = [word() for _ in range(rng.randrange(40))] + cut + [word() for _ in range(rng.randrange(10))]
        docs.append((doc, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.1 else w for w in text)))
    docs += [docs[30], docs[30], (docs[30][0], "other text")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, benchmark_hits int").repartition(4)
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = contamination(df, bench).select("doc_id", "benchmark_hits.*").collect()
    assert sorted(map(tuple, got), key=repr) == plain(docs, items)
    assert not contamination(df, bench.limit(0)).where("benchmark_hits.contaminated").count()
    assert contamination(df.limit(0), bench).count() == 0


def test_greek_capitals_without_spaces(spark):
    words = [first + "ΟΜΟΣ" for first in "ΑΒΓΔΕΖΗΘΙΚ"]
    docs = spark.createDataFrame([(1, ".".join(words) + ".ΕΙΝΑΙ"), (2, "ΕΙΝΑΙ")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    assert [(r.doc_id, r["items"]) for r in find_benchmark_passages(docs, benchmark).collect()] == [(1, ["a"])]
