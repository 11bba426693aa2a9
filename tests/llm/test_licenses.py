"""Licence phrases against a plain search, and notices inside other text."""

from __future__ import annotations

import random
import re

from vaultflow.llm.licenses import PHRASES, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = {}
    for phrase, label in PHRASES.items():
        p = phrase.split()
        places[label] = [i for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
    return len(words), places


def test_phrases_and_notices(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choice(["under", "the", "license", "version", "of", "rights", "é", "zz"]) for _ in range(n))
    cases = [
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("LICENSED!! UNDER!! CC!! BY-NC!! 4.0", {"cc-by", "cc-by-nc-4.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
        ("all\nrights | reserved cc-by cc.by", {"reserved", "cc-by"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", {"mit"}),
        ("The public license of all rights not reserved by cc", set()),
        ("", set()),
    ]
    rows = [(None, None, set()), (0, None, set()), (1, "cc by", {"cc-by"}), (1, "cc by", {"cc-by"}), (2, "acc by cc bye", set())]
    for doc in range(10, 150):
        text, labels = rng.choice(cases)
        rows.append((doc, f"{filler(rng.randrange(40))} x {text} x {filler(rng.randrange(40))}", labels))
    df = spark.createDataFrame([(d, t, "x") for d, t, _ in rows], "doc_id long, text string, labels string").repartition(4)
    got = sorted(((r.doc_id, r.n_words, r.starts.asDict(), r.labels) for r in scan_licenses(df).collect()), key=repr)
    assert got == sorted(((d, *plain(t), sorted(labels)) for d, t, labels in rows), key=repr)
    assert scan_licenses(df.limit(0)).count() == 0
