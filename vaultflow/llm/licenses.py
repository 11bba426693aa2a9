"""Find licence notices in documents through the rare words of known notices.

An index holds, for each notice, the positions of its rarest words, by how few
documents of the corpus have them.  The rare words of a document are looked up in
it; words of one notice that stand at the same distances as in the notice vote for
the same alignment.  A notice counts when its matched words carry enough of the
notice's weight and its key phrase stands in the text.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.native_text import NOT_ALPHANUMERIC, ascii_lower, broadcast_up_to, words_of

# Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice, and the phrase without which the notice doesn't count.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "general public license version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "distribute this software for any purpose"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    ("reserved", "All rights reserved", "all rights reserved"),
]

# The share of a notice's rare words, by weight, that must stand in line.
MATCHED_SHARE = 0.6
BROADCAST_DOCUMENTS = 100_000


def notice_words(notice: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", notice.lower())


def phrase_starts(words: Column, phrase: str) -> Column:
    """The positions, from 0, where the phrase's words stand one after another."""
    wanted = phrase.split()
    here = lambda i: [words[i + k] == w for k, w in enumerate(wanted)]

    def starts(i: Column) -> Column:
        first, *rest = here(i)
        for match in rest:
            first = first & match
        return first

    last = F.size(words) - len(wanted)
    return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), starts)).otherwise(F.array().cast("array<int>"))


def rare_postings(words: DataFrame) -> list[tuple[int, str, int, float]]:
    """(notice, word, position, weight) for the rarer half of each notice's words.

    ``words`` has one array of words per document.  Weights are inverse document
    frequencies over all of them; only the notices' own words are counted.
    """
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice_words(notice)})
    own = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    found = {r["word"]: r["count"] for r in own.groupBy("word").count().collect()}
    total = words.count()
    weight = {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 0.01 for w in vocabulary}
    postings = []
    for number, (_, notice, _) in enumerate(NOTICES):
        placed = sorted(enumerate(notice_words(notice)), key=lambda p: (-weight[p[1]], p[0]))
        postings += [(number, w, at, weight[w]) for at, w in placed[: (len(placed) + 1) // 2 + 1]]
    return postings


def find_notices(docs: DataFrame) -> DataFrame:
    """Notices whose rare words stand in line: ``doc_id``, ``text_hash`` and ``notices`` (number and matched share)."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.lower("text"), NOT_ALPHANUMERIC).alias("words"))
    postings = rare_postings(words)
    weights: dict[int, float] = {}
    for number, _, _, weight in postings:
        weights[number] = weights.get(number, 0) + weight
    index = docs.sparkSession.createDataFrame(
        [(n, w, at, weight / weights[n]) for n, w, at, weight in postings], "notice int, word string, place int, share double"
    )
    rare = F.array(*(F.lit(w) for w in sorted({p[1] for p in postings})))
    placed = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: F.array_contains(rare, p["word"]))
    hits = words.where(F.arrays_overlap("words", rare)).select("doc_id", "text_hash", F.explode(placed).alias("hit"))
    aligned = (
        hits.select("doc_id", "text_hash", "hit.*")
        .join(F.broadcast(index), "word")
        .select("doc_id", "text_hash", "notice", "place", "share", (F.col("at") - F.col("place")).alias("start"))
        .distinct()
        .groupBy("doc_id", "text_hash", "notice", "start")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= MATCHED_SHARE)
    )
    best = aligned.groupBy("doc_id", "text_hash", "notice").agg(F.max("share").alias("share"))
    return best.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("notice", "share")).alias("notices"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
    Returns ``doc_id``, ``n_words``, ``starts`` (word positions of each phrase, by
    its label), ``labels`` (of phrases and notices, sorted) and ``score``: the best matched
    share among the notices found, and 0 without one.  A null text has no words; rows
    with null or repeated ids are scanned one by one; other columns are ignored.
    """
    found = find_notices(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "notices")
    found = broadcast_up_to(found.checkpoint(eager=True), BROADCAST_DOCUMENTS)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    likely = F.col("text").rlike("(?i)" + "|".join(p.replace(" ", NOT_ALPHANUMERIC) for p in PHRASES))
    none = F.array().cast("array<int>")
    scanned = (
        docs.select("doc_id", "text")
        .join(found, same, "left")
        .withColumn("words", words_of(F.col("text"), NOT_ALPHANUMERIC))
        .withColumn("lowered", F.when(likely | F.col("notices").isNotNull(), words_of(ascii_lower(F.col("text")), NOT_ALPHANUMERIC)))
        .withColumn("starts", F.struct(*(F.coalesce(phrase_starts(F.col("lowered"), p), none).alias(label) for p, label in PHRASES.items())))
        .withColumn("plain", F.concat(F.lit(" "), F.array_join("lowered", " "), F.lit(" ")))
    )
    labels = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    phrases = F.array(*(F.lit(f" {phrase} ") for _, _, phrase in NOTICES))
    sure = F.filter(F.coalesce("notices", F.array().cast("array<struct<notice:int,share:double>>")), lambda n: F.contains("plain", phrases[n["notice"]]))
    by_phrase = F.filter(F.array(*(F.when(F.size(F.col("starts")[label]) > 0, F.lit(label)) for label in PHRASES.values())), lambda x: x.isNotNull())
    return scanned.withColumn("sure", sure).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "starts",
        F.array_sort(F.array_union(by_phrase, F.transform("sure", lambda n: labels[n["notice"]]))).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("sure", lambda n: n["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names a licence, and which."""
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    places = F.concat(*(F.col(f"starts.`{label}`") for label in PHRASES.values()))
    base = F.filter(F.array(*(F.when(F.size(f"starts.`{label}`") > 0, F.lit(label)) for label in PHRASES.values())), lambda x: x.isNotNull())
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
