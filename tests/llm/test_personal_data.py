"""Spans of personal data against plain pattern matching, and learned credentials."""

from __future__ import annotations

import random
import re

from vaultflow.llm.personal_data import find_personal_data, mask_personal_data, reliabilities


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, valid in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if valid(m)]
    return out


def card(rng, n):
    head = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return next(head + d for d in "0123456789" if luhn(head + d))


def test_against_plain_patterns(spark):
    """All values are made up for this test."""
    rng = random.Random(9)
    pieces = ["a@b.co", "@", ".", "_", "x.y_@z-1.de", "+", "+49 (30) 12-34", "+1 ", "1.2.3.4", "256.1.1.1", "5.6", "0001.2.3.255", " ", "-", "é🎉", "\x01", "\n", "7", "12345678", "abc"]
    texts = [None, "", "1" * 5000, "a" * 5000, "1.2.3.4.5.6.7.8.9", "a@b.c_d@e.f", "1 2" * 3000, "+" + "1-" * 3000]
    texts += ["".join(rng.choice([*pieces, card(rng, rng.randrange(15, 21))]) for _ in range(rng.randrange(1, 40))) for _ in range(600)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, personal_data int").repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.personal_data if s.kind != "credential"] for r in find_personal_data(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_credentials_are_learned_from_votes(spark):
    """Invented tokens: most are announced by a word, some stand alone and are found by their form."""
    rng = random.Random(4)
    rows, tokens = [], {}
    for i in range(400):
        text = "some words "
        if i % 4 == 0:
            tokens[i] = "".join(rng.choice("0123456789abcdef") for _ in range(40))
            text += (f'token = "{tokens[i]}"' if i % 20 else f"{tokens[i]}") + " end"
        elif i % 4 == 1:
            text += "".join(rng.choice("123456789") for _ in range(16)) + "0 end"
        elif i % 4 == 2:
            text += "well-known-words-joined-2024 end"
        rows.append((i, text))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for row in find_personal_data(df).collect():
        found = [row.text[s.start : s.end] for s in row.personal_data if s.kind == "credential"]
        assert found == [tokens[i] for i in {row.doc_id} & set(tokens)]
    masked = {r.doc_id: r.text for r in mask_personal_data(df).collect()}
    assert masked[4] == 'some words token = "[credential]" end' and masked[3] == rows[3][1]
    assert find_personal_data(df.limit(0)).count() == 0


def test_known_keys_among_slugs_and_paths(spark):
    """Invented keys and tokens, few among many titles, dated paths and numbers that are as long."""
    rng = random.Random(8)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    word = lambda: pick("abcdefghijklmnoprstuvw", rng.randrange(2, 11))
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    for slugs, paths in ((3000, 0), (8000, 8000)):
        texts = [(f"see {'-'.join(word() for _ in range(4))}-long-{rng.randrange(1990, 2030)} for more", False) for _ in range(slugs)]
        texts += [(f'<a href="/{rng.randrange(1990, 2030)}/05/{rng.randrange(10, 29)}/{word()}-{word()}-{word()}">', False) for _ in range(paths)]
        texts += [(f"number {pick('123456789', 17)} end", False) for _ in range(2000)]
        texts += [(f"the token {pick(mixed, 39)}7 end", True) for _ in range(100)]
        texts += [(f"we saw AKIA{pick('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 15)}7 there", True) for _ in range(50)]
        texts += [(f"we saw {pick(mixed, 39)}7 there", True) for _ in range(20)]
        df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
        found = {r.doc_id for r in find_personal_data(df).collect() if any(s.kind == "credential" for s in r.personal_data)}
        assert found == {i for i, (_, secret) in enumerate(texts) if secret}


def test_reliabilities_separate_agreeing_labelers():
    chance = reliabilities([((1, 1, 0), 90), ((-1, 0, -1), 100), ((0, 1, 0), 10), ((0, 0, -1), 10)])
    assert chance[0] > 0.9 > 0.1 > chance[1]
    assert chance[2] > 0.5 > chance[3]
