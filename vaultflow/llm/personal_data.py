"""Find personal data and credentials in texts.

Mail and IP addresses, card and phone numbers have a form that can be checked, so
patterns and checksums decide.  Credentials have none: any long mix of letters and
digits may be one.  For these, several weak labelers vote yes, no or nothing: the
form of the value, a list of known prefixes, and the words and signs in front of it.
Expectation-maximisation estimates from their agreement how reliable each labeler
is, which share of the candidates are credentials and how likely each one is.  A
logistic regression trained on these probabilities judges by the value alone, so that
it also finds credentials on which the labelers are silent.

Spans are found by marking matches in the text with a control character and adding
up the lengths of the pieces between the marks.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.native_text import bound

KINDS = ("email", "ip", "card", "phone", "credential")

# A run of characters is tried only from its start, or from where the last match ended: later starts match no better.
# Possessive quantifiers keep long runs from being tried again in shorter pieces.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    # the whole run of digits with single spaces or hyphens must have 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "credential": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+",
}
_MARK, _OTHER_MARK = "\x01", "\x02"
_SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
_CONTEXT_CHARS = 24

# Known beginnings of credentials, and words that announce one.
PREFIXES = ["AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ"]
ANNOUNCING = ["token", "secret", "password", "passwd", "api key", "api_key", "apikey", "access key", "bearer", "passwort", "contraseña", "mot de passe"]

# How often each labeler's votes are taken to be right before their agreement is known.  A sign of assignment says little by itself.
TRUST = {"form": 0.9, "prefix": 0.9, "announced": 0.9, "assigned": 0.3}
_HEX = "^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind's pattern, with their places in code points and the text in front."""
    # the mark is in no pattern's characters, so replacing it by another control character changes no match
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER_MARK), f"({_PATTERNS[kind]})", f"{_MARK}$1{_MARK}")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(_SPAN).alias("spans"))

    def piece(state: Column, part: Column, odd: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(
            F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), part.alias("value"), F.right(state["last"], F.lit(_CONTEXT_CHARS)).alias("before")
        )
        return F.struct(end.alias("at"), part.alias("last"), F.when(odd, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans(parts: Column) -> Column:
        numbered = F.transform(parts, lambda part, i: F.struct(part.alias("part"), (i % 2 == 1).alias("odd")))
        found = F.aggregate(numbered, start, lambda state, p: piece(state, p["part"], p["odd"]), lambda state: state["spans"])
        return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(_SPAN))

    return bound(F.split(marked, _MARK), spans)


def _valid(span: Column) -> Column:
    """The checks that a match of the first four kinds must pass."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    small_parts = F.forall(F.split(span["value"], r"\."), lambda p: p.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    return (
        F.when(span["kind"] == "ip", small_parts)
        .when(span["kind"] == "card", F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def checked_spans(text: Column) -> Column:
    """The mail and IP addresses, card and phone numbers of a text."""
    return F.concat(*(F.filter(_matches(text, kind), _valid) for kind in KINDS[:4]))


def _joined_words(value: Column) -> Column:
    """Whether a value is words and numbers joined by signs, as in the titles and dates of web addresses."""
    return value.rlike("[A-Za-z0-9][_+/=-]++[A-Za-z0-9]") & ~value.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]")


def _votes(span: Column) -> dict[str, Column]:
    """1 for a credential, -1 against it, 0 for no opinion."""
    value, before = span["value"], F.lower(span["before"])
    announced = r"(?:" + "|".join(ANNOUNCING) + r")\W{0,6}$"
    return {
        "form": F.when(value.rlike(_HEX), 1).when(value.rlike("^[0-9=+/_-]*$") | _joined_words(value), -1).otherwise(0),
        "prefix": F.when(value.rlike(f"^(?:{'|'.join(PREFIXES)})"), 1).otherwise(0),
        "announced": F.when(before.rlike(announced), 1).otherwise(0),
        "assigned": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).otherwise(0),
    }


def _features(span: Column) -> dict[str, Column]:
    """Properties of a candidate's value for the classifier, each with few values.

    The text in front is left out: most known credentials are announced, and the
    classifier would take every other one for ordinary text.
    """
    value, votes = span["value"], _votes(span)
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return {
        "length": F.least(F.floor(F.length(value) / 8), F.lit(6)) / 6.0,
        "digits": F.floor(digits * 5) / 5.0,
        "only_digits": (digits == 1).cast("double"),
        "long_word": value.rlike("[A-Za-z]{8}").cast("double"),
        "joined_words": _joined_words(value).cast("double"),
        "hex": (votes["form"] == 1).cast("double"),
        "prefix": (votes["prefix"] == 1).cast("double"),
    }


def _logit(p: float) -> float:
    p = min(max(p, 1e-9), 1 - 1e-9)
    return math.log(p / (1 - p))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], trust: list[float] | None = None, rounds: int = 50) -> list[float]:
    """Expectation-maximisation over vote patterns and their counts: each pattern's probability of being a yes.

    A labeler's reliability is halfway between its ``trust`` and how often its votes
    agree with these probabilities, so that one which never meets another keeps its
    trust.  The share of yes among all candidates is estimated too.  It is where every
    candidate starts from, and one without votes ends below it: the more of the known
    yes the labelers find, the fewer can be among those on which all are silent.
    """
    labelers = range(len(patterns[0][0]))
    trust = trust or [0.9 for _ in labelers]
    total = sum(n for _, n in patterns)
    chance = [0.9 if sum(votes) > 0 else 0.1 if sum(votes) < 0 else 0.5 if any(votes) else 0.0 for votes, _ in patterns]
    for _ in range(rounds):
        known = sum(n * p for (_, n), p in zip(patterns, chance))
        share = _logit(known / total)
        yes, no, silent = [], [], 0.0
        for labeler in labelers:
            voted = [(votes[labeler], n, p) for (votes, n), p in zip(patterns, chance) if votes[labeler]]
            right = sum(n * (p if vote > 0 else 1 - p) for vote, n, p in voted)
            reliable = _logit((trust[labeler] + right / max(1, sum(n for _, n, _ in voted))) / 2)
            yes.append(max(0.0, reliable - share))
            no.append(max(0.0, reliable))
            found = sum(n * p for vote, n, p in voted if vote > 0)
            silent += math.log((known - found + 1) / (known + 2))
        scores = [share + (sum(yes[i] if v > 0 else -no[i] for i, v in enumerate(votes) if v) if any(votes) else silent) for votes, _ in patterns]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) for score in scores]
    return chance


def _pattern(votes: dict[str, Column]) -> Column:
    return F.concat_ws(",", *(vote.cast("string") for vote in votes.values()))


def fit_credentials(docs: DataFrame) -> tuple[dict[str, float], list[str]] | None:
    """Train on all candidates of ``docs``: the classifier's weights by feature, and the vote patterns that mean a credential.

    None without candidates.

    Votes and features have few values, so the candidates are counted by pattern and
    only these counts, some hundreds at most, take part in the training.
    """
    span = F.col("span")
    found = docs.select(F.explode(_matches(F.coalesce("text", F.lit("")), "credential")).alias("span"))
    votes, features = _votes(span), _features(span)
    columns = [v.alias(f"v_{k}") for k, v in votes.items()] + [v.cast("double").alias(k) for k, v in features.items()]
    counted = found.select(*columns).groupBy(*(f"v_{k}" for k in votes), *features).count().collect()
    if not counted:
        return None
    patterns = [tuple(row[f"v_{k}"] for k in votes) for row in counted]
    chances = reliabilities([(pattern, row["count"]) for pattern, row in zip(patterns, counted)], [TRUST[k] for k in votes])
    rows = []
    for row, chance in zip(counted, chances):
        point = Vectors.dense([row[k] for k in features])
        rows += [(point, 1.0, chance * row["count"]), (point, 0.0, (1 - chance) * row["count"])]
    training = docs.sparkSession.createDataFrame(rows, ["features", "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(training)
    weights = {"": model.intercept} | dict(zip(features, map(float, model.coefficients)))
    return weights, sorted({",".join(map(str, pattern)) for pattern, chance in zip(patterns, chances) if chance > 0.5})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: the spans found in ``text``, as kind, start and end.

    Places are code points from 0, the end exclusive.  Spans are ordered by kind and
    start; kinds may overlap.  Credentials that overlap another span are left out.  All
    rows and other columns stay, a column of that name is replaced, and a null text has
    no spans.
    """
    fitted = fit_credentials(docs)
    text = F.coalesce("text", F.lit(""))

    def likely(span: Column) -> Column:
        (weights, elected), features = fitted, _features(span)
        return _pattern(_votes(span)).isin(elected) | (sum((features[k] * w for k, w in weights.items() if k), F.lit(weights[""])) > 0)

    def with_credentials(checked: Column) -> Column:
        if fitted is None:
            return checked
        apart = lambda c: ~F.exists(checked, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        return F.concat(checked, F.filter(_matches(text, "credential"), lambda c: likely(c) & apart(c)))

    spans = F.transform(bound(checked_spans(text), with_credentials), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return docs.withColumn("personal_data", spans.cast("array<struct<kind:string,start:int,end:int>>"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Of overlapping spans the first is named and the rest of the others cut.
    """
    found = find_personal_data(docs)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replaced(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], kept, name).alias("text"))

    in_order = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rest = lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text")))
    masked = F.when(F.size("personal_data") > 0, F.aggregate(in_order, start, replaced, rest)).otherwise(F.col("text"))
    return found.withColumn("text", masked).drop("personal_data")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document has, and where."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    checked = F.filter("personal_data", lambda s: s["kind"] != "credential")
    return found.select("doc_id", *counts[:4], F.sha2(listed(checked), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"), counts[4])
