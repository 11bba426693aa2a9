"""Column expressions for texts and their words, all run by Spark itself."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Between words of letters and digits: all ASCII characters but those; other characters belong to words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACES = r"[\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often the expression mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column, between: str) -> Column:
    """The words of a text, where ``between`` is the pattern of what separates them; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), between), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, with every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def windows_of(words: Column, size: int, make: Callable[..., Column], step: int = 1) -> Column:
    """``make(word, word, ...)`` for the windows of ``size`` words that start at every ``step``-th word."""
    last = F.size(words) - size
    made = F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda i: make(*(words[i + k] for k in range(size))))
    return F.when(last >= 0, made).otherwise(F.array().cast("array<string>") if make is joined else F.array().cast("array<bigint>"))


def joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked to be sent to every task if it has at most ``rows`` rows; otherwise Spark plans the join."""
    return F.broadcast(df) if df.count() <= rows else df
