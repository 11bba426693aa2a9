"""Hash keys of the Data Vault.

Hub keys are the lower-case hex MD5 of the business id's decimal text, so a hub
key equals the one any other tool computes from the same id.  Link keys and
hashdiffs hash several operands; written side by side with no separator,
``(1, 23)`` and ``(12, 3)`` would collide, so every operand is *framed*: it is
written ``<character length>:<text>``, a null is written ``~``, and the parts
are joined with ``|``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "~"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def hub_key(c: Column | str) -> Column:
    """MD5 of one operand's text, e.g. id 1 -> c4ca4238a0b923820dcc509a6f75849b."""
    return F.md5(_as_text(c))


def framed_hash(*operands: Column | str) -> Column:
    """MD5 of the framed concatenation of the operands, in the order given."""
    parts = []
    for op in operands:
        text = _as_text(op)
        parts.append(F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit(NULL_MARK)))
    return F.md5(F.concat_ws("|", *parts))


def concat_hash(*operands: Column | str) -> Column:
    """MD5 of the operands' texts concatenated with no separator, nulls written ``None``.

    This is the unframed scheme of the original loader; it is kept for reading
    keys produced that way and is not used for new keys.
    """
    return F.md5(F.concat(*[F.coalesce(_as_text(op), F.lit("None")) for op in operands]))
