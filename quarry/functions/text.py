"""Column expressions over lines of text: tokens and keyword labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return, form feed. Every
# other character, Unicode spaces included, belongs to a token.
SEPARATORS = "[ \t\n\r\f]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters, in order."""
    return F.filter(F.split(_c(text), SEPARATORS), lambda t: t != F.lit(""))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def first_keyword(token: Column | str, keywords: Sequence[str]) -> Column:
    """The first keyword (in list order) occurring in the token, ignoring ASCII case only."""
    t = _ascii_lower(_c(token))
    out = None
    for k in keywords:
        cond = t.contains(k.translate(str.maketrans(
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out if out is not None else F.lit(None).cast("string")
