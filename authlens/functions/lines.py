"""Expressions that clean and split raw log lines.

The log rules: a line holding ``?`` anywhere is incomplete.  Otherwise
one trailing carriage return and then every trailing comma is removed,
and the rest is split at every comma with no quote handling and no
trimming, so ``""`` stays an empty string and ``"a,b"`` gives the two
tokens ``"a`` and ``b"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One trailing carriage return; \z is the absolute end of the text.
_TRAILING_CR = "\r\\z"
# A time is an integer when its text is an optional minus sign and digits.
_INTEGER_TEXT = "\\A-?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_incomplete(line: Column | str) -> Column:
    """True when the raw line holds a ``?`` anywhere."""
    return _col(line).contains("?")


def clean_line(line: Column | str) -> Column:
    """Drop one trailing carriage return, then all trailing commas."""
    return F.rtrim(F.regexp_replace(_col(line), _TRAILING_CR, ""), F.lit(","))


def line_tokens(line: Column | str) -> Column:
    """Array of comma-separated tokens of the cleaned line (a blank line is one token)."""
    return F.split(clean_line(line), ",", -1)


def token(tokens: Column | str, index: int) -> Column:
    """Zero-based token, null when the line is too short (never an error)."""
    return F.get(_col(tokens), index)


def integer_time(time: Column | str) -> Column:
    """The time text as BIGINT when it is an integer, else null."""
    c = _col(time)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("long"))
