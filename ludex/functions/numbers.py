"""Lenient and strict number readings of staged text.

The relational load reads numbers leniently, the way a non-strict SQL cast
does: the leading digit run counts and junk becomes zero. The document load
reads them strictly: the whole value or nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import strip

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def leading_int(c: Column, dtype: str = "bigint") -> Column:
    """The digit run at the start of the text, after leading spaces.

    No digits (also blank or null) gives 0; a run too large for ``dtype``
    gives null, so overflow is visible instead of clamped.
    """
    digits = F.regexp_extract(F.coalesce(c, F.lit("")), r"^ *([0-9]+)", 1)
    return F.when(digits == F.lit(""), F.lit(0).cast(dtype)).otherwise(digits.try_cast(dtype))


def leading_decimal(c: Column, precision: int, scale: int) -> Column:
    """Leading digits with an optional fraction, rounded to ``scale`` places.

    No digits gives 0; a value beyond ``decimal(precision, scale)`` gives null.
    """
    dtype = f"decimal({precision},{scale})"
    text = F.regexp_extract(F.coalesce(c, F.lit("")), r"^ *([0-9]+(\.[0-9]+)?)", 1)
    return F.when(text == F.lit(""), F.lit(0).cast(dtype)).otherwise(text.try_cast(dtype))


def strict_int(c: Column, dtype: str = "bigint") -> Column:
    """The stripped text read whole as a signed decimal integer, else null."""
    s = strip(c)
    return F.when(s.rlike(_INTEGER), s.try_cast(dtype))


def strict_double(c: Column) -> Column:
    """The stripped text read whole as a decimal number, else null."""
    s = strip(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def safe_cast(c: Column, dtype: str, default=None) -> Column:
    """Whole-value cast; a failed cast or a null gives ``default``."""
    out = c.try_cast(dtype)
    return out if default is None else F.coalesce(out, F.lit(default).cast(dtype))


def score_or_null(c: Column, lo: int = 1, hi: int | None = 100) -> Column:
    """Keep a score only inside ``lo..hi`` (no upper bound when ``hi`` is None)."""
    cond = c >= F.lit(lo) if hi is None else c.between(lo, hi)
    return F.when(cond, c)


def parse_review_score(c: Column, sentinels=("", "tbd", "nan")) -> Column:
    """A user score: the sentinels (after strip and lower-casing) are null, else the number."""
    s = F.lower(strip(c))
    return F.when(~s.isin(*sentinels), strict_double(c))
