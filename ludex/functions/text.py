"""String cleaning and title keys, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the four
# information separators, NEL, NBSP and the Unicode space separators.
PY_WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Trademark, registered and copyright signs; the document side deletes them
# from titles before building the key.
TITLE_MARKS = "™®©"


def strip(c: Column) -> Column:
    """Remove surrounding white space the way Python's ``str.strip`` does."""
    return F.trim(c, F.lit(PY_WHITESPACE))


def title_key(c: Column, strip_marks: bool = True, null_as_empty: bool = True) -> Column:
    """Normalised title used to match games across sources.

    Lower-cases, optionally deletes the marks ™ ® © (the document rule; the
    relational rule lets them separate words), turns every run of characters
    outside ``a-z0-9`` into one space and trims. Accents are not folded, so
    ``Pokémon`` becomes ``pok mon``; a wholly non-Latin title becomes ``''``.
    """
    s = F.lower(F.coalesce(c, F.lit("")) if null_as_empty else c)
    if strip_marks:
        s = F.regexp_replace(s, f"[{TITLE_MARKS}]", "")
    return F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))


def relational_title_key(c: Column) -> Column:
    """The hub's key: marks become spaces, a null title stays null."""
    return title_key(c, strip_marks=False, null_as_empty=False)


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column) -> Column:
    """Null when the text is null, empty or only white space, else the text unchanged."""
    return F.when(~is_blank(c), c)


def stripped_or_null(c: Column) -> Column:
    """The stripped text, null when nothing is left."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def shorten(c: Column, limit: int = 60, keep: int = 57) -> Column:
    """Texts over ``limit`` code points become their first ``keep`` plus ``...``."""
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)
