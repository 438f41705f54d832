"""List-valued fields: comma lists, list literals and JSON shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import strip


def empty_strings() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def split_list(c: Column, sep: str = ",", trim: str = "spaces", max_items: int | None = None) -> Column:
    """Non-empty items of a separated list, in order, repeats kept; null gives ``[]``.

    ``trim='spaces'`` trims spaces only (the relational rule); ``'python'``
    strips all white space (the document rule). ``max_items`` keeps only the
    first pieces before empty ones are dropped, as the relational splitter does.
    """
    pieces = F.split(F.coalesce(c, F.lit("")), sep)
    if max_items is not None:
        pieces = F.slice(pieces, 1, max_items)
    trimmer = F.trim if trim == "spaces" else strip
    return F.filter(F.transform(pieces, lambda x: trimmer(x)), lambda x: x != F.lit(""))


def strip_brackets(c: Column) -> Column:
    """Delete every square bracket and single or double quote."""
    return F.translate(c, "[]'\"", "")


_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
# A bracketed list that holds nothing but quoted strings.
STRING_LIST = rf"(?s)^\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*+)?\]\z"


def parse_list_literal(c: Column, mode: str = "strip", max_items: int | None = None) -> Column:
    """Read a list literal such as ``['English', 'German']``.

    ``strip`` deletes brackets and quotes and splits at commas (junk is kept);
    ``literal`` reads the text as a list of quoted strings and gives ``[]`` for
    anything else.
    """
    if mode == "strip":
        return split_list(strip_brackets(c), max_items=max_items)
    if mode == "literal":
        text = strip(c)
        parsed = F.from_json(F.when(text.rlike(STRING_LIST), text), "array<string>")
        return F.coalesce(parsed, empty_strings())
    raise ValueError(f"unknown list literal mode: {mode}")


def json_array(c: Column) -> Column:
    """A JSON array of strings, ``[]`` when the text is null or not an array."""
    return F.coalesce(F.from_json(c, "array<string>"), empty_strings())


def keys_or_array(c: Column) -> Column:
    """An object gives its keys in document order, an array its elements; else ``[]``."""
    return F.coalesce(F.json_object_keys(c), F.from_json(c, "array<string>"), empty_strings())


def json_length(c: Column) -> Column:
    """Number of keys of an object or elements of an array; 0 otherwise."""
    return F.coalesce(F.size(F.json_object_keys(c)), F.json_array_length(c), F.lit(0))
