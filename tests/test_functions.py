"""Edge values of the cleaning functions, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludex.functions.dates import CATALOG_DATE_FORMATS, parse_date
from ludex.functions.lists import keys_or_array, parse_list_literal, split_list
from ludex.functions.numbers import leading_int, parse_review_score, score_or_null, strict_int
from ludex.functions.text import title_key
from ludex.jobs.catalog import owner_bounds_strict
from ludex.operators.documents import owner_bounds_document
from ludex.operators.relational import owner_bounds_relational


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_title_keys(spark):
    df = one_col(spark, ["The Witcher 3: Wild Hunt", "Pokémon", "原神", "A™B", None, "  UNTITLED  game™ "])
    assert col_values(df, title_key(F.col("c"))) == [
        "the witcher 3 wild hunt", "pok mon", "", "ab", "", "untitled game"]
    assert col_values(df, title_key(F.col("c"), strip_marks=False))[3] == "a b"


def test_dates(spark):
    good = ["Aug 1, 2023", "1 Aug, 2023", "August 1, 2023", "2023-08-01"]
    bad = ["Coming soon", "2023", "Feb 30, 2023", "Aug 1, 2023 x", "", None]
    df = one_col(spark, good + bad)
    got = col_values(df, parse_date(F.col("c"), CATALOG_DATE_FORMATS))
    assert got[:4] == [dt.date(2023, 8, 1)] * 4
    assert got[4:] == [None] * len(bad)


def test_lenient_and_strict_numbers(spark):
    df = one_col(spark, ["12abc", "https://x.test/1", "", None, "1,234", "3.5", "-5", "N/A", "99999999999999999999"])
    assert col_values(df, leading_int(F.col("c"))) == [12, 0, 0, 0, 1, 3, 0, 0, None]
    assert col_values(df, strict_int(F.col("c"))) == [None, None, None, None, None, None, -5, None, None]


def test_scores(spark):
    df = one_col(spark, [0, 100, 101, None], "int")
    assert col_values(df, score_or_null(F.col("c"))) == [None, 100, None, None]
    assert col_values(df, score_or_null(F.col("c"), 1, None)) == [None, 100, 101, None]
    df = one_col(spark, ["9.1", " TBD ", "nan", "", "10.5", "x"])
    assert col_values(df, parse_review_score(F.col("c"))) == [9.1, None, None, None, 10.5, None]


def test_lists(spark):
    df = one_col(spark, ["a, b,,a", None])
    assert col_values(df, split_list(F.col("c"))) == [["a", "b", "a"], []]
    df = one_col(spark, ["[English]", "['English', \"German\"]", "[]", None, "English[b]*[/b]"])
    assert col_values(df, parse_list_literal(F.col("c"), "strip")) == [
        ["English"], ["English", "German"], [], [], ["Englishb*/b"]]
    assert col_values(df, parse_list_literal(F.col("c"), "literal"))[:4] == [[], ["English", "German"], [], []]
    df = one_col(spark, ['{"z":1,"a":2}', '["x"]', None, '"text"'])
    assert col_values(df, keys_or_array(F.col("c"))) == [["z", "a"], ["x"], [], []]


@pytest.mark.parametrize("text,rel,doc,strict", [
    ("20000 - 50000", (20000, 50000), (20000, 50000), (20000, 50000)),
    ("", (None, None), (0, 0), (None, None)),
    ("5", (5, 5), (5, None), (None, None)),
    ("50000 -", (None, None), (None, None), (None, None)),
    (None, (None, None), (0, 0), (None, None)),
])
def test_owner_ranges(spark, text, rel, doc, strict):
    df = one_col(spark, [text])
    lo, hi = owner_bounds_relational(F.col("c"))
    d = owner_bounds_document(F.col("c"))
    slo, shi = owner_bounds_strict(F.col("c"))
    row = df.select(lo, hi, d["min"], d["max"], slo, shi).first()
    assert (row[0], row[1]) == rel and (row[2], row[3]) == doc and (row[4], row[5]) == strict
