"""Long chains, long lists, broken-off versions and texts that only look like lists."""

import pytest
from pyspark.sql import functions as F

from ludex.functions.lists import parse_list_literal
from ludex.operators import relational as rel
from ludex.operators.components import connected_components
from ludex.sources.tables import VersionedTable


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(5, 4), (4, 5), (9, 5), (2, 3), (3, 8), (8, 9)]])
def test_small_graphs(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert {tuple(row) for row in found.collect()} == {(i, 2) for i in (3, 4, 5, 8, 9) if len(edges) > 1}


def test_long_lists(spark):
    text = ",".join(f"t{i}" for i in range(120))
    row = {"developers": None, "publishers": None, "genres": "a", "categories": "", "tags": text,
           "supported_languages": None, "full_audio_languages": None}
    catalog = spark.createDataFrame([(1, *row.values())], "row_no long, " + ", ".join(f"{c} string" for c in row))
    assert rel.explode_list(catalog, ["row_no"], "tags").count() == 120
    assert rel.list_items(catalog, ["row_no"], rel.MAX_LIST_ITEMS).where("kind = 'tag'").count() == 100
    dropped = rel.items_past_limit(catalog, rel.MAX_LIST_ITEMS).collect()
    assert {row["item"] for row in dropped} == {f"t{i}" for i in range(100, 120)}


def test_a_version_that_broke_off_is_not_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.latest_version() is None
    table.commit(spark.range(10).toDF("k"))
    spark.range(3).toDF("k").write.parquet(table.versions.new_folder(2))  # written, but never committed
    assert table.latest_version() == 1 and table.current().count() == 10
    table.upsert(spark.range(9, 12).toDF("k"), ["k"])
    assert sorted(row["k"] for row in table.current().collect()) == list(range(12))


def test_literal_lists_hold_only_strings(spark):
    cases = {"['a'] x": [], "['a', 5]": [], "['a', null]": [], "['a', \"b's\"]": ["a", "b's"], "[]": [], " ['a'] ": ["a"],
             "a": [], "['a' 'b']": []}
    df = spark.createDataFrame([(text,) for text in cases], "t string")
    got = {row[0]: row[1] for row in df.select("t", parse_list_literal(F.col("t"), "literal")).collect()}
    assert got == cases


def test_a_retried_version_replaces_its_first_attempt(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.upsert(spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string"), ["k"], version=1)
    table.upsert(spark.createDataFrame([(2, "half")], "k long, v string"), ["k"], version=2)
    table.upsert(spark.createDataFrame([(3, "new")], "k long, v string"), ["k"], version=2)
    assert table.latest_version() == 2
    assert sorted(map(tuple, table.current().collect())) == [(1, "old"), (2, "old"), (3, "new")]
