import math
from collections import Counter

import pytest

from ludex.llm import mixing


def table(spark, sizes, extra="copy"):
    rows = [(1000 * s + i, source, "t", "own") for s, (source, n) in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, f"doc_id long, source string, text string, {extra} string")


def test_sources_reach_their_weights(spark):
    docs = table(spark, [("big", 900), ("small", 90), (None, 10)])
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 2}, default_weight=1, total=4000)
    assert sorted(mixed.columns) == sorted(docs.columns)
    counts = Counter(row["source"] for row in mixed.collect())
    for source, mean in (("big", 1000), ("small", 2000), (None, 1000)):
        assert abs(counts[source] - mean) < 5 * math.sqrt(mean)


def test_copies_follow_the_poisson_distribution(spark):
    docs = table(spark, [("a", 900)])
    rows = mixing.mix_sources(docs, total=1350.0).collect()
    copies = Counter(Counter(row["doc_id"] for row in rows).values())
    for k in range(1, 5):
        expected = 900 * math.exp(-1.5) * 1.5 ** k / math.factorial(k)
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected)
    assert {(row["doc_id"], row["copy"]) for row in rows} == {
        (row["doc_id"], row["copy"]) for row in mixing.mix_sources(docs.repartition(3), total=1350.0).collect()}


def test_large_means_are_drawn_in_parts(spark):
    rows = mixing.mix_sources(table(spark, [("a", 20)]), total=20 * 400.0).collect()
    counts = Counter(row["doc_id"] for row in rows)
    assert len(counts) == 20 and all(abs(n - 400) < 100 for n in counts.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)] * 2])
def test_empty_and_null_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, other string")
    assert mixing.mix_sources(docs, total=20.0).count() >= len(rows)


@pytest.mark.parametrize("name", ["_parts", "_source", "_chances", "_copies", "rate", "weight"])
def test_columns_of_any_name_keep_their_values(spark, name):
    docs = table(spark, [("a", 30), (None, 3)], extra=name)
    rows = mixing.mix_sources(docs, total=330.0).collect()
    assert len(rows) > 200 and all(row[name] == "own" for row in rows)
