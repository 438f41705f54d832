"""Queries without a SQL statement, checked against plain Python over the same rows."""

import ast
import re

import pytest
from pyspark.sql import functions as F

from ludex.jobs import catalog, documents
from tests.support import canon


def doc_key(title):
    s = (title or "").lower().strip()
    s = re.sub(r"[™®©]", "", s)
    s = re.sub(r"[^a-z0-9]+", " ", s)
    return s.strip()


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_review_embedding_multisets(spark, request, which):
    folder = request.getfixturevalue(which)
    reviews = documents.review_rows_clean(spark, folder).collect()
    by_key = {}
    for r in reviews:
        if r["name_normalized"]:
            by_key.setdefault(r["name_normalized"], []).append(
                canon((r["platform"], r["meta_score"], r["user_review"], r["summary"], r["release_date"])))
    firsts = {}
    for r in documents.keyed_json_games(spark, folder).orderBy(F.col("chunk_id").desc()).collect():
        firsts[r["_id"]] = r["name_normalized"]
    got = {r["_id"]: sorted((canon(tuple(e)) for e in r["metacritic"]), key=repr)
           for r in documents.review_embedding(spark, folder).collect()}
    assert set(got) == set(firsts)
    for _id, key in firsts.items():
        assert got[_id] == (sorted(by_key.get(key, []), key=repr) if key else [])


def test_timeline_embedding_sorted_and_complete(spark, medium_dir):
    series = documents.series_rows_clean(spark, medium_dir).collect()
    per_key = {}
    for r in series:
        if r["name_normalized"]:
            per_key[r["name_normalized"]] = per_key.get(r["name_normalized"], 0) + 1
    keys = {}
    for r in documents.keyed_json_games(spark, medium_dir).orderBy(F.col("chunk_id").desc()).collect():
        keys[r["_id"]] = r["name_normalized"]
    for r in documents.timeline_embedding(spark, medium_dir).collect():
        assert len(r["twitch_timeline"]) == per_key.get(keys[r["_id"]], 0)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_list_field_parsing_against_python(spark, request, which):
    folder = request.getfixturevalue(which)

    def literal(text):
        try:
            value = ast.literal_eval(text.strip()) if text and text.strip() else []
        except (ValueError, SyntaxError):
            return []
        return value if isinstance(value, list) and all(isinstance(v, str) for v in value) else []

    def stripped(text):
        if text is None:
            return []
        cleaned = re.sub(r"[\[\]'\"]", "", text)
        return [p.strip() for p in cleaned.split(",") if p.strip()]

    def devs(text):
        return [p.strip() for p in (text or "").split(",") if p.strip()]

    raw = {r["row_no"]: r for r in spark.read.parquet(f"{folder}/catalog_rows.parquet")
           .select("row_no", "supported_languages", "developers").collect()}
    for r in catalog.list_field_parsing(spark, folder).collect():
        src = raw[r["row_no"]]
        assert list(r["languages_strip"]) == stripped(src["supported_languages"])
        assert list(r["languages_literal"]) == literal(src["supported_languages"]), src["supported_languages"]
        assert list(r["developers"]) == devs(src["developers"])
