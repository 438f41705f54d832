"""Queries whose output is not fixed: shape and consistency with the exact jobs they build on."""

from pyspark.sql import functions as F

from ludex.jobs import analytics, documents, prototype, relational


def test_games_documents_shape(spark, medium_dir):
    docs = documents.games_documents(spark, medium_dir)
    names = {f.name for f in docs.schema.fields}
    assert {"_id", "name", "owners", "platforms", "steam_scores", "playtime_min", "languages",
            "metacritic", "twitch_timeline", "tags"} <= names
    assert docs.count() == docs.select("_id").distinct().count() == \
        documents.keyed_json_games(spark, medium_dir).select("_id").distinct().count()
    for row in docs.select("twitch_timeline").collect():
        periods = [(e["year"] if e["year"] is not None else -1, e["month"] if e["month"] is not None else -1)
                   for e in row["twitch_timeline"]]
        assert periods == sorted(periods)


def test_csv_documents_follow_first_n_periods(spark, medium_dir):
    docs = prototype.csv_prototype_documents(spark, medium_dir)
    numeric = spark.read.parquet(f"{medium_dir}/catalog_rows.parquet").where(F.col("app_id").rlike(r"^[0-9]+\z"))
    assert docs.count() == numeric.count()
    sizes = {r["name_normalized"]: r["n"] for r in documents.first_n_periods(spark, medium_dir)
             .groupBy("name_normalized").agg(F.count("*").alias("n")).collect()}
    for r in docs.select("name_normalized", F.size("twitch_timeline").alias("t")).collect():
        assert r["t"] <= 60
        if r["name_normalized"] in sizes:
            assert r["t"] >= sizes[r["name_normalized"]]


def test_attention_return_totals(spark, medium_dir):
    out = {r["app_id"]: r for r in analytics.attention_return_analysis(spark, medium_dir).collect()}
    fact = relational.series_fact(spark, medium_dir).groupBy("app_id").agg(
        F.sum("hours_watched").alias("h"), F.count("*").alias("m")).collect()
    assert set(out) == {r["app_id"] for r in fact}
    for r in fact:
        assert out[r["app_id"]]["hours_watched"] == r["h"]
        assert out[r["app_id"]]["months_streamed"] == r["m"]
