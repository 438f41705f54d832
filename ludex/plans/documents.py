"""The document load: preprocess to JSON Lines, build nested documents, validate, upsert.

The four cleaned sets are written first and read back, as the staging of the
document build: that cuts lineage and keeps the cleaned sets inspectable.
Games documents that break a rule are kept and reported; any violation among
the totals documents refuses that whole write, leaving the target as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators import documents as doc
from ludex.operators import quality as q
from ludex.operators.common import hot_keys
from ludex.session import apply_settings
from ludex.sources.tables import VersionedTable, overwrite_table, write_jsonl

PREPROCESS_OUTPUTS = ("games", "series", "totals", "reviews")


def games_jsonl_lines(keyed: DataFrame) -> DataFrame:
    """Each keyed game's object as one JSON line with ``_id`` and ``name_normalized`` added."""
    head = F.regexp_replace(F.to_json(F.struct("_id", "name_normalized")), r"\}\z", "")
    body = F.regexp_replace(F.col("game"), r"^\s*\{\s*", "")
    line = F.concat(head, F.when(body.startswith("}"), body).otherwise(F.concat(F.lit(","), body)))
    return keyed.select(line.alias("value"))


def document_preprocess(spark: SparkSession, objects: DataFrame, series: DataFrame, totals: DataFrame,
                        reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write the four cleaned JSON Lines sets (replacing earlier output); return (output, n)."""
    write_preprocessed(spark, doc.keyed_games(objects), series, totals, reviews, out_dir)
    counts = [spark.read.text(f"{out_dir}/{name}").agg(F.count("*").alias("n"))
              .select(F.lit(name).alias("output"), "n") for name in PREPROCESS_OUTPUTS]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])


def write_preprocessed(spark: SparkSession, games: DataFrame, series: DataFrame, totals: DataFrame,
                       reviews: DataFrame, out_dir: str) -> None:
    """Write the keyed games and the cleaned series, totals and reviews as JSON Lines."""
    apply_settings(spark)
    writes = [
        lambda: games_jsonl_lines(games).write.mode("overwrite").text(f"{out_dir}/games"),
        lambda: write_jsonl(doc.clean_series_rows(series), f"{out_dir}/series"),
        lambda: write_jsonl(doc.build_period_documents(totals), f"{out_dir}/totals"),
        lambda: write_jsonl(doc.clean_review_rows(reviews), f"{out_dir}/reviews"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


SERIES_SCHEMA = ("row_no bigint, game string, name_normalized string, year int, month int, rank int, "
                 "hours_watched bigint, hours_streamed bigint, peak_viewers bigint, peak_channels bigint, "
                 "streamers bigint, avg_viewers bigint, avg_channels bigint, avg_viewer_ratio double")
REVIEWS_SCHEMA = ("row_no bigint, name string, name_normalized string, platform string, release_date string, "
                  "summary string, meta_score int, user_review double")
TOTALS_SCHEMA = ("_id struct<year:int,month:int>, total_hours_watched bigint, total_avg_viewers int, "
                 "total_peak_viewers int, total_streams bigint, total_avg_channels int, games_streamed int, "
                 "viewer_ratio double")


def read_preprocessed(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The cleaned series, totals and review sets, read back with their schemas."""
    return {
        "series": spark.read.schema(SERIES_SCHEMA).json(f"{out_dir}/series"),
        "totals": spark.read.schema(TOTALS_SCHEMA).json(f"{out_dir}/totals"),
        "reviews": spark.read.schema(REVIEWS_SCHEMA).json(f"{out_dir}/reviews"),
    }


def read_games(spark: SparkSession, out_dir: str) -> DataFrame:
    """The games set, read back with the fields of each game parsed."""
    lines = spark.read.text(f"{out_dir}/games").withColumn("head", F.from_json("value", "_id bigint, name_normalized string"))
    return doc.with_game_fields(lines.select("head.*", F.col("value").alias("game")))


def document_model_load(spark: SparkSession, objects: DataFrame, series: DataFrame, totals: DataFrame,
                        reviews: DataFrame, out_dir: str) -> DataFrame:
    """Preprocess, build, validate and upsert both document tables; return document counts."""
    # The keyed games are written once, so the delivered objects are taken apart once and title
    # keys shared by many games can be counted cheaply and split out of the embedding joins.
    # One document per distinct integer key: the occurrence from the lowest chunk.
    nth = F.row_number().over(Window.partitionBy("_id").orderBy("chunk_id"))
    keyed = overwrite_table(doc.keyed_games(objects).select("chunk_id", "_id", "name", "name_normalized", "game",
                                                            (nth == 1).alias("is_first")), f"{out_dir}/_keyed_games")
    write_preprocessed(spark, keyed, series, totals, reviews, f"{out_dir}/preprocessed")
    pre = read_preprocessed(spark, f"{out_dir}/preprocessed")
    firsts = keyed.where("is_first").drop("is_first")
    hot = hot_keys(firsts.where(F.col("name_normalized") != ""), "name_normalized")
    games = doc.with_game_fields(firsts)
    docs = overwrite_table(doc.build_games_documents(games, pre["series"], pre["reviews"], hot),
                           f"{out_dir}/_games_batch")
    periods = pre["totals"]

    violations, totals_written = validate_and_upsert(spark, docs, periods, out_dir)
    g = docs.agg(F.count("*").alias("documents"),
                 F.count_if(F.size("twitch_timeline") > 0).alias("with_timeline"),
                 F.count_if(F.size("metacritic") > 0).alias("with_reviews"))
    t = spark.range(1).select(F.lit(totals_written).cast("bigint").alias("documents"),
                              F.lit(0).cast("bigint").alias("with_timeline"),
                              F.lit(0).cast("bigint").alias("with_reviews"))
    return g.select(F.lit("games").alias("collection"), "*").unionByName(
        t.select(F.lit("twitch_global").alias("collection"), "*"))


def validate_and_upsert(spark: SparkSession, docs: DataFrame, periods: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Validate both document sets, write the report, and upsert what may be written.

    Games documents are kept whatever they break (the report lists them); a
    single totals violation refuses the whole totals write, so that table stays
    as it was. Returns the written report and the number of totals documents written.
    """
    flat = docs.select("_id", "name", "required_age", "price_usd", "discount_pct",
                       F.col("steam_scores.meta_score").alias("meta_score"),
                       F.col("steam_scores.user_score").alias("user_score"), "twitch_timeline", "metacritic")
    violations = overwrite_table(q.document_rule_violations(flat, periods), f"{out_dir}/violations")
    VersionedTable(spark, f"{out_dir}/games").upsert(docs, ["_id"])
    refused = violations.where(F.col("collection") == "twitch_global").limit(1).count() > 0
    totals_written = 0
    if not refused:
        VersionedTable(spark, f"{out_dir}/twitch_global").upsert(periods, ["_id"])
        totals_written = periods.count()
    return violations, totals_written
