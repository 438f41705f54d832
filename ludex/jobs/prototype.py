"""The CSV document builder: nested game documents straight from the flat catalogue CSV.

Unlike the JSON-based document load, this path parses the CSV's text fields
itself: list literals, comma lists, dates and owner ranges. It builds the
document for every catalogue record, and can pick one sample title present in
all three sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import CATALOG_DATE_FORMATS, parse_date
from ludex.functions.lists import parse_list_literal, split_list
from ludex.functions.numbers import score_or_null, strict_double, strict_int
from ludex.functions.text import blank_to_null, relational_title_key, title_key
from ludex.jobs.catalog import owner_bounds_strict
from ludex.jobs.documents import SAMPLE_TIMELINE_MONTHS
from ludex.operators import documents as doc
from ludex.operators import relational as rel
from ludex.operators.common import first_per_key
from ludex.sources.staged import Sources


def iso_date(c):
    """A catalogue date text as ISO ``yyyy-MM-dd``, null when no accepted format reads it."""
    return F.date_format(parse_date(c, CATALOG_DATE_FORMATS), "yyyy-MM-dd")


def csv_documents(catalog: DataFrame, series: DataFrame, reviews: DataFrame,
                  timeline_months: int = SAMPLE_TIMELINE_MONTHS) -> DataFrame:
    """One nested document per catalogue record with a numeric app id."""
    c = F.col

    def count(name):
        return F.coalesce(strict_int(c(name), "bigint"), F.lit(0).cast("bigint"))

    def flag(name):
        return F.coalesce(F.lower(c(name)) == "true", F.lit(False))

    lo, hi = owner_bounds_strict(c("estimated_owners"))
    base = rel.numeric_catalog(catalog).select(
        F.col("app_key").alias("_id"), "row_no", "name",
        title_key(c("name")).alias("name_normalized"),
        iso_date(F.trim(c("release_date"))).alias("release_date"),
        count("required_age").alias("required_age"),
        F.coalesce(strict_double(c("price")), F.lit(0.0)).alias("price_usd"),
        count("discount").alias("discount_pct"),
        count("dlc_count").alias("dlc_count"),
        blank_to_null(c("about_the_game")).alias("about"),
        blank_to_null(c("header_image")).alias("header_image_url"),
        F.struct(lo.alias("min"), hi.alias("max")).alias("owners"),
        count("peak_ccu").alias("peak_ccu"),
        F.struct(flag("windows").alias("windows"), flag("mac").alias("mac"), flag("linux").alias("linux"))
        .alias("platforms"),
        F.struct(score_or_null(strict_int(c("metacritic_score"), "int"), 1, None).alias("meta_score"),
                 score_or_null(strict_int(c("user_score"), "int"), 1, None).alias("user_score"),
                 count("positive").alias("positive_reviews"), count("negative").alias("negative_reviews"))
        .alias("steam_scores"),
        F.struct(count("avg_playtime_forever").alias("avg_forever"),
                 count("median_playtime_forever").alias("median_forever")).alias("playtime_min"),
        count("achievements").alias("achievements"),
        count("recommendations").alias("recommendations"),
        *[split_list(c(f), trim="python").alias(f) for f in ("developers", "publishers", "genres",
                                                              "categories", "tags")],
        F.struct(parse_list_literal(c("supported_languages"), "literal").alias("supported"),
                 parse_list_literal(c("full_audio_languages"), "literal").alias("full_audio")).alias("languages"),
    )
    clean_reviews = doc.clean_review_rows(reviews).withColumn("release_date", iso_date(F.col("release_date")))
    timeline = doc.timeline_by_key(doc.clean_series_rows(series)).withColumn(
        "twitch_timeline", F.slice("twitch_timeline", 1, timeline_months))
    return doc.embed(base, doc.side_by_side(timeline, doc.reviews_by_key(clean_reviews)))


def csv_prototype_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested game documents for every catalogue CSV record, timeline limited to 60 months."""
    src = Sources(spark, source_dir)
    return csv_documents(src.catalog_rows, src.stream_months, src.critic_reviews)


def first_common_title(catalog: DataFrame, series: DataFrame, reviews: DataFrame) -> DataFrame:
    """The first (binary order) title key present in all three sources, with its first catalogue row.

    Returns one row (title_key, app_id, name); running it fails when no key is
    common to all three sources.
    """
    cat = (rel.numeric_catalog(catalog)
           .select("row_no", F.col("app_key").alias("app_id"), "name",
                   relational_title_key(F.col("name")).alias("title_key"))
           .where(F.col("title_key") != ""))

    def keys(df, col):
        return df.select(relational_title_key(F.col(col)).alias("title_key")).where(F.col("title_key") != "")

    common = (cat.select("title_key").join(keys(series, "game"), "title_key", "left_semi")
              .join(keys(reviews, "name"), "title_key", "left_semi"))
    first_key = common.agg(F.min("title_key").alias("title_key"))
    row = first_per_key(cat.join(first_key, "title_key"), ["title_key"], ["row_no"])
    one = catalog.sparkSession.range(1).join(row, how="left")
    missing = F.raise_error(F.lit("no title key is common to the catalogue, series and reviews"))
    return one.select(F.when(F.col("title_key").isNull(), missing).otherwise(F.col("title_key")).alias("title_key"),
                      "app_id", "name")


def prototype_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sample title: first common title key in all three sources and its first catalogue row."""
    src = Sources(spark, source_dir)
    return first_common_title(src.catalog_rows, src.stream_months, src.critic_reviews)


def _rel_key(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '[^a-z0-9]+', ' ', 'g'))"


PROTOTYPE_SAMPLE_SQL = f"""
WITH c AS (
  SELECT row_no, CAST(app_id AS BIGINT) AS app_id, name, {_rel_key('name')} AS k FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
), first_key AS (
  SELECT min(k COLLATE "C") AS k FROM c
  WHERE k <> '' AND k IN (SELECT {_rel_key('game')} FROM stream_months)
    AND k IN (SELECT {_rel_key('name')} FROM critic_reviews)
)
SELECT c.k, c.app_id, c.name FROM c JOIN first_key f ON c.k = f.k
QUALIFY row_number() OVER (ORDER BY c.row_no) = 1
"""
