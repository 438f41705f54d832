"""Jobs on streaming attention: since release, in waves, by review platform, and as a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.jobs.analytics import MONTHLY_SHARE_OF_HOURS_SQL, PLATFORM_UNIFICATION_SQL
from ludex.jobs.relational import GAME_HUB_SQL, PERIOD_TOTALS_TABLE_SQL, REVIEW_FACT_SQL, SERIES_FACT_SQL
from ludex.operators import attention as att
from ludex.operators import relational as rel
from ludex.operators.analytics import with_unified_platform
from ludex.operators.common import first_per_key, hot_keys, join_splitting_hot_keys
from ludex.session import output_dir
from ludex.sources.staged import Sources
from ludex.sources.tables import overwrite_table, write_tables


def _for_each_game(hub: DataFrame, by_title: DataFrame) -> DataFrame:
    """What is known of each title, for every game of that title. Both are written tables, as they are read twice."""
    games = rel.hub_title_keys(hub)
    return join_splitting_hot_keys(games, by_title, "title_key", hot_keys(games, "title_key")).drop("title_key")


def _written_model(spark: SparkSession, source_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hub, the monthly totals and the series rows that count for each title and month."""
    src = Sources(spark, source_dir)
    tables = write_tables({f"{out}/game": rel.build_hub(src.catalog_rows),
                           f"{out}/twitch_global_month": rel.build_period_totals(src.stream_totals)})
    hub, totals = tables[f"{out}/game"], tables[f"{out}/twitch_global_month"]
    return hub, totals, rel.monthly_series_by_title(src.stream_months, totals)


def release_attention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How streaming attention to catalogue games rises and fades with the months since their release."""
    src = Sources(spark, source_dir)
    totals = rel.build_period_totals(src.stream_totals)
    return att.release_attention_curve(rel.monthly_series_by_title(src.stream_months, totals), rel.build_hub(src.catalog_rows),
                                       totals)


def attention_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's streaming history as waves of unbroken months: how long they last, and which games come back."""
    out = output_dir(spark, "attention_waves", source_dir)
    hub, totals, monthly = _written_model(spark, source_dir, out)
    return _for_each_game(hub, overwrite_table(att.attention_waves(monthly, totals), f"{out}/title_waves"))


def attention_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hours each streamed game will be watched next month, beside what was forecast for every month so far.

    The mean errors, of these forecasts and of taking the last month instead, are written as the table ``mean_errors``.
    """
    out = output_dir(spark, "attention_forecast", source_dir)
    hub, totals, monthly = _written_model(spark, source_dir, out)
    # Titles without a game are no part of the fact, so nothing is learned from them.
    titles = rel.hub_title_keys(hub).select("title_key").distinct()
    forecasts = overwrite_table(att.forecast_attention(monthly.join(titles, "title_key", "left_semi"), totals),
                                f"{out}/title_forecasts")
    overwrite_table(att.forecast_errors(forecasts), f"{out}/mean_errors")
    return _for_each_game(hub, forecasts).select("app_id", "year", "month", "forecast_hours", "hours_watched", "last_hours")


def review_platform_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's hours watched next to its critic scores on every review platform."""
    src, out = Sources(spark, source_dir), output_dir(spark, "review_platform_hours", source_dir)
    hub, _, monthly = _written_model(spark, source_dir, out)
    reviews = rel.typed_reviews_for_fact(with_unified_platform(src.critic_reviews, src.platform_aliases))
    scores = first_per_key(reviews.where("title_key != ''"), ["title_key", "platform"], ["row_no"])
    hours = monthly.groupBy("title_key").agg(F.sum("hours_watched").alias("hours_watched"))
    by_title = scores.join(hours, "title_key", "left").select(
        "title_key", "platform", "meta_score", "user_review", F.coalesce("hours_watched", F.lit(0)).alias("hours_watched"))
    return _for_each_game(hub, overwrite_table(by_title, f"{out}/title_scores"))


def family_totals(catalog: DataFrame, series: DataFrame, totals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Games, streamed and reviewed titles and hours watched of every work, its editions and re-releases included."""
    games = rel.hub_title_keys(rel.build_hub(catalog)).groupBy("title_key").agg(F.count(F.lit(1)).alias("games"))
    streamed = rel.typed_series_for_fact(series).where("title_key != ''").select(
        "title_key", F.lit(1).alias("series_titles")).distinct()
    reviewed = rel.typed_reviews_for_fact(reviews).where("title_key != ''").select(
        "title_key", F.lit(1).alias("review_titles")).distinct()
    hours = rel.monthly_series_by_title(series, rel.build_period_totals(totals)).groupBy("title_key").agg(
        F.sum("hours_watched").alias("hours_watched"))
    measures = ["games", "series_titles", "review_titles", "hours_watched"]
    titles = None
    for one in (games, streamed, reviewed, hours):
        titles = one if titles is None else titles.unionByName(one, allowMissingColumns=True)
    # One row for each title, whichever source has it.
    titles = titles.groupBy("title_key").agg(*[F.sum(name).alias(name) for name in measures])
    families = att.title_families(titles, games)
    return titles.join(families, "title_key").groupBy("base").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])


# ----------------------------------------------------------------- SQL (DuckDB)

RELEASE_ATTENTION_CURVE_SQL = f"""
SELECT CAST(s.year * 12 + s.month - year(h.release_date) * 12 - month(h.release_date) AS INTEGER) AS months_since_release,
  count(DISTINCT s.app_id) AS games, sum(s.hours_watched)::BIGINT AS hours_watched, avg(s.share) AS mean_share
FROM ({MONTHLY_SHARE_OF_HOURS_SQL}) s JOIN ({GAME_HUB_SQL}) h USING (app_id)
WHERE h.release_date IS NOT NULL GROUP BY 1
"""

ATTENTION_WAVES_SQL = f"""
WITH calendar AS (
  SELECT year, month, row_number() OVER (ORDER BY year, month) AS p FROM ({PERIOD_TOTALS_TABLE_SQL})
), f AS (
  SELECT s.app_id, s.year, s.month, s.hours_watched, c.p,
    c.p - row_number() OVER (PARTITION BY s.app_id ORDER BY c.p) AS run
  FROM ({SERIES_FACT_SQL}) s JOIN calendar c ON c.year = s.year AND c.month = s.month
), peaks AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY app_id, run ORDER BY hours_watched DESC NULLS LAST, p) = 1
), w AS (
  SELECT app_id, run, min(p) AS a, max(p) AS b, count(*) AS months, sum(hours_watched) AS hours FROM f GROUP BY app_id, run
)
SELECT w.app_id, row_number() OVER (PARTITION BY w.app_id ORDER BY w.a) AS wave, x.year, x.month, y.year, y.month,
  w.months, w.hours::BIGINT, peaks.year, peaks.month, w.a - lag(w.b) OVER (PARTITION BY w.app_id ORDER BY w.a) - 1
FROM w JOIN calendar x ON x.p = w.a JOIN calendar y ON y.p = w.b
JOIN peaks ON peaks.app_id = w.app_id AND peaks.run = w.run
"""

REVIEW_PLATFORM_HOURS_SQL = f"""
WITH unified AS (
  SELECT r.* REPLACE (u.platform AS platform) FROM critic_reviews r JOIN ({PLATFORM_UNIFICATION_SQL}) u ON u.row_no = r.row_no
)
SELECT e.app_id, e.platform, e.meta_score, e.user_review,
  coalesce((SELECT sum(hours_watched) FROM ({SERIES_FACT_SQL}) f WHERE f.app_id = e.app_id), 0)::BIGINT AS hours_watched
FROM ({REVIEW_FACT_SQL.replace("FROM critic_reviews", "FROM unified")}) e
"""
