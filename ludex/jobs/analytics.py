"""Analytics jobs: shares of each month, rankings, portfolios and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import title_key
from ludex.jobs import documents as _doc_sql
from ludex.jobs.relational import (GAME_HUB_SQL, LIST_BRIDGES_SQL, PERIOD_TOTALS_TABLE_SQL, REVIEW_FACT_SQL,
                                   SERIES_FACT_SQL, rel_key, write_series_fact)
from ludex.operators import analytics as an
from ludex.operators import documents as doc
from ludex.operators.common import broadcast_if_small, first_per_key
from ludex.operators import profile as prof
from ludex.operators import relational as rel
from ludex.session import apply_settings, output_dir
from ludex.sources.staged import Sources


class Model:
    """The relational tables a job needs, built lazily from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        apply_settings(spark)
        self.src = Sources(spark, source_dir)
        self.hub = rel.build_hub(self.src.catalog_rows)
        self.totals = rel.build_period_totals(self.src.stream_totals)

    @property
    def series_fact(self) -> DataFrame:
        return rel.build_series_fact(self.src.stream_months, self.hub, self.totals)

    @property
    def review_fact(self) -> DataFrame:
        return rel.build_review_fact(self.src.critic_reviews, self.hub)

    def bridge(self, kind: str) -> DataFrame:
        catalog = self.src.catalog_rows
        dims = rel.build_list_dimensions(catalog).where(F.col("kind") == kind)
        return rel.build_list_bridges(catalog, dims).where(F.col("kind") == kind)


def monthly_share_of_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's share of all hours watched in every month it was streamed."""
    m = Model(spark, source_dir)
    return an.share_of_period(m.series_fact, m.totals)


def monthly_top_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten games with the most hours watched per month, with their share."""
    m = Model(spark, source_dir)
    return an.top_games_per_month(an.share_of_period(m.series_fact, m.totals), 10)


def year_in_streaming(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """One year of streaming per catalogue game, read from the fact as it is stored by year."""
    fact, totals = write_series_fact(spark, source_dir, output_dir(spark, "year_in_streaming", source_dir))
    return an.year_in_streaming(fact, totals, year)


def genre_monthly_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours watched per genre and month, and the genre's share of the month."""
    m = Model(spark, source_dir)
    return an.hours_by_element(m.bridge("genre"), m.series_fact, m.totals, "genre")


def developer_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per developer: games, reviewed and streamed games, total hours watched and mean price."""
    m = Model(spark, source_dir)
    return an.developer_portfolio(m.bridge("developer"), m.hub, m.series_fact, m.review_fact)


def critic_vs_catalogue_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue critic score against the external PC critic score."""
    m = Model(spark, source_dir)
    return an.critic_vs_catalogue(m.hub, m.review_fact)


def platform_unification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review platforms mapped to one canonical name through the alias list."""
    src = Sources(spark, source_dir)
    return an.unify_platforms(src.critic_reviews, src.platform_aliases)


def approx_top_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 tags on the most catalogue games.

    The bridge is already one row per (game, tag), so a plain count per tag is
    exact and map-side combined; the global top-20 is taken per partition
    before the final merge.
    """
    m = Model(spark, source_dir)
    return an.top_elements(m.bridge("tag"), "tag", 20)


def approx_playtime_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of average playtime per genre (percentile_approx)."""
    m = Model(spark, source_dir)
    return an.value_quantiles(m.bridge("genre"), m.hub, "avg_playtime_forever_min", "genre")


def approx_distinct_title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct raw titles and title keys per source."""
    src = Sources(spark, source_dir)
    sources = prof.title_sources(src.catalog_rows, src.stream_months, src.critic_reviews)
    return prof.distinct_title_counts(sources, approximate=True, rsd=0.005)


def developer_collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developers grouped into networks linked by shared games."""
    m = Model(spark, source_dir)
    catalog = m.src.catalog_rows
    dims = rel.build_list_dimensions(catalog).where(F.col("kind") == "developer")
    bridge = rel.build_list_bridges(catalog, dims).where(F.col("kind") == "developer")
    comps = an.grouped_components(dims.select(F.col("name").alias("node")),
                                  bridge.select(F.col("name").alias("node"), F.col("app_id").alias("group")))
    return comps.select(F.col("node").alias("developer"), "component", "size")


def attention_return_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming attention against catalogue success and estimated return, per streamed game."""
    m = Model(spark, source_dir)
    return an.attention_return(m.hub, m.series_fact, m.review_fact, m.totals)


def unmatched_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series and review title keys that match no hub game, with row counts."""
    m = Model(spark, source_dir)
    hub_keys = rel.hub_title_keys(m.hub).select("title_key").distinct()
    frames = []
    for source, df, col in (("series", m.src.stream_months, "game"), ("reviews", m.src.critic_reviews, "name")):
        keyed = df.select(rel.relational_title_key(F.coalesce(F.col(col), F.lit(""))).alias("title_key"))
        counts = keyed.groupBy("title_key").agg(F.count("*").alias("rows"))
        frames.append(counts.join(hub_keys, "title_key", "left_anti").select(
            F.lit(source).alias("source"), "title_key", "rows"))
    return frames[0].unionByName(frames[1])


def title_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title keys held by several hub games, with the series and review rows they multiply."""
    m = Model(spark, source_dir)
    shared = (rel.hub_title_keys(m.hub).groupBy("title_key").agg(F.count("*").alias("games"))
              .where(F.col("games") > 1))

    def rows_per_key(df, col, name):
        return (df.select(rel.relational_title_key(F.col(col)).alias("title_key"))
                .groupBy("title_key").agg(F.count("*").alias(name)))

    out = (shared.join(rows_per_key(m.src.stream_months, "game", "series_rows"), "title_key", "left")
           .join(rows_per_key(m.src.critic_reviews, "name", "review_rows"), "title_key", "left"))
    return out.select(F.col("title_key").alias("name_normalized"), "games",
                      F.coalesce("series_rows", F.lit(0)).alias("series_rows"),
                      F.coalesce("review_rows", F.lit(0)).alias("review_rows"))


def title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both title-key variants for every staged title."""
    src = Sources(spark, source_dir)
    frames = []
    for source, df in prof.title_sources(src.catalog_rows, src.stream_months, src.critic_reviews):
        frames.append(df.select(F.lit(source).alias("source"), "row_no",
                                title_key(F.col("title"), strip_marks=True).alias("key_strip"),
                                title_key(F.col("title"), strip_marks=False).alias("key_space")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# ----------------------------------------------------------------- SQL (DuckDB)

_TOTALS = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CASE WHEN regexp_extract(coalesce(hours_watched, ''), '^ *([0-9]+)', 1) = '' THEN 0
       ELSE try_cast(regexp_extract(hours_watched, '^ *([0-9]+)', 1) AS BIGINT) END AS total_hours_watched
FROM stream_totals
WHERE regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
  AND try_cast(month AS INTEGER) BETWEEN 1 AND 12 AND try_cast(year AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(year AS INTEGER), CAST(month AS INTEGER) ORDER BY row_no) = 1
"""

MONTHLY_SHARE_OF_HOURS_SQL = f"""
SELECT f.app_id, f.year, f.month, f.hours_watched, t.total_hours_watched,
  CASE WHEN t.total_hours_watched = 0 THEN NULL
       ELSE f.hours_watched::DOUBLE / t.total_hours_watched::DOUBLE END AS share
FROM ({SERIES_FACT_SQL}) f JOIN ({_TOTALS}) t USING (year, month)
"""

MONTHLY_TOP_GAMES_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, app_id, hours_watched, share FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY hours_watched DESC NULLS LAST, app_id) AS rank
  FROM ({MONTHLY_SHARE_OF_HOURS_SQL})
) WHERE rank <= 10
"""

CRITIC_VS_CATALOGUE_SCORES_SQL = f"""
WITH hub AS (
  SELECT CAST(app_id AS BIGINT) AS app_id,
    CASE WHEN try_cast(nullif(regexp_extract(coalesce(metacritic_score, ''), '^ *([0-9]+)', 1), '') AS INTEGER)
              BETWEEN 1 AND 100
         THEN try_cast(regexp_extract(metacritic_score, '^ *([0-9]+)', 1) AS INTEGER) END AS steam_meta_score
  FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(app_id AS BIGINT) ORDER BY row_no) = 1
)
SELECT hub.app_id, hub.steam_meta_score, r.meta_score AS critic_meta_score,
  r.meta_score - hub.steam_meta_score AS diff
FROM hub JOIN ({REVIEW_FACT_SQL}) r ON r.app_id = hub.app_id AND r.platform = 'PC'
WHERE hub.steam_meta_score IS NOT NULL AND r.meta_score IS NOT NULL
"""

PLATFORM_UNIFICATION_SQL = """
WITH r AS (
  SELECT row_no, coalesce(trim(platform, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '')
    AS raw_platform FROM critic_reviews
)
SELECT r.row_no, r.raw_platform, coalesce(a.platform, r.raw_platform) AS platform
FROM r LEFT JOIN platform_aliases a ON lower(a.alias) = lower(r.raw_platform)
"""

UNMATCHED_TITLES_SQL = f"""
WITH hub AS (
  SELECT DISTINCT {rel_key('name')} AS title_key FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
    AND {rel_key('name')} <> ''
), t AS (
  SELECT 'series' AS source, {rel_key("coalesce(game, '')")} AS title_key FROM stream_months
  UNION ALL
  SELECT 'reviews', {rel_key("coalesce(name, '')")} FROM critic_reviews
)
SELECT source, title_key, count(*) AS rows FROM t
WHERE title_key NOT IN (SELECT title_key FROM hub)
GROUP BY source, title_key
"""

TITLE_FANOUT_REPORT_SQL = f"""
WITH hub AS (
  SELECT CAST(app_id AS BIGINT) AS app_id, {rel_key('name')} AS k FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(app_id AS BIGINT) ORDER BY row_no) = 1
), shared AS (
  SELECT k, count(*) AS games FROM hub WHERE k <> '' GROUP BY k HAVING count(*) > 1
)
SELECT s.k AS name_normalized, s.games,
  (SELECT count(*) FROM stream_months WHERE {rel_key('game')} = s.k) AS series_rows,
  (SELECT count(*) FROM critic_reviews WHERE {rel_key('name')} = s.k) AS review_rows
FROM shared s
"""


def _doc_key(c: str, strip_marks: bool = True) -> str:
    inner = f"lower(coalesce({c}, ''))"
    if strip_marks:
        inner = f"regexp_replace({inner}, '[™®©]', '', 'g')"
    return f"trim(regexp_replace({inner}, '[^a-z0-9]+', ' ', 'g'))"


TITLE_KEYS_SQL = f"""
SELECT 'catalog' AS source, row_no, {_doc_key('name')} AS key_strip, {_doc_key('name', False)} AS key_space
FROM catalog_rows
UNION ALL SELECT 'series', row_no, {_doc_key('game')}, {_doc_key('game', False)} FROM stream_months
UNION ALL SELECT 'reviews', row_no, {_doc_key('name')}, {_doc_key('name', False)} FROM critic_reviews
"""

GENRE_MONTHLY_HOURS_SQL = f"""
WITH b AS (SELECT app_id, name FROM ({LIST_BRIDGES_SQL}) WHERE kind = 'genre'),
f AS ({SERIES_FACT_SQL}), t AS ({_TOTALS})
SELECT b.name AS genre, f.year, f.month, sum(f.hours_watched) AS hours_watched,
  CASE WHEN any_value(t.total_hours_watched) = 0 THEN NULL
       ELSE sum(f.hours_watched)::DOUBLE / any_value(t.total_hours_watched)::DOUBLE END AS share
FROM b JOIN f ON f.app_id = b.app_id JOIN t ON t.year = f.year AND t.month = f.month
GROUP BY b.name, f.year, f.month
"""

DEVELOPER_PORTFOLIO_SQL = f"""
WITH b AS (SELECT app_id, name FROM ({LIST_BRIDGES_SQL}) WHERE kind = 'developer'),
hub AS ({GAME_HUB_SQL}), f AS ({SERIES_FACT_SQL}), r AS ({REVIEW_FACT_SQL}),
per AS (
  SELECT hub.app_id, hub.price_usd,
    (SELECT sum(hours_watched) FROM f WHERE f.app_id = hub.app_id) AS hours,
    EXISTS (SELECT 1 FROM f WHERE f.app_id = hub.app_id) AS streamed,
    EXISTS (SELECT 1 FROM r WHERE r.app_id = hub.app_id) AS reviewed
  FROM hub
)
SELECT b.name AS developer, count(DISTINCT b.app_id) AS games, count(*) FILTER (reviewed) AS reviewed_games,
  count(*) FILTER (streamed) AS streamed_games, coalesce(sum(hours), 0) AS hours_watched,
  avg(price_usd::DOUBLE) AS avg_price
FROM b JOIN per ON per.app_id = b.app_id GROUP BY b.name
"""


def monthly_share_from_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's hours per catalogue JSON game, computed on the document model.

    Games are the keyed JSON games (lowest chunk per _id); their monthly rows are
    the series rows of their title key (document rule), a repeated month keeping
    its lowest row_no; totals are the period documents. One row per
    (_id, year, month) whose month has a totals document; share is null when the
    month's total is 0.
    """
    apply_settings(spark)
    src = Sources(spark, source_dir)
    games = doc.games_one_per_id(doc.keyed_games(src.catalog_objects)).select("_id", "name_normalized")
    rows = doc.clean_series_rows(src.stream_months).where(
        (F.col("name_normalized") != "") & F.col("year").isNotNull() & F.col("month").isNotNull())
    monthly = first_per_key(rows, ["name_normalized", "year", "month"], ["row_no"]).select(
        "name_normalized", "year", "month", "hours_watched")
    periods = broadcast_if_small(doc.build_period_documents(src.stream_totals).select(
        F.col("_id.year").alias("year"), F.col("_id.month").alias("month"), "total_hours_watched"))
    per_key = monthly.join(periods, ["year", "month"])
    return games.join(per_key, "name_normalized").select(
        "_id", "year", "month", "hours_watched", "total_hours_watched",
        F.try_divide(F.col("hours_watched").cast("double"), F.col("total_hours_watched").cast("double"))
        .alias("share"))


def platform_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical review platform: reviews, distinct titles, mean critic and user scores."""
    src = Sources(spark, source_dir)
    reviews = doc.clean_review_rows(src.critic_reviews)
    platforms = an.unify_platforms(src.critic_reviews, src.platform_aliases).select("row_no", "platform")
    joined = reviews.drop("platform").join(platforms, "row_no")
    return joined.groupBy("platform").agg(
        F.count("*").alias("reviews"),
        F.count_distinct(F.when(F.col("name_normalized") != "", F.col("name_normalized"))).alias("titles"),
        F.avg("meta_score").alias("avg_meta_score"),
        F.avg("user_review").alias("avg_user_review"))


MONTHLY_SHARE_FROM_DOCUMENTS_SQL = f"""
WITH {{games}}, m AS (
  SELECT name_normalized, year, month, hours_watched FROM ({{series}})
  WHERE name_normalized <> '' AND year IS NOT NULL AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name_normalized, year, month ORDER BY row_no) = 1
), p AS (SELECT _id.year AS year, _id.month AS month, total_hours_watched FROM ({{periods}}))
SELECT g._id, m.year, m.month, m.hours_watched, p.total_hours_watched,
  CASE WHEN p.total_hours_watched = 0 THEN NULL ELSE m.hours_watched::DOUBLE / p.total_hours_watched END
FROM games g JOIN m ON m.name_normalized = g.k JOIN p ON p.year = m.year AND p.month = m.month
"""

PLATFORM_REVIEW_SUMMARY_SQL = """
WITH r AS ({reviews}), u AS ({unify})
SELECT u.platform, count(*), count(DISTINCT nullif(r.name_normalized, '')), avg(r.meta_score), avg(r.user_review)
FROM r JOIN u ON u.row_no = r.row_no GROUP BY u.platform
"""

MONTHLY_SHARE_FROM_DOCUMENTS_SQL = MONTHLY_SHARE_FROM_DOCUMENTS_SQL.format(
    games=_doc_sql.GAMES_BY_ID_CTE, series=_doc_sql.SERIES_ROWS_CLEAN_SQL, periods=_doc_sql.PERIOD_DOCUMENTS_SQL)
PLATFORM_REVIEW_SUMMARY_SQL = PLATFORM_REVIEW_SUMMARY_SQL.format(
    reviews=_doc_sql.REVIEW_ROWS_CLEAN_SQL, unify=PLATFORM_UNIFICATION_SQL)

YEAR_IN_STREAMING_SQL = f"""
WITH fact AS ({SERIES_FACT_SQL}), totals AS ({PERIOD_TOTALS_TABLE_SQL})
SELECT app_id, count(*)::INTEGER AS months, sum(hours_watched)::BIGINT AS hours_watched, max(peak_viewers) AS peak_viewers,
  sum(hours_watched)::DOUBLE / nullif((SELECT sum(total_hours_watched) FROM totals WHERE year = 2021), 0)::DOUBLE AS share,
  coalesce((SELECT sum(b.hours_watched) FROM fact b WHERE b.app_id = fact.app_id AND b.year = 2020), 0)::BIGINT
    AS previous_hours
FROM fact WHERE year = 2021 GROUP BY app_id
"""
