"""Relational-model jobs over a folder of staged tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame. The SQL
constants beside them state the same results in plain SQL over the staged
tables; the test suite runs them in DuckDB to cross-check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import all_digits
from ludex.operators import relational as rel
from ludex.operators.common import hot_keys, union_all
from ludex.session import apply_settings, output_dir
from ludex.sources.staged import LIST_KINDS, Sources
from ludex.sources.tables import write_tables


def game_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed game hub, one row per numeric app id (lowest row_no wins).

    Also writes the quarantined records (app_id not a number) whole, with the
    reason, and the records dropped as repeats of an app id.
    """
    apply_settings(spark)
    catalog = Sources(spark, source_dir).catalog_rows
    out = output_dir(spark, "game_hub", source_dir)
    numeric = F.when(all_digits(F.col("app_id")), F.col("app_id").try_cast("bigint"))
    written = write_tables({
        f"{out}/game": rel.build_hub(catalog),
        f"{out}/quarantine": catalog.where(numeric.isNull()).withColumn("reason", F.lit("non-numeric app_id")),
        f"{out}/dropped_duplicates": rel.hub_dropped_duplicates(catalog),
    })
    return written[f"{out}/game"]


def period_totals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform-wide monthly totals, one row per valid (year, month); dropped rows are reported."""
    totals = Sources(spark, source_dir).stream_totals
    out = output_dir(spark, "period_totals_table", source_dir)
    written = write_tables({f"{out}/twitch_global_month": rel.build_period_totals(totals),
                            f"{out}/dropped": rel.period_totals_dropped(totals)})
    return written[f"{out}/twitch_global_month"]


def series_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly series rows attached to hub games by title, for months in the totals.

    Also writes the series rows left out (unmatched title, month not in the
    totals, repeated month) with the reason.
    """
    return write_series_fact(spark, source_dir, output_dir(spark, "series_fact", source_dir))[0]


def write_series_fact(spark: SparkSession, source_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the fact, one folder for each year, and the monthly totals below ``out``; return both re-read."""
    src = Sources(spark, source_dir)
    # The hub and totals are written once: both outputs read them, and title keys shared
    # by many games are counted on the written hub and joined map-side.
    static = write_tables({f"{out}/game": rel.build_hub(src.catalog_rows),
                           f"{out}/twitch_global_month": rel.build_period_totals(src.stream_totals)})
    hub, totals = static[f"{out}/game"], static[f"{out}/twitch_global_month"]
    hot = hot_keys(rel.hub_title_keys(hub), "title_key")
    written = write_tables({f"{out}/twitch_month": rel.build_series_fact(src.stream_months, hub, totals, hot),
                            f"{out}/dropped": rel.series_fact_dropped(src.stream_months, hub, totals)},
                           partition_by={f"{out}/twitch_month": "year"})
    return written[f"{out}/twitch_month"], totals


def review_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critic reviews attached to hub games by title, one row per game and platform.

    The hub is written once; title keys shared by many games are counted on it and
    joined map-side. Review rows left out are written with the reason.
    """
    src = Sources(spark, source_dir)
    out = output_dir(spark, "review_fact", source_dir)
    hub = write_tables({f"{out}/game": rel.build_hub(src.catalog_rows)})[f"{out}/game"]
    hot = hot_keys(rel.hub_title_keys(hub), "title_key")
    written = write_tables({f"{out}/metacritic_entry": rel.build_review_fact(src.critic_reviews, hub, hot),
                            f"{out}/dropped": rel.review_fact_dropped(src.critic_reviews, hub)})
    return written[f"{out}/metacritic_entry"]


def _write_dimensions(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    """Write the five dimension tables (id, name); return (kind, name, id) read back from them."""
    # Written whole first, so that the list fields are split once and not once per kind.
    dims = write_tables({f"{out}/_all": rel.build_list_dimensions(catalog, rel.MAX_LIST_ITEMS)})[f"{out}/_all"]
    kinds = [k for k, _ in LIST_KINDS]
    written = write_tables({f"{out}/{k}": dims.where(F.col("kind") == k).select(
        F.col("id").alias(f"{k}_id"), F.col("name").alias(f"{k}_name")) for k in kinds})
    return union_all([written[f"{out}/{k}"].select(F.lit(k).alias("kind"), F.col(f"{k}_name").alias("name"),
                                                   F.col(f"{k}_id").alias("id")) for k in kinds])


def list_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developer, publisher, genre, category and tag dimensions, written as five tables."""
    catalog = Sources(spark, source_dir).catalog_rows
    return _write_dimensions(spark, catalog, output_dir(spark, "list_dimensions", source_dir))


def list_bridges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games linked to their list items: five bridge tables of dimension ids, by item name.

    Also reports the list items of records whose app id is not a number, whose
    bridge rows would have no game.
    """
    catalog = Sources(spark, source_dir).catalog_rows
    out = output_dir(spark, "list_bridges", source_dir)
    dims = _write_dimensions(spark, catalog, f"{out}/dimensions")
    bridges = rel.build_list_bridges(catalog, dims, rel.MAX_LIST_ITEMS)
    kinds = [k for k, _ in LIST_KINDS]
    numeric = F.when(all_digits(F.col("app_id")), F.col("app_id").try_cast("bigint"))
    frames = {f"{out}/game_{k}": bridges.where(F.col("kind") == k).select("app_id", F.col("id").alias(f"{k}_id"))
              for k in kinds}
    frames[f"{out}/_bridges"] = bridges
    frames[f"{out}/orphans"] = rel.list_items(catalog.where(numeric.isNull()), ["row_no"], rel.MAX_LIST_ITEMS)
    frames[f"{out}/items_past_limit"] = rel.items_past_limit(catalog, rel.MAX_LIST_ITEMS)
    written = write_tables(frames)
    return written[f"{out}/_bridges"].select("kind", "app_id", "name")


def language_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One language dimension over the supported and full-audio lists."""
    return rel.build_language_dimension(Sources(spark, source_dir).catalog_rows, rel.MAX_LIST_ITEMS).select(
        "name", "id")


def game_language_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games linked to languages with the role supported or full_audio."""
    catalog = Sources(spark, source_dir).catalog_rows
    langs = rel.build_language_dimension(catalog, rel.MAX_LIST_ITEMS)
    return rel.build_language_roles(catalog, langs, rel.MAX_LIST_ITEMS).select("app_id", "language", "role")


def game_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per game and platform whose flag is set."""
    return rel.build_game_platforms(Sources(spark, source_dir).catalog_rows)


def list_item_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tags field split into positioned items, first 100 kept."""
    catalog = Sources(spark, source_dir).catalog_rows
    src = catalog.where(F.trim(F.col("tags")) != "")
    return rel.explode_list(src, ["row_no"], "tags", rel.MAX_LIST_ITEMS).select("row_no", F.col("pos").cast("int"), "item")


# ----------------------------------------------------------------- SQL (DuckDB)

# Shared fragments: the lenient leading-digit reading and the relational title key.
_LEAD = "coalesce(try_cast(nullif(regexp_extract(coalesce({c}, ''), '^ *([0-9]+)', 1), '') AS {t}), " \
        "CASE WHEN regexp_extract(coalesce({c}, ''), '^ *([0-9]+)', 1) = '' THEN 0 END)"


def _lead(c: str, t: str = "BIGINT") -> str:
    return _LEAD.format(c=c, t=t)


def _lead_dec(c: str, p: int, s: int) -> str:
    x = f"regexp_extract(coalesce({c}, ''), '^ *([0-9]+(\\.[0-9]+)?)', 1)"
    return f"CASE WHEN {x} = '' THEN CAST(0 AS DECIMAL({p},{s})) ELSE try_cast({x} AS DECIMAL({p},{s})) END"


def rel_key(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '[^a-z0-9]+', ' ', 'g'))"


GAME_HUB_SQL = f"""
WITH num AS (
  SELECT *, CAST(app_id AS BIGINT) AS app_key FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
), kept AS (
  SELECT * FROM num QUALIFY row_number() OVER (PARTITION BY app_key ORDER BY row_no) = 1
)
SELECT app_key AS app_id, name, {rel_key('name')} AS name_normalized,
  coalesce(try_strptime(release_date, '%b %-d, %Y'), try_strptime(release_date, '%-d %b, %Y'),
           try_strptime(release_date, '%B %-d, %Y'))::DATE AS release_date,
  {_lead('required_age', 'INTEGER')} AS required_age,
  {_lead_dec('price', 8, 2)} AS price_usd,
  {_lead('discount', 'INTEGER')} AS discount_pct,
  {_lead('dlc_count', 'INTEGER')} AS dlc_count,
  CASE WHEN trim(about_the_game) <> '' THEN about_the_game END AS about,
  CASE WHEN trim(header_image) <> '' THEN header_image END AS header_image_url,
  CASE WHEN regexp_full_match(trim(split_part(estimated_owners, ' - ', 1)), '[0-9]+')
       THEN try_cast(trim(split_part(estimated_owners, ' - ', 1)) AS BIGINT) END AS owners_min,
  CASE WHEN regexp_full_match(trim(string_split(estimated_owners, ' - ')[-1]), '[0-9]+')
       THEN try_cast(trim(string_split(estimated_owners, ' - ')[-1]) AS BIGINT) END AS owners_max,
  {_lead('peak_ccu')} AS peak_ccu,
  CASE WHEN {_lead('metacritic_score', 'INTEGER')} BETWEEN 1 AND 100 THEN {_lead('metacritic_score', 'INTEGER')} END
    AS steam_meta_score,
  CASE WHEN {_lead('user_score', 'INTEGER')} BETWEEN 1 AND 100 THEN {_lead('user_score', 'INTEGER')} END
    AS steam_user_score,
  {_lead('positive')} AS steam_positive_reviews,
  {_lead('negative')} AS steam_negative_reviews,
  {_lead('achievements', 'INTEGER')} AS achievements,
  {_lead('recommendations')} AS recommendations,
  {_lead('avg_playtime_forever')} AS avg_playtime_forever_min,
  {_lead('median_playtime_forever')} AS median_playtime_forever_min
FROM kept
"""

PERIOD_TOTALS_TABLE_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  {_lead('hours_watched')} AS total_hours_watched, {_lead('avg_viewers')} AS total_avg_viewers,
  {_lead('peak_viewers')} AS total_peak_viewers, {_lead('streams')} AS total_streams,
  {_lead('avg_channels')} AS total_avg_channels, {_lead('games_streamed')} AS games_streamed,
  {_lead_dec('viewer_ratio', 10, 2)} AS viewer_ratio
FROM stream_totals
WHERE regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
  AND try_cast(month AS INTEGER) BETWEEN 1 AND 12 AND try_cast(year AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(year AS INTEGER), CAST(month AS INTEGER) ORDER BY row_no) = 1
"""

_HUB_KEYS = f"""
hub AS (
  SELECT CAST(app_id AS BIGINT) AS app_id, {rel_key('name')} AS title_key FROM catalog_rows
  WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(app_id AS BIGINT) ORDER BY row_no) = 1
)"""

_TOTALS_KEYS = f"""
totals AS (
  SELECT DISTINCT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month FROM stream_totals
  WHERE regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
    AND try_cast(month AS INTEGER) BETWEEN 1 AND 12 AND try_cast(year AS INTEGER) IS NOT NULL
)"""

SERIES_FACT_SQL = f"""
WITH {_HUB_KEYS}, {_TOTALS_KEYS},
s AS (
  SELECT row_no, {rel_key('game')} AS title_key,
    {_lead('year', 'INTEGER')} AS year, {_lead('month', 'INTEGER')} AS month,
    {_lead('rank_in_month', 'INTEGER')} AS rank_in_month,
    {_lead('hours_watched')} AS hours_watched, {_lead('hours_streamed')} AS hours_streamed,
    {_lead('peak_viewers')} AS peak_viewers, {_lead('peak_channels')} AS peak_channels,
    {_lead('streamers')} AS streamers, {_lead('avg_viewers')} AS avg_viewers,
    {_lead('avg_channels')} AS avg_channels, {_lead_dec('avg_viewer_ratio', 10, 2)} AS avg_viewer_ratio
  FROM stream_months
)
SELECT hub.app_id, s.year, s.month, s.rank_in_month, s.hours_watched, s.hours_streamed, s.peak_viewers,
  s.peak_channels, s.streamers, s.avg_viewers, s.avg_channels, s.avg_viewer_ratio
FROM s JOIN hub ON hub.title_key = s.title_key AND s.title_key <> ''
JOIN totals t ON t.year = s.year AND t.month = s.month
QUALIFY row_number() OVER (PARTITION BY hub.app_id, s.year, s.month ORDER BY s.row_no) = 1
"""

REVIEW_FACT_SQL = f"""
WITH {_HUB_KEYS},
r AS (
  SELECT row_no, {rel_key('name')} AS title_key, trim(platform) AS platform,
    CASE WHEN regexp_full_match(trim(meta_score), '[+-]?[0-9]+') THEN try_cast(trim(meta_score) AS INTEGER) END
      AS meta_score,
    CASE WHEN lower(trim(coalesce(user_review, ''))) IN ('', 'tbd', 'nan') THEN NULL
         WHEN regexp_full_match(trim(user_review), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
         THEN try_cast(trim(user_review) AS DECIMAL(3,1)) END AS user_review,
    CASE WHEN trim(summary) <> '' THEN summary END AS summary,
    try_strptime(release_date, '%B %-d, %Y')::DATE AS mc_release_date
  FROM critic_reviews
)
SELECT hub.app_id, r.platform, r.meta_score, r.user_review, r.summary, r.mc_release_date
FROM r JOIN hub ON hub.title_key = r.title_key AND r.title_key <> ''
QUALIFY row_number() OVER (PARTITION BY hub.app_id, r.platform ORDER BY r.row_no) = 1
"""

GAME_PLATFORMS_SQL = """
SELECT DISTINCT CAST(app_id AS BIGINT) AS app_id, p.platform_name
FROM catalog_rows,
  (VALUES ('Windows'), ('Mac'), ('Linux')) p(platform_name)
WHERE regexp_full_match(app_id, '[0-9]+') AND try_cast(app_id AS BIGINT) IS NOT NULL
  AND lower(CASE p.platform_name WHEN 'Windows' THEN windows WHEN 'Mac' THEN mac ELSE linux END) = 'true'
"""

LIST_ITEM_EXPLODE_SQL = """
SELECT row_no, CAST(pos AS INTEGER) AS pos, trim(piece) AS item
FROM (
  SELECT row_no, unnest(string_split(tags, ',')) AS piece,
         generate_subscripts(string_split(tags, ','), 1) AS pos
  FROM catalog_rows WHERE trim(tags) <> ''
) WHERE pos <= 100
"""

# List items (first 100 comma pieces, trimmed, non-empty) and dimension names; names equal
# ignoring case and accents are one item, named by the binary-smallest spelling.
LIST_ITEMS_CTE = """
items AS (
  SELECT kind, trim(piece) AS item, app_id FROM (
    SELECT kind, app_id, unnest(string_split(txt, ',')[1:100]) AS piece FROM (
      SELECT 'developer' AS kind, app_id, developers AS txt FROM catalog_rows
      UNION ALL SELECT 'publisher', app_id, publishers FROM catalog_rows
      UNION ALL SELECT 'genre', app_id, genres FROM catalog_rows
      UNION ALL SELECT 'category', app_id, categories FROM catalog_rows
      UNION ALL SELECT 'tag', app_id, tags FROM catalog_rows
    ) WHERE txt IS NOT NULL
  ) WHERE trim(piece) <> ''
), dims AS (
  SELECT kind, lower(strip_accents(item)) AS k, min(item COLLATE "C") AS name FROM items GROUP BY kind, k
)"""


LIST_BRIDGES_SQL = f"""
WITH {LIST_ITEMS_CTE}
SELECT DISTINCT i.kind, CAST(i.app_id AS BIGINT) AS app_id, d.name
FROM items i JOIN dims d ON d.kind = i.kind AND d.k = lower(strip_accents(i.item))
WHERE regexp_full_match(i.app_id, '[0-9]+')
"""

LANGUAGE_ITEMS_CTE = """
langs AS (
  SELECT role, app_id, trim(piece) AS item FROM (
    SELECT role, app_id, unnest(string_split(regexp_replace(txt, '[\\[\\]''"]', '', 'g'), ',')[1:100]) AS piece
    FROM (
      SELECT 'supported' AS role, app_id, supported_languages AS txt FROM catalog_rows
      UNION ALL SELECT 'full_audio', app_id, full_audio_languages FROM catalog_rows
    ) WHERE trim(txt) <> '' AND txt <> '[]'
  ) WHERE trim(piece) <> ''
), ldim AS (
  SELECT lower(strip_accents(item)) AS k, min(item COLLATE "C") AS name FROM langs GROUP BY k
)"""


GAME_LANGUAGE_ROLES_SQL = f"""
WITH {LANGUAGE_ITEMS_CTE}
SELECT DISTINCT CAST(l.app_id AS BIGINT) AS app_id, d.name AS language, l.role
FROM langs l JOIN ldim d ON d.k = lower(strip_accents(l.item))
WHERE regexp_full_match(l.app_id, '[0-9]+')
"""


