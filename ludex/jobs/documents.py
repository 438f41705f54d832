"""Document-model jobs: cleaned rows, typed game fields and nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import documents as doc
from ludex.operators.common import first_per_key, top_per_key
from ludex.session import apply_settings
from ludex.sources.staged import Sources

# Timeline length of the sample document: the earliest five years of months.
SAMPLE_TIMELINE_MONTHS = 60


def series_rows_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly series rows typed for documents, with the title key."""
    return doc.clean_series_rows(Sources(spark, source_dir).stream_months)


def review_rows_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critic reviews typed for documents, with the title key."""
    return doc.clean_review_rows(Sources(spark, source_dir).critic_reviews)


def period_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals as documents keyed by (year, month)."""
    return doc.build_period_documents(Sources(spark, source_dir).stream_totals)


def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_settings(spark)
    return doc.keyed_games(Sources(spark, source_dir).catalog_objects)


def keyed_json_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per integer key of each catalogue JSON chunk, with the title key."""
    return _keyed(spark, source_dir).select("chunk_id", "_id", "name", "name_normalized", "n_fields")


def tag_shape_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tags field of each JSON game as a plain list of tag names."""
    k = _keyed(spark, source_dir)
    return k.select("chunk_id", "_id", doc.list_field_map(F.col("g"))["tags"].alias("tags"))


def platform_flags_from_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three platform flags of each JSON game, true only for a boolean true or 'True'."""
    k = _keyed(spark, source_dir)
    w, m, lx = doc.platform_flags(F.col("g"), F.col("flags"))
    return k.select("chunk_id", "_id", w.alias("windows"), m.alias("mac"), lx.alias("linux"))


def document_scalar_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scalar fields of each games document, with the document defaults."""
    k = _keyed(spark, source_dir)
    fields = doc.scalar_field_map(F.col("g"))
    order = ("price_usd", "discount_pct", "required_age", "dlc_count", "peak_ccu", "achievements",
             "recommendations", "positive_reviews", "negative_reviews", "avg_forever", "median_forever",
             "meta_score", "user_score", "about", "header_image_url")
    return k.select("chunk_id", "_id", *[fields[n].alias(n) for n in order])


def document_list_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """List fields of each games document; missing lists become empty."""
    k = _keyed(spark, source_dir)
    lists = doc.list_field_map(F.col("g"))
    order = ("developers", "publishers", "genres", "categories", "supported", "full_audio", "tags")
    return k.select("chunk_id", "_id", *[lists[n].alias(n) for n in order])


def _games(spark: SparkSession, source_dir: str) -> DataFrame:
    return doc.games_one_per_id(_keyed(spark, source_dir))


def review_embedding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each JSON game with every critic review whose title key matches."""
    src = Sources(spark, source_dir)
    games = _games(spark, source_dir).select("_id", "name_normalized")
    reviews = doc.reviews_by_key(doc.clean_review_rows(src.critic_reviews))
    return doc.embed(games, reviews).select("_id", "metacritic")


def timeline_embedding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each JSON game with every series row whose title key matches, sorted by period."""
    src = Sources(spark, source_dir)
    games = _games(spark, source_dir).select("_id", "name_normalized")
    timeline = doc.timeline_by_key(doc.clean_series_rows(src.stream_months))
    return doc.embed(games, timeline).select("_id", "twitch_timeline")


def games_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested games document per catalogue JSON game, with timeline and reviews."""
    src = Sources(spark, source_dir)
    return doc.build_games_documents(_games(spark, source_dir), doc.clean_series_rows(src.stream_months),
                                     doc.clean_review_rows(src.critic_reviews))


def document_array_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lengths of each JSON game's list fields and embedded arrays."""
    src = Sources(spark, source_dir)
    games = _games(spark, source_dir)
    both = doc.embed_counts(games, doc.clean_series_rows(src.stream_months), doc.clean_review_rows(src.critic_reviews))
    return both.select("_id", *doc.array_lengths(F.col("g")), "timeline", "reviews")


def embed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of games documents, and those with a non-empty timeline or review array."""
    sizes = document_array_sizes(spark, source_dir)
    return sizes.agg(F.count("*").alias("documents"),
                     F.count_if(F.col("timeline") > 0).alias("with_timeline"),
                     F.count_if(F.col("reviews") > 0).alias("with_reviews"))


def first_n_periods(spark: SparkSession, source_dir: str, n: int = SAMPLE_TIMELINE_MONTHS) -> DataFrame:
    """The earliest ``n`` months of each series title, numbered from 1."""
    rows = doc.clean_series_rows(Sources(spark, source_dir).stream_months).where(
        (F.col("name_normalized") != "") & F.col("year").isNotNull() & F.col("month").isNotNull())
    top = top_per_key(rows, ["name_normalized"], ["year", "month", "row_no"], n, rank_col="pos")
    return top.select("name_normalized", "pos", "row_no", "year", "month")


def review_resolution_pc(spark: SparkSession, source_dir: str) -> DataFrame:
    """One critic review per title: its PC entry (the lowest row_no)."""
    # The contains() test is implied by the stripped equality and can be pushed to the scan.
    staged = Sources(spark, source_dir).critic_reviews.where(F.col("platform").contains("PC"))
    rows = doc.clean_review_rows(staged).where((F.col("name_normalized") != "") & (F.col("platform") == "PC"))
    return first_per_key(rows, ["name_normalized"], ["row_no"]).select(
        "name_normalized", "row_no", "meta_score", "user_review")


def review_resolution_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """One critic review per title: the highest critic score, ties to the lowest row_no."""
    rows = doc.clean_review_rows(Sources(spark, source_dir).critic_reviews).where(F.col("name_normalized") != "")
    best = first_per_key(rows, ["name_normalized"], [F.col("meta_score").desc_nulls_last(), "row_no"])
    return best.select("name_normalized", "row_no", "platform", "meta_score")


def element_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and mean price per genre, tag and developer of the games documents."""
    games = _games(spark, source_dir)
    g = F.col("g")
    lists = doc.list_field_map(g)
    price = doc.scalar_field_map(g)["price_usd"]
    base = games.select("_id", price.alias("price_usd"), lists["genres"].alias("genre"),
                        lists["tags"].alias("tag"), lists["developers"].alias("developer"))
    per_kind = [base.select(F.lit(k).alias("kind"), F.explode_outer(k).alias("element"), "_id", "price_usd")
                .where(F.col("element").isNotNull()) for k in ("genre", "tag", "developer")]
    pairs = per_kind[0].unionByName(per_kind[1]).unionByName(per_kind[2]).dropDuplicates(["kind", "element", "_id"])
    return pairs.groupBy("kind", "element").agg(F.count("*").alias("games"), F.avg("price_usd").alias("avg_price"))


def games_with_language_role(spark: SparkSession, source_dir: str, language: str = "German",
                             role: str = "full_audio") -> DataFrame:
    """Games documents offering ``language`` in ``role`` (exact element match)."""
    games = _games(spark, source_dir)
    lists = doc.list_field_map(F.col("g"))
    return games.where(F.array_contains(lists[role], language)).select("_id", "name")


# ----------------------------------------------------------------- SQL (DuckDB)

def _strip(c: str) -> str:
    return f"trim({c}, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def _doc_key(c: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(lower(coalesce({c}, '')), '[™®©]', '', 'g'), "
            f"'[^a-z0-9]+', ' ', 'g'))")


def _sint(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip(c)}, '[+-]?[0-9]+') THEN try_cast({_strip(c)} AS {t}) END"


def _sdbl(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_strip(c)}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({_strip(c)} AS DOUBLE) END")


SERIES_ROWS_CLEAN_SQL = f"""
SELECT row_no, {_strip('game')} AS game, {_doc_key('game')} AS name_normalized,
  {_sint('year', 'INTEGER')} AS year, {_sint('month', 'INTEGER')} AS month,
  {_sint('rank_in_month', 'INTEGER')} AS rank,
  {_sint('hours_watched', 'BIGINT')} AS hours_watched, {_sint('hours_streamed', 'BIGINT')} AS hours_streamed,
  {_sint('peak_viewers', 'BIGINT')} AS peak_viewers, {_sint('peak_channels', 'BIGINT')} AS peak_channels,
  {_sint('streamers', 'BIGINT')} AS streamers, {_sint('avg_viewers', 'BIGINT')} AS avg_viewers,
  {_sint('avg_channels', 'BIGINT')} AS avg_channels,
  CASE WHEN coalesce({_strip('avg_viewer_ratio')}, '') = '' THEN 0.0 ELSE {_sdbl('avg_viewer_ratio')} END
    AS avg_viewer_ratio
FROM stream_months WHERE {_strip('game')} <> ''
"""

REVIEW_ROWS_CLEAN_SQL = f"""
SELECT row_no, {_strip('name')} AS name, {_doc_key('name')} AS name_normalized,
  coalesce({_strip('platform')}, '') AS platform,
  nullif({_strip('release_date')}, '') AS release_date, nullif({_strip('summary')}, '') AS summary,
  {_sint('meta_score', 'INTEGER')} AS meta_score,
  CASE WHEN lower(coalesce({_strip('user_review')}, '')) IN ('', 'tbd', 'nan') THEN NULL
       ELSE {_sdbl('user_review')} END AS user_review
FROM critic_reviews WHERE {_strip('name')} <> ''
"""

PERIOD_DOCUMENTS_SQL = f"""
SELECT {{'year': y, 'month': m}} AS _id, total_hours_watched, total_avg_viewers, total_peak_viewers,
  total_streams, total_avg_channels, games_streamed, viewer_ratio
FROM (
  SELECT row_no, {_sint('year', 'INTEGER')} AS y, {_sint('month', 'INTEGER')} AS m,
    coalesce({_sint('hours_watched', 'BIGINT')}, 0) AS total_hours_watched,
    coalesce({_sint('avg_viewers', 'INTEGER')}, 0) AS total_avg_viewers,
    coalesce({_sint('peak_viewers', 'INTEGER')}, 0) AS total_peak_viewers,
    coalesce({_sint('streams', 'BIGINT')}, 0) AS total_streams,
    coalesce({_sint('avg_channels', 'INTEGER')}, 0) AS total_avg_channels,
    coalesce({_sint('games_streamed', 'INTEGER')}, 0) AS games_streamed,
    CASE WHEN coalesce({_strip('viewer_ratio')}, '') = '' THEN 0.0 ELSE {_sdbl('viewer_ratio')} END AS viewer_ratio
  FROM stream_totals
) WHERE y IS NOT NULL AND m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY y, m ORDER BY row_no) = 1
"""

FIRST_N_PERIODS_SQL = f"""
SELECT name_normalized, CAST(pos AS INTEGER) AS pos, row_no, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY name_normalized ORDER BY year, month, row_no) AS pos FROM (
    SELECT {_doc_key('game')} AS name_normalized, row_no, {_sint('year', 'INTEGER')} AS year,
      {_sint('month', 'INTEGER')} AS month
    FROM stream_months WHERE {_strip('game')} <> ''
  ) WHERE name_normalized <> '' AND year IS NOT NULL AND month IS NOT NULL
) WHERE pos <= 60
"""

REVIEW_RESOLUTION_PC_SQL = f"""
SELECT name_normalized, row_no, meta_score, user_review FROM ({REVIEW_ROWS_CLEAN_SQL})
WHERE name_normalized <> '' AND platform = 'PC'
QUALIFY row_number() OVER (PARTITION BY name_normalized ORDER BY row_no) = 1
"""

REVIEW_RESOLUTION_BEST_SQL = f"""
SELECT name_normalized, row_no, platform, meta_score FROM ({REVIEW_ROWS_CLEAN_SQL})
WHERE name_normalized <> ''
QUALIFY row_number() OVER (PARTITION BY name_normalized ORDER BY meta_score DESC NULLS LAST, row_no) = 1
"""

# Catalogue JSON games: each chunk's object unnested to (chunk_id, key, game).
_KEYED = """
keyed AS (
  SELECT chunk_id, CAST(k AS BIGINT) AS _id, json_extract(body, '$."' || k || '"') AS game
  FROM (SELECT chunk_id, body, unnest(json_keys(body)) AS k FROM catalog_objects)
  WHERE regexp_full_match(k, '[0-9]+') AND try_cast(k AS BIGINT) IS NOT NULL
)"""

KEYED_JSON_GAMES_SQL = f"""
WITH {_KEYED}
SELECT chunk_id, _id, json_extract_string(game, '$.name') AS name,
  {_doc_key("json_extract_string(game, '$.name')")} AS name_normalized,
  CAST(len(json_keys(game)) AS INTEGER) AS n_fields
FROM keyed
"""

PLATFORM_FLAGS_FROM_JSON_SQL = f"""
WITH {_KEYED}
SELECT chunk_id, _id,
  coalesce(json_extract(game, '$.windows') = 'true'::JSON OR json_extract(game, '$.windows') = '"True"'::JSON, false),
  coalesce(json_extract(game, '$.mac') = 'true'::JSON OR json_extract(game, '$.mac') = '"True"'::JSON, false),
  coalesce(json_extract(game, '$.linux') = 'true'::JSON OR json_extract(game, '$.linux') = '"True"'::JSON, false)
FROM keyed
"""

TAG_SHAPE_RESOLUTION_SQL = f"""
WITH {_KEYED}
SELECT chunk_id, _id,
  CASE json_type(game, '$.tags')
    WHEN 'OBJECT' THEN json_keys(game, '$.tags')
    WHEN 'ARRAY' THEN CAST(json_extract_string(game, '$.tags[*]') AS VARCHAR[])
    ELSE []::VARCHAR[] END AS tags
FROM keyed
"""

GAMES_WITH_LANGUAGE_ROLE_SQL = f"""
WITH {_KEYED}, games AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY _id ORDER BY chunk_id) = 1
)
SELECT _id, json_extract_string(game, '$.name') AS name FROM games
WHERE json_type(game, '$.full_audio_languages') = 'ARRAY'
  AND list_contains(json_extract_string(game, '$.full_audio_languages[*]'), 'German')
"""


def _json_int_or_zero(field: str) -> str:
    return f"coalesce(try_cast(json_extract_string(game, '$.{field}') AS INTEGER), 0)"


def _json_positive(field: str) -> str:
    v = f"try_cast(json_extract_string(game, '$.{field}') AS INTEGER)"
    return f"CASE WHEN {v} > 0 THEN {v} END"


def _json_list(field: str) -> str:
    return (f"CASE WHEN json_type(game, '$.{field}') = 'ARRAY' "
            f"THEN CAST(json_extract_string(game, '$.{field}[*]') AS VARCHAR[]) ELSE []::VARCHAR[] END")


DOCUMENT_SCALAR_FIELDS_SQL = f"""
WITH {_KEYED}
SELECT chunk_id, _id,
  coalesce({_sdbl("json_extract_string(game, '$.price')")}, 0.0) AS price_usd,
  coalesce({_sint("json_extract_string(game, '$.discount')", 'INTEGER')}, 0) AS discount_pct,
  {_json_int_or_zero('required_age')}, {_json_int_or_zero('dlc_count')}, {_json_int_or_zero('peak_ccu')},
  {_json_int_or_zero('achievements')}, {_json_int_or_zero('recommendations')},
  {_json_int_or_zero('positive')}, {_json_int_or_zero('negative')},
  {_json_int_or_zero('average_playtime_forever')}, {_json_int_or_zero('median_playtime_forever')},
  {_json_positive('metacritic_score')}, {_json_positive('user_score')},
  nullif(json_extract_string(game, '$.about_the_game'), '') AS about,
  nullif(json_extract_string(game, '$.header_image'), '') AS header_image_url
FROM keyed
"""

DOCUMENT_LIST_FIELDS_SQL = f"""
WITH {_KEYED}
SELECT chunk_id, _id, {_json_list('developers')}, {_json_list('publishers')}, {_json_list('genres')},
  {_json_list('categories')}, {_json_list('supported_languages')}, {_json_list('full_audio_languages')},
  CASE json_type(game, '$.tags')
    WHEN 'OBJECT' THEN json_keys(game, '$.tags')
    WHEN 'ARRAY' THEN CAST(json_extract_string(game, '$.tags[*]') AS VARCHAR[])
    ELSE []::VARCHAR[] END
FROM keyed
"""


# Games one per _id (lowest chunk) with the cleaned series and review rows of their key.
_GAMES_ONE = f"""
{_KEYED}, games AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY _id ORDER BY chunk_id) = 1
), g AS (
  SELECT _id, game, {_doc_key("json_extract_string(game, '$.name')")} AS k FROM games
), s AS ({SERIES_ROWS_CLEAN_SQL}), r AS ({REVIEW_ROWS_CLEAN_SQL})"""


def _json_len(field: str) -> str:
    return (f"CAST(coalesce(CASE WHEN json_type(game, '$.{field}') = 'ARRAY' "
            f"THEN json_array_length(game, '$.{field}') END, 0) AS INTEGER)")


DOCUMENT_ARRAY_SIZES_SQL = f"""
WITH {_GAMES_ONE}
SELECT _id, {_json_len('developers')}, {_json_len('publishers')}, {_json_len('genres')}, {_json_len('categories')},
  {_json_len('supported_languages')}, {_json_len('full_audio_languages')},
  CAST(CASE json_type(game, '$.tags') WHEN 'OBJECT' THEN len(json_keys(game, '$.tags'))
       WHEN 'ARRAY' THEN json_array_length(game, '$.tags') ELSE 0 END AS INTEGER),
  CAST((SELECT count(*) FROM s WHERE s.name_normalized = g.k AND g.k <> '') AS INTEGER),
  CAST((SELECT count(*) FROM r WHERE r.name_normalized = g.k AND g.k <> '') AS INTEGER)
FROM g
"""

EMBED_COVERAGE_SQL = f"""
SELECT count(*), count(*) FILTER (timeline > 0), count(*) FILTER (reviews > 0)
FROM ({DOCUMENT_ARRAY_SIZES_SQL}) AS t(_id, d, p, ge, c, su, fa, ta, timeline, reviews)
"""

ELEMENT_AGGREGATES_SQL = f"""
WITH {_GAMES_ONE}, priced AS (
  SELECT _id, game, coalesce({_sdbl("json_extract_string(game, '$.price')")}, 0.0) AS price FROM g
), elems AS (
  SELECT DISTINCT 'genre' AS kind, unnest({_json_list('genres')}) AS element, _id, price FROM priced
  UNION SELECT DISTINCT 'developer', unnest({_json_list('developers')}), _id, price FROM priced
  UNION SELECT DISTINCT 'tag', unnest(CASE json_type(game, '$.tags')
      WHEN 'OBJECT' THEN json_keys(game, '$.tags')
      WHEN 'ARRAY' THEN CAST(json_extract_string(game, '$.tags[*]') AS VARCHAR[])
      ELSE []::VARCHAR[] END), _id, price FROM priced
)
SELECT kind, element, count(*) AS games, avg(price) AS avg_price FROM elems
WHERE element IS NOT NULL GROUP BY kind, element
"""

DOCUMENT_RULE_VIOLATIONS_SQL = f"""
WITH {_GAMES_ONE}, f AS (
  SELECT _id, k, json_extract_string(game, '$.name') AS name,
    {_json_int_or_zero('required_age')} AS required_age,
    coalesce({_sdbl("json_extract_string(game, '$.price')")}, 0.0) AS price_usd,
    coalesce({_sint("json_extract_string(game, '$.discount')", 'INTEGER')}, 0) AS discount_pct,
    {_json_positive('metacritic_score')} AS meta_score, {_json_positive('user_score')} AS user_score
  FROM g
), v AS (
  SELECT CAST(_id AS VARCHAR) AS doc_id, unnest([
    CASE WHEN name IS NULL OR length(name) > 500 THEN 'name' END,
    CASE WHEN required_age NOT BETWEEN 0 AND 21 THEN 'required_age' END,
    CASE WHEN price_usd < 0 THEN 'price_usd' END,
    CASE WHEN discount_pct NOT BETWEEN 0 AND 100 THEN 'discount_pct' END,
    CASE WHEN meta_score > 100 OR user_score > 100 THEN 'steam_scores' END,
    CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.name_normalized = f.k AND f.k <> ''
                      AND (s.year IS NULL OR s.month IS NULL OR s.year NOT BETWEEN 2000 AND 2100
                           OR s.month NOT BETWEEN 1 AND 12)) THEN 'twitch_timeline' END,
    CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.name_normalized = f.k AND f.k <> ''
                      AND r.user_review NOT BETWEEN 0 AND 10) THEN 'metacritic' END
  ]) AS rule FROM f
), p AS ({PERIOD_DOCUMENTS_SQL})
SELECT 'games', doc_id, rule FROM v WHERE rule IS NOT NULL
UNION ALL
SELECT 'twitch_global', concat(_id.year, '-', _id.month), '_id' FROM p
WHERE _id.year NOT BETWEEN 2000 AND 2100 OR _id.month NOT BETWEEN 1 AND 12
"""

# Keyed JSON games, one per _id (lowest chunk), with their document title key ``k``.
GAMES_BY_ID_CTE = f"""
{_KEYED}, games AS (
  SELECT _id, {_doc_key("json_extract_string(game, '$.name')")} AS k FROM keyed
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY chunk_id) = 1
)"""
