"""Profiling jobs: per-source column profiles, file statistics and title-key overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import profile as prof
from ludex.operators.common import union_all
from ludex.sources.staged import CATALOG_COLUMNS, REVIEW_COLUMNS, SERIES_COLUMNS, TOTALS_COLUMNS, Sources

STAGED_SOURCES = ("catalog_rows", "stream_months", "stream_totals", "critic_reviews")


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type, missing count and shortened first sample of every staged column."""
    src = Sources(spark, source_dir)
    return union_all([prof.column_profile(src.table(t), t) for t in STAGED_SOURCES])


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each staged source table."""
    src = Sources(spark, source_dir)
    return union_all([src.table(t).agg(F.count("*").alias("n")).select(F.lit(t).alias("table_name"), "n")
                      for t in STAGED_SOURCES])


def source_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and data lines of every delivered file."""
    return prof.file_stats(Sources(spark, source_dir).raw_lines)


def encoding_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first candidate encoding that decodes each delivered file."""
    return prof.detect_encoding(Sources(spark, source_dir).raw_lines)


def _sources(spark: SparkSession, source_dir: str):
    src = Sources(spark, source_dir)
    return prof.title_sources(src.catalog_rows, src.stream_months, src.critic_reviews)


def distinct_title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct raw titles and non-empty title keys per source."""
    return prof.distinct_title_counts(_sources(spark, source_dir))


def title_key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys per source and the catalogue's two- and three-way overlaps."""
    return prof.key_overlap(prof.key_membership(_sources(spark, source_dir)))


def common_title_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every title key the catalogue shares with series, reviews or both."""
    return prof.common_keys(prof.key_membership(_sources(spark, source_dir)))


def sample_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fifteen shared title keys per pair, alphabetically."""
    return prof.sample_matches(prof.key_membership(_sources(spark, source_dir)), 15)


def top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent review platforms and catalogue genre lists."""
    src = Sources(spark, source_dir)
    return prof.top_values(src.critic_reviews, "platform", "critic_reviews.platform").unionByName(
        prof.top_values(src.catalog_rows, "genres", "catalog_rows.genres"))


def period_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last (year, month) in the monthly series and in the totals."""
    src = Sources(spark, source_dir)
    return prof.period_extremes(src.stream_months, "stream_months").unionByName(
        prof.period_extremes(src.stream_totals, "stream_totals"))


# ----------------------------------------------------------------- SQL (DuckDB)

def _doc_key(c: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(lower(coalesce({c}, '')), '[™®©]', '', 'g'), "
            f"'[^a-z0-9]+', ' ', 'g'))")


_TITLES = f"""
titles AS (
  SELECT 'catalog' AS source, name AS title FROM catalog_rows
  UNION ALL SELECT 'series', game FROM stream_months
  UNION ALL SELECT 'reviews', name FROM critic_reviews
), keys AS (
  SELECT DISTINCT source, {_doc_key('title')} AS k FROM titles WHERE {_doc_key('title')} <> ''
), member AS (
  SELECT k, bool_or(source = 'catalog') AS c, bool_or(source = 'series') AS s, bool_or(source = 'reviews') AS r
  FROM keys GROUP BY k
)"""

DISTINCT_TITLE_KEYS_SQL = f"""
WITH {_TITLES}
SELECT source, count(DISTINCT nullif(title, '')) AS distinct_raw,
  count(DISTINCT nullif({_doc_key('title')}, '')) AS distinct_keys
FROM titles GROUP BY source
"""

TITLE_KEY_OVERLAP_SQL = f"""
WITH {_TITLES}, n AS (
  SELECT count(*) FILTER (c) AS c, count(*) FILTER (s) AS s, count(*) FILTER (r) AS r,
    count(*) FILTER (c AND s) AS cs, count(*) FILTER (c AND r) AS cr, count(*) FILTER (c AND s AND r) AS csr
  FROM member
)
SELECT 'distinct', 'catalog', c, NULL::DOUBLE FROM n
UNION ALL SELECT 'distinct', 'series', s, NULL FROM n
UNION ALL SELECT 'distinct', 'reviews', r, NULL FROM n
UNION ALL SELECT 'overlap', 'catalog+series', cs, 100.0 * cs / greatest(s, 1) FROM n
UNION ALL SELECT 'overlap', 'catalog+reviews', cr, 100.0 * cr / greatest(r, 1) FROM n
UNION ALL SELECT 'overlap', 'catalog+series+reviews', csr, NULL FROM n
"""

COMMON_TITLE_KEYS_SQL = f"""
WITH {_TITLES}
SELECT 'catalog+series' AS pair, k FROM member WHERE c AND s
UNION ALL SELECT 'catalog+reviews', k FROM member WHERE c AND r
UNION ALL SELECT 'catalog+series+reviews', k FROM member WHERE c AND s AND r
"""

SAMPLE_MATCHES_SQL = f"""
WITH {_TITLES}, pairs AS (
  SELECT 'catalog+series' AS pair, k FROM member WHERE c AND s
  UNION ALL SELECT 'catalog+reviews', k FROM member WHERE c AND r
)
SELECT pair, CAST(pos AS INTEGER), k FROM (
  SELECT pair, k, row_number() OVER (PARTITION BY pair ORDER BY k COLLATE "C") AS pos FROM pairs
) WHERE pos <= 15
"""

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

TOP_VALUES_SQL = f"""
WITH v AS (
  SELECT 'critic_reviews.platform' AS column_name, trim(platform, {_WS}) AS value FROM critic_reviews
  UNION ALL SELECT 'catalog_rows.genres', trim(genres, {_WS}) FROM catalog_rows
), c AS (
  SELECT column_name, value, count(*) AS n FROM v WHERE value <> '' GROUP BY ALL
)
SELECT column_name, CAST(rank AS INTEGER), value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") AS rank FROM c
) WHERE rank <= 10
"""

PERIOD_RANGE_SQL = f"""
WITH p AS (
  SELECT 'stream_months' AS source, year, month FROM stream_months
  UNION ALL SELECT 'stream_totals', year, month FROM stream_totals
), t AS (
  SELECT source,
    CASE WHEN regexp_full_match(trim(year, {_WS}), '[+-]?[0-9]+') THEN try_cast(trim(year, {_WS}) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(trim(month, {_WS}), '[+-]?[0-9]+') THEN try_cast(trim(month, {_WS}) AS INTEGER) END AS m
  FROM p
)
SELECT source, min({{'y': y, 'm': m}}).y, min({{'y': y, 'm': m}}).m, max({{'y': y, 'm': m}}).y,
  max({{'y': y, 'm': m}}).m
FROM t WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY source
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'catalog_rows', count(*) FROM catalog_rows
UNION ALL SELECT 'stream_months', count(*) FROM stream_months
UNION ALL SELECT 'stream_totals', count(*) FROM stream_totals
UNION ALL SELECT 'critic_reviews', count(*) FROM critic_reviews
"""

SOURCE_FILE_STATS_SQL = """
SELECT file_name, sum(octet_length(line) + 1) AS bytes, count(*) - 1 AS data_lines
FROM raw_lines GROUP BY file_name
"""


def _column_profile_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = []
    for i, col in enumerate(columns):
        parts.append(f"""SELECT '{table}' AS table_name, '{col}' AS column_name, {i + 1} AS position,
  'string' AS data_type, count(*) FILTER (coalesce({col}, '') = '') AS missing,
  arg_min({col}, row_no) FILTER (coalesce({col}, '') <> '') AS s FROM {table}""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, position, data_type, missing,
  CASE WHEN length(s) > 60 THEN left(s, 57) || '...' ELSE s END AS sample
FROM (
{_column_profile_sql('catalog_rows', CATALOG_COLUMNS)}
UNION ALL
{_column_profile_sql('stream_months', SERIES_COLUMNS)}
UNION ALL
{_column_profile_sql('stream_totals', TOTALS_COLUMNS)}
UNION ALL
{_column_profile_sql('critic_reviews', REVIEW_COLUMNS)}
)
"""
