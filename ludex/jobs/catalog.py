"""Field-parsing jobs over the catalogue: dates, owner ranges, counters and lists, per staged row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import CATALOG_DATE_FORMATS, parse_date
from ludex.functions.lists import parse_list_literal, split_list, strip_brackets
from ludex.functions.numbers import leading_int, strict_int
from ludex.functions.text import all_digits, strip
from ludex.operators.documents import owner_bounds_document
from ludex.operators.history import extend_history
from ludex.operators.relational import owner_bounds_relational
from ludex.session import output_dir
from ludex.sources.staged import Sources, table_path
from ludex.sources.tables import VersionedTable

# Counter fields compared under the lenient and the strict number rules.
COUNTER_FIELDS = ("peak_ccu", "dlc_count", "positive", "negative", "achievements", "recommendations")


def release_date_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release dates read by the four accepted formats; anything else null."""
    catalog = Sources(spark, source_dir).catalog_rows
    return catalog.select("row_no", parse_date(F.trim("release_date"), CATALOG_DATE_FORMATS).alias("release_date"))


def game_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The states each game's catalogue record has had, with its prices and reach.

    The history is stored with all hub columns. Later runs extend it by the
    records that have arrived since; a replaced table starts a new one.
    """
    out = output_dir(spark, "game_change_history", source_dir, [table_path(source_dir, "catalog_rows")])
    history = VersionedTable(spark, out)
    history.commit(extend_history(history.current(), Sources(spark, source_dir).catalog_rows))
    return history.current().select("app_id", "version", "from_row_no", "to_row_no", "price_usd", "owners_min", "owners_max",
                                    "peak_ccu", "changed")


def owner_bounds_strict(c):
    """Exactly two pieces at ' - ', each all digits after stripping; else both null."""
    parts = F.split(c, " - ")
    lo, hi = strip(F.try_element_at(parts, F.lit(1))), strip(F.try_element_at(parts, F.lit(2)))
    ok = (F.size(parts) == 2) & all_digits(lo) & all_digits(hi)
    return F.when(ok, lo.try_cast("bigint")), F.when(ok, hi.try_cast("bigint"))


def owner_range_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner range bounds under the relational, document and strict rules."""
    catalog = Sources(spark, source_dir).catalog_rows
    c = F.col("estimated_owners")
    rel_min, rel_max = owner_bounds_relational(c)
    docb = owner_bounds_document(c)
    s_min, s_max = owner_bounds_strict(c)
    return catalog.select("row_no", rel_min.alias("rel_min"), rel_max.alias("rel_max"),
                          docb["min"].alias("doc_min"), docb["max"].alias("doc_max"),
                          s_min.alias("strict_min"), s_max.alias("strict_max"))


def lenient_number_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counters read leniently (leading digits, junk as 0) and strictly (whole value or null)."""
    catalog = Sources(spark, source_dir).catalog_rows
    pairs = F.array(*[F.struct(F.lit(f).alias("column_name"), leading_int(F.col(f)).alias("lenient"),
                               strict_int(F.col(f)).alias("strict")) for f in COUNTER_FIELDS])
    return catalog.select("row_no", F.explode(pairs).alias("p")).select("row_no", "p.*")


def list_field_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language lists in strip and literal modes, and the developers comma list."""
    catalog = Sources(spark, source_dir).catalog_rows
    langs = F.col("supported_languages")
    return catalog.select(
        "row_no",
        split_list(strip_brackets(langs), trim="python").alias("languages_strip"),
        parse_list_literal(langs, "literal").alias("languages_literal"),
        split_list(F.col("developers"), trim="python").alias("developers"))


# ----------------------------------------------------------------- SQL (DuckDB)

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _lenient(c: str) -> str:
    x = f"regexp_extract(coalesce({c}, ''), '^ *([0-9]+)', 1)"
    return f"CASE WHEN {x} = '' THEN 0 ELSE try_cast({x} AS BIGINT) END"


def _strict(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"


LENIENT_NUMBER_CASTS_SQL = "\nUNION ALL\n".join(
    f"SELECT row_no, '{f}' AS column_name, {_lenient(f)} AS lenient, {_strict(f)} AS strict FROM catalog_rows"
    for f in COUNTER_FIELDS)

RELEASE_DATE_PARSING_SQL = """
SELECT row_no, coalesce(try_strptime(trim(release_date), '%b %-d, %Y'), try_strptime(trim(release_date), '%-d %b, %Y'),
  try_strptime(trim(release_date), '%B %-d, %Y'), try_strptime(trim(release_date), '%Y-%m-%d'))::DATE
FROM catalog_rows
"""

OWNER_RANGE_MODES_SQL = f"""
WITH o AS (SELECT row_no, estimated_owners AS t, string_split(estimated_owners, ' - ') AS p FROM catalog_rows)
SELECT row_no,
  CASE WHEN regexp_full_match(trim(p[1]), '[0-9]+') THEN try_cast(trim(p[1]) AS BIGINT) END,
  CASE WHEN regexp_full_match(trim(p[-1]), '[0-9]+') THEN try_cast(trim(p[-1]) AS BIGINT) END,
  CASE WHEN coalesce(t, '') = '' THEN 0 WHEN regexp_full_match(p[1], '[0-9]+') THEN try_cast(p[1] AS BIGINT) END,
  CASE WHEN coalesce(t, '') = '' THEN 0 WHEN len(p) >= 2 AND regexp_full_match(p[2], '[0-9]+')
       THEN try_cast(p[2] AS BIGINT) END,
  CASE WHEN len(p) = 2 AND regexp_full_match(trim(p[1], {_WS}), '[0-9]+')
            AND regexp_full_match(trim(p[2], {_WS}), '[0-9]+') THEN try_cast(trim(p[1], {_WS}) AS BIGINT) END,
  CASE WHEN len(p) = 2 AND regexp_full_match(trim(p[1], {_WS}), '[0-9]+')
            AND regexp_full_match(trim(p[2], {_WS}), '[0-9]+') THEN try_cast(trim(p[2], {_WS}) AS BIGINT) END
FROM o
"""
