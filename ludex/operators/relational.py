"""The relational model: typed hub, dimensions, bridges and facts.

Every builder is a lazy plan over the staged text tables. Facts attach series
and review rows to games by normalised title; because several games can share
a title key, both facts first reduce the source rows per (title key, fact key)
and only then fan out to the games, so the title join never multiplies rows it
would later throw away.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.dates import HUB_DATE_FORMATS, REVIEW_DATE_FORMATS, parse_date
from ludex.functions.lists import strip_brackets
from ludex.functions.numbers import leading_decimal, leading_int, score_or_null, strict_int
from ludex.functions.text import all_digits, blank_to_null, is_blank, relational_title_key
from ludex.operators.common import broadcast_if_small, first_per_key, join_splitting_hot_keys, union_all
from ludex.sources.staged import LANGUAGE_FIELDS, LIST_KINDS

# Names compare ignoring case and accents, as the model's unique name columns do.
NAME_COLLATION = "UNICODE_CI_AI"
# The relational splitter keeps only this many pieces of a comma list.
MAX_LIST_ITEMS = 100
# Platform names seeded into the platform table, with the flag column of each.
PLATFORMS = (("Windows", "windows"), ("Mac", "mac"), ("Linux", "linux"))

HUB_COLUMNS = (
    "app_id", "name", "name_normalized", "release_date", "required_age", "price_usd",
    "discount_pct", "dlc_count", "about", "header_image_url", "owners_min", "owners_max",
    "peak_ccu", "steam_meta_score", "steam_user_score", "steam_positive_reviews",
    "steam_negative_reviews", "achievements", "recommendations",
    "avg_playtime_forever_min", "median_playtime_forever_min",
)
SERIES_FACT_COLUMNS = (
    "app_id", "year", "month", "rank_in_month", "hours_watched", "hours_streamed",
    "peak_viewers", "peak_channels", "streamers", "avg_viewers", "avg_channels",
    "avg_viewer_ratio",
)
TOTALS_TABLE_COLUMNS = (
    "year", "month", "total_hours_watched", "total_avg_viewers", "total_peak_viewers",
    "total_streams", "total_avg_channels", "games_streamed", "viewer_ratio",
)
REVIEW_FACT_COLUMNS = ("app_id", "platform", "meta_score", "user_review", "summary", "mc_release_date")


# --------------------------------------------------------------------------- hub

def numeric_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue records whose app_id is only ASCII digits, with ``app_key`` as a number."""
    return (catalog.where(F.col("app_id").isNotNull() & all_digits(F.col("app_id")))
            .withColumn("app_key", F.col("app_id").try_cast("bigint"))
            .where(F.col("app_key").isNotNull()))


def owner_bounds_relational(c):
    """Text before the first ' - ' and after the last, trimmed; all digits gives the number."""
    def bound(text):
        t = F.trim(text)
        return F.when(all_digits(t), t.try_cast("bigint"))
    return bound(F.substring_index(c, " - ", 1)), bound(F.substring_index(c, " - ", -1))


def type_hub_columns(catalog: DataFrame) -> DataFrame:
    """Type the 40 staged strings into the 21 hub columns (no dedupe)."""
    c = F.col
    owners_min, owners_max = owner_bounds_relational(c("estimated_owners"))
    return catalog.select(
        c("row_no"),
        c("app_key").alias("app_id"),
        c("name"),
        relational_title_key(c("name")).alias("name_normalized"),
        parse_date(c("release_date"), HUB_DATE_FORMATS).alias("release_date"),
        leading_int(c("required_age"), "int").alias("required_age"),
        leading_decimal(c("price"), 8, 2).alias("price_usd"),
        leading_int(c("discount"), "int").alias("discount_pct"),
        leading_int(c("dlc_count"), "int").alias("dlc_count"),
        blank_to_null(c("about_the_game")).alias("about"),
        blank_to_null(c("header_image")).alias("header_image_url"),
        owners_min.alias("owners_min"),
        owners_max.alias("owners_max"),
        leading_int(c("peak_ccu"), "bigint").alias("peak_ccu"),
        score_or_null(leading_int(c("metacritic_score"), "int")).alias("steam_meta_score"),
        score_or_null(leading_int(c("user_score"), "int")).alias("steam_user_score"),
        leading_int(c("positive"), "bigint").alias("steam_positive_reviews"),
        leading_int(c("negative"), "bigint").alias("steam_negative_reviews"),
        leading_int(c("achievements"), "int").alias("achievements"),
        leading_int(c("recommendations"), "bigint").alias("recommendations"),
        leading_int(c("avg_playtime_forever"), "bigint").alias("avg_playtime_forever_min"),
        leading_int(c("median_playtime_forever"), "bigint").alias("median_playtime_forever_min"),
    )


def build_hub(catalog: DataFrame) -> DataFrame:
    """The ``game`` hub: one typed row per numeric app id, the lowest row_no winning."""
    typed = type_hub_columns(numeric_catalog(catalog))
    return first_per_key(typed, ["app_id"], ["row_no"]).select(*HUB_COLUMNS)


def hub_dropped_duplicates(catalog: DataFrame) -> DataFrame:
    """Records of a repeated numeric app id that lost to an earlier row_no."""
    num = numeric_catalog(catalog)
    kept = first_per_key(num.select("row_no", "app_key"), ["app_key"], ["row_no"])
    return (num.join(kept.select("row_no"), "row_no", "left_anti")
            .select(F.col("app_key").alias("app_id"), "row_no", F.lit("duplicate app_id").alias("reason")))


def hub_title_keys(hub: DataFrame) -> DataFrame:
    """(app_id, key) of hub games whose key can match: empty keys never match."""
    return hub.select("app_id", F.col("name_normalized").alias("title_key")).where(F.col("title_key") != "")


# ------------------------------------------------------------------ monthly totals

def period_totals_candidates(totals: DataFrame) -> DataFrame:
    """Typed totals rows with a numeric (year, month), before the month check and dedupe."""
    c = F.col
    return (totals.where(c("year").isNotNull() & c("month").isNotNull() & all_digits(c("year")) & all_digits(c("month")))
            .select(
                "row_no",
                c("year").try_cast("int").alias("year"),
                c("month").try_cast("int").alias("month"),
                leading_int(c("hours_watched")).alias("total_hours_watched"),
                leading_int(c("avg_viewers")).alias("total_avg_viewers"),
                leading_int(c("peak_viewers")).alias("total_peak_viewers"),
                leading_int(c("streams")).alias("total_streams"),
                leading_int(c("avg_channels")).alias("total_avg_channels"),
                leading_int(c("games_streamed")).alias("games_streamed"),
                leading_decimal(c("viewer_ratio"), 10, 2).alias("viewer_ratio"),
            ))


def valid_period_totals(totals: DataFrame) -> DataFrame:
    """Typed totals rows of a valid (year, month), before the dedupe."""
    return period_totals_candidates(totals).where(F.col("month").between(1, 12) & F.col("year").isNotNull())


def build_period_totals(totals: DataFrame) -> DataFrame:
    """``twitch_global_month``: one row per valid (year, month), the lowest row_no winning."""
    return first_per_key(valid_period_totals(totals), ["year", "month"], ["row_no"]).select(*TOTALS_TABLE_COLUMNS)


def period_totals_dropped(totals: DataFrame) -> DataFrame:
    """Totals rows left out of the table, with the reason."""
    valid = valid_period_totals(totals)
    kept = first_per_key(valid.select("row_no", "year", "month"), ["year", "month"], ["row_no"])
    bad = totals.join(valid.select("row_no"), "row_no", "left_anti").select(
        "row_no", F.lit("bad year or month").alias("reason"))
    repeated = valid.join(kept.select("row_no"), "row_no", "left_anti").select(
        "row_no", F.lit("repeated period").alias("reason"))
    return bad.unionByName(repeated)


_CHECKED_TOTALS: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def checked_totals(totals_table: DataFrame) -> DataFrame:
    """The totals table marked for broadcast after one size check per table object.

    The table holds one row per calendar month, so it stays small at any data
    size; the check guards against a malformed input all the same.
    """
    checked = _CHECKED_TOTALS.get(totals_table)
    if checked is None:
        checked = broadcast_if_small(totals_table)
        _CHECKED_TOTALS[totals_table] = checked
    return checked


def period_keys(totals_table: DataFrame) -> DataFrame:
    """The (year, month) pairs of the totals table, for a broadcast semi join."""
    return checked_totals(totals_table).select("year", "month")


# ------------------------------------------------------------------ series fact

def typed_series_for_fact(series: DataFrame) -> DataFrame:
    """Series rows typed the relational way: leading digit runs, 0 when none."""
    c = F.col
    return series.select(
        "row_no",
        relational_title_key(c("game")).alias("title_key"),
        leading_int(c("year"), "int").alias("year"),
        leading_int(c("month"), "int").alias("month"),
        leading_int(c("rank_in_month"), "int").alias("rank_in_month"),
        *[leading_int(c(n)).alias(n) for n in (
            "hours_watched", "hours_streamed", "peak_viewers", "peak_channels",
            "streamers", "avg_viewers", "avg_channels")],
        leading_decimal(c("avg_viewer_ratio"), 10, 2).alias("avg_viewer_ratio"),
    )


def matchable_series(series: DataFrame, totals_table: DataFrame) -> DataFrame:
    """Typed series rows with a non-empty key and a month present in the totals."""
    typed = typed_series_for_fact(series).where(F.col("title_key") != "")
    return typed.join(period_keys(totals_table), ["year", "month"], "left_semi")


def monthly_series_by_title(series: DataFrame, totals_table: DataFrame) -> DataFrame:
    """The series row that counts for each (title key, year, month): the one with the lowest row_no."""
    return first_per_key(matchable_series(series, totals_table), ["title_key", "year", "month"], ["row_no"])


def build_series_fact(series: DataFrame, hub: DataFrame, totals_table: DataFrame,
                      hot_title_keys: list | None = None) -> DataFrame:
    """``twitch_month``: one row per (app_id, year, month), lowest matched row_no winning.

    Rows are reduced per (title key, year, month) before the title join: every
    game with a key receives exactly that key's rows, so the winner is the same
    and the join emits only rows that are kept. ``hot_title_keys`` (keys shared
    by many games, such as a placeholder title) join map-side against a
    broadcast of their few series rows instead of meeting in one partition.
    """
    winners = monthly_series_by_title(series, totals_table)
    joined = join_splitting_hot_keys(hub_title_keys(hub), winners, "title_key", hot_title_keys or [])
    return joined.select(*SERIES_FACT_COLUMNS)


def series_fact_dropped(series: DataFrame, hub: DataFrame, totals_table: DataFrame) -> DataFrame:
    """Series rows that reach no fact row, with the first reason that applies."""
    keys = hub_title_keys(hub).select("title_key").distinct().withColumn("matched", F.lit(True))
    periods = period_keys(totals_table).distinct().withColumn("in_totals", F.lit(True))
    rows = (typed_series_for_fact(series).select("row_no", "title_key", "year", "month")
            .join(keys, "title_key", "left").join(periods, ["year", "month"], "left"))
    kept = rows.where("matched AND in_totals").groupBy("title_key", "year", "month").agg(F.min("row_no").alias("row_no"))
    reason = (F.when(F.col("matched").isNull(), "unmatched title")
              .when(F.col("in_totals").isNull(), "month not in totals").otherwise("repeated month"))
    return rows.join(kept.select("row_no"), "row_no", "left_anti").select("row_no", reason.alias("reason"))


# ------------------------------------------------------------------ review fact

def typed_reviews_for_fact(reviews: DataFrame) -> DataFrame:
    c = F.col
    ur = F.trim(c("user_review"))
    return reviews.select(
        "row_no",
        relational_title_key(c("name")).alias("title_key"),
        F.trim(c("platform")).alias("platform"),
        strict_int(c("meta_score"), "int").alias("meta_score"),
        F.when(~F.coalesce(F.lower(ur).isin("", "tbd", "nan"), F.lit(True))
               & ur.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
               ur.try_cast("decimal(3,1)")).alias("user_review"),
        F.when(~is_blank(c("summary")), c("summary")).alias("summary"),
        parse_date(c("release_date"), REVIEW_DATE_FORMATS).alias("mc_release_date"),
    )


def build_review_fact(reviews: DataFrame, hub: DataFrame, hot_title_keys: list | None = None) -> DataFrame:
    """``metacritic_entry``: one row per (app_id, trimmed platform), lowest row_no winning."""
    typed = typed_reviews_for_fact(reviews).where(F.col("title_key") != "")
    winners = first_per_key(typed, ["title_key", "platform"], ["row_no"])
    joined = join_splitting_hot_keys(hub_title_keys(hub), winners, "title_key", hot_title_keys or [])
    return joined.select(*REVIEW_FACT_COLUMNS)


def review_fact_dropped(reviews: DataFrame, hub: DataFrame) -> DataFrame:
    """Review rows that reach no fact row, with the first reason that applies."""
    keys = hub_title_keys(hub).select("title_key").distinct().withColumn("matched", F.lit(True))
    rows = typed_reviews_for_fact(reviews).select("row_no", "title_key", "platform").join(keys, "title_key", "left")
    kept = rows.where("matched").groupBy("title_key", "platform").agg(F.min("row_no").alias("row_no"))
    reason = F.when(F.col("matched").isNull(), "unmatched title").otherwise("repeated platform")
    return rows.join(kept.select("row_no"), "row_no", "left_anti").select("row_no", reason.alias("reason"))


# ------------------------------------------------------------ list dimensions

def explode_list(df: DataFrame, keep: list[str], col: str, max_items: int | None = None,
                 sep: str = ",") -> DataFrame:
    """One row per piece of a separated list with its 1-based position.

    Pieces are trimmed of spaces and may be empty; positions past ``max_items``,
    if given, are dropped. A single ``posexplode`` replaces a join against a number table.
    """
    pieces = F.split(F.col(col), sep)
    if max_items is not None:
        pieces = F.slice(pieces, 1, max_items)
    return (df.select(*keep, F.posexplode(pieces).alias("_pos", "_piece"))
            .select(*keep, (F.col("_pos") + 1).alias("pos"), F.trim("_piece").alias("item")))


def list_items(catalog: DataFrame, keep: list[str], max_items: int | None = None) -> DataFrame:
    """(kind, *keep, item) for every non-empty piece of the five comma-list fields."""
    frames = []
    for kind, field in LIST_KINDS:
        exploded = explode_list(catalog.where(F.col(field).isNotNull()), keep, field, max_items)
        frames.append(exploded.where(F.col("item") != "").select(F.lit(kind).alias("kind"), *keep, "item"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def items_past_limit(catalog: DataFrame, max_items: int) -> DataFrame:
    """(field, row_no, pos, item) for the list items that a limit of ``max_items`` per field drops."""
    frames = []
    for _, field in (*LIST_KINDS, *LANGUAGE_FIELDS):
        long = catalog.where(F.size(F.split(F.col(field), ",")) > max_items)
        frames.append(explode_list(long, ["row_no"], field).where((F.col("pos") > max_items) & (F.col("item") != ""))
                      .select(F.lit(field).alias("field"), "row_no", "pos", "item"))
    return union_all(frames)


def name_key(c):
    """The comparison key of a dimension name: equal ignoring case and accents."""
    return F.collate(c, NAME_COLLATION)


def dimension_from_items(items: DataFrame, group: list[str]) -> DataFrame:
    """Distinct items per ``group`` under the name collation, named by the binary-smallest spelling.

    Returns ``group + [name, id]``; ``id`` is a positive surrogate key, assigned
    after sorting by name so that equal inputs give equal ids. Lookups compare
    ``name_key(name)``, which equals the key of every spelling in the item.
    """
    dim = (items.groupBy(*group, name_key(F.col("item")).alias("name_key"))
           .agg(F.min("item").alias("name")))
    return (dim.drop("name_key").orderBy(*group, "name")
            .withColumn("id", F.monotonically_increasing_id() + 1))


def build_list_dimensions(catalog: DataFrame, max_items: int | None = None) -> DataFrame:
    """Developer, publisher, genre, category and tag dimensions over all records."""
    return dimension_from_items(list_items(catalog, [], max_items), ["kind"])


def build_list_bridges(catalog: DataFrame, dimensions: DataFrame, max_items: int | None = None) -> DataFrame:
    """(kind, app_id, name, id): each numeric-id game linked to its dimension items once."""
    return bridges_from_items(list_items(numeric_catalog(catalog), ["app_key"], max_items), dimensions)


def bridges_from_items(items: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Bridges from (kind, app_key, item) rows of numeric-id records and the dimensions."""
    pairs = (items.select("kind", F.col("app_key").alias("app_id"), name_key(F.col("item")).alias("name_key"))
             .distinct())
    dims = dimensions.select("kind", name_key(F.col("name")).alias("name_key"), "name", "id")
    return pairs.join(dims, ["kind", "name_key"]).select(
        "kind", "app_id", "name", "id")


def language_items(catalog: DataFrame, keep: list[str], max_items: int | None = None) -> DataFrame:
    """(role, *keep, item) from both language fields: brackets and quotes deleted, then split."""
    frames = []
    for role, field in LANGUAGE_FIELDS:
        src = catalog.where(~is_blank(F.col(field)) & (F.col(field) != "[]"))
        src = src.withColumn("_langs", strip_brackets(F.col(field)))
        exploded = explode_list(src, keep, "_langs", max_items)
        frames.append(exploded.where(F.col("item") != "").select(F.lit(role).alias("role"), *keep, "item"))
    return frames[0].unionByName(frames[1])


def build_language_dimension(catalog: DataFrame, max_items: int | None = None) -> DataFrame:
    """One language dimension over both language fields of all records."""
    return dimension_from_items(language_items(catalog, [], max_items), [])


def build_language_roles(catalog: DataFrame, languages: DataFrame, max_items: int | None = None) -> DataFrame:
    """(app_id, language, role, language_id) per distinct game, language and role."""
    pairs = (language_items(numeric_catalog(catalog), ["app_key"], max_items)
             .select(F.col("app_key").alias("app_id"), "role", name_key(F.col("item")).alias("name_key"))
             .distinct())
    dims = languages.select(name_key(F.col("name")).alias("name_key"), "name", "id")
    return pairs.join(dims, "name_key").select(
        "app_id", F.col("name").alias("language"), "role", F.col("id").alias("language_id"))


def flag_set(c):
    """A platform flag is set only when its text equals 'true' ignoring case."""
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def build_game_platforms(catalog: DataFrame) -> DataFrame:
    """(app_id, platform_name) for every flag set in any record of the app id."""
    num = numeric_catalog(catalog)
    names = F.array(*[F.when(flag_set(F.col(col)), F.lit(name)) for name, col in PLATFORMS])
    return (num.select(F.col("app_key").alias("app_id"), F.explode(names).alias("platform_name"))
            .where(F.col("platform_name").isNotNull())
            .distinct())


def platform_table(spark) -> DataFrame:
    """The seeded platform table."""
    values = ", ".join(f"('{name}')" for name, _ in PLATFORMS)
    return spark.sql(f"SELECT * FROM VALUES {values} AS platform(platform_name)")
