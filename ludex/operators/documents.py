"""The document model: cleaned rows, per-game documents and their embedded arrays.

Documents are nested rows: structs for grouped scalars and arrays of structs
for embedded child rows. Children are aggregated per title key before they are
joined to games, so a game's timeline and reviews never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.lists import json_array, json_length, keys_or_array
from ludex.functions.numbers import parse_review_score, strict_double, strict_int
from ludex.functions.text import all_digits, strip, stripped_or_null, title_key
from ludex.operators.common import first_per_key, join_splitting_hot_keys
from ludex.sources.scratch import write_and_reread

# Every field a catalogue JSON game may carry that the document builder reads.
# All are read as text first: nested arrays and objects arrive as JSON text and
# numbers as their literal, so each field can be typed by its own rule.
GAME_FIELDS = (
    "name", "release_date", "estimated_owners", "about_the_game", "header_image", "price",
    "discount", "required_age", "dlc_count", "peak_ccu", "windows", "mac", "linux",
    "metacritic_score", "user_score", "positive", "negative", "achievements",
    "recommendations", "average_playtime_forever", "median_playtime_forever", "developers",
    "publishers", "genres", "categories", "supported_languages", "full_audio_languages", "tags",
)
GAME_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in GAME_FIELDS)
FLAG_SCHEMA = "windows boolean, mac boolean, linux boolean"
# List fields of a games document and the JSON field each comes from.
DOC_LIST_FIELDS = (
    ("developers", "developers"), ("publishers", "publishers"), ("genres", "genres"),
    ("categories", "categories"), ("supported", "supported_languages"),
    ("full_audio", "full_audio_languages"),
)
SERIES_COUNTERS = ("hours_watched", "hours_streamed", "peak_viewers", "peak_channels",
                   "streamers", "avg_viewers", "avg_channels")
TIMELINE_FIELDS = ("year", "month", "rank") + SERIES_COUNTERS + ("avg_viewer_ratio",)
REVIEW_ELEMENT_FIELDS = ("platform", "meta_score", "user_review", "summary", "release_date")


# ------------------------------------------------------------ cleaned rows

def clean_series_rows(series: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Monthly series rows typed for documents: whole-value integers, the document title key.

    ``extra`` names staged columns to carry along unchanged (such as ``loaded_at``).
    """
    c = F.col
    ratio = strip(c("avg_viewer_ratio"))
    return series.where(strip(c("game")) != "").select(
        "row_no", *extra,
        strip(c("game")).alias("game"),
        title_key(c("game")).alias("name_normalized"),
        strict_int(c("year"), "int").alias("year"),
        strict_int(c("month"), "int").alias("month"),
        strict_int(c("rank_in_month"), "int").alias("rank"),
        *[strict_int(c(n), "bigint").alias(n) for n in SERIES_COUNTERS],
        F.when(F.coalesce(ratio, F.lit("")) == "", F.lit(0.0)).otherwise(strict_double(ratio))
        .alias("avg_viewer_ratio"),
    )


def clean_review_rows(reviews: DataFrame) -> DataFrame:
    """Critic reviews typed for documents; text stripped, dates left as text."""
    c = F.col
    return reviews.where(strip(c("name")) != "").select(
        "row_no",
        strip(c("name")).alias("name"),
        title_key(c("name")).alias("name_normalized"),
        F.coalesce(strip(c("platform")), F.lit("")).alias("platform"),
        stripped_or_null(c("release_date")).alias("release_date"),
        stripped_or_null(c("summary")).alias("summary"),
        strict_int(c("meta_score"), "int").alias("meta_score"),
        parse_review_score(c("user_review")).alias("user_review"),
    )


def build_period_documents(totals: DataFrame) -> DataFrame:
    """Totals documents keyed by ``_id = {year, month}``; no range check, measures default to 0."""
    c = F.col
    ratio = strip(c("viewer_ratio"))

    def measure(name, dtype):
        return F.coalesce(strict_int(c(name), dtype), F.lit(0).cast(dtype))

    typed = totals.select(
        "row_no",
        strict_int(c("year"), "int").alias("year"),
        strict_int(c("month"), "int").alias("month"),
        measure("hours_watched", "bigint").alias("total_hours_watched"),
        measure("avg_viewers", "int").alias("total_avg_viewers"),
        measure("peak_viewers", "int").alias("total_peak_viewers"),
        measure("streams", "bigint").alias("total_streams"),
        measure("avg_channels", "int").alias("total_avg_channels"),
        measure("games_streamed", "int").alias("games_streamed"),
        F.when(F.coalesce(ratio, F.lit("")) == "", F.lit(0.0)).otherwise(strict_double(ratio))
        .alias("viewer_ratio"),
    ).where(c("year").isNotNull() & c("month").isNotNull())
    kept = first_per_key(typed, ["year", "month"], ["row_no"])
    return kept.select(
        F.struct("year", "month").alias("_id"),
        "total_hours_watched", "total_avg_viewers", "total_peak_viewers", "total_streams",
        "total_avg_channels", "games_streamed", "viewer_ratio",
    )


# ------------------------------------------------------------ catalogue JSON

def explode_keyed_objects(objects: DataFrame) -> DataFrame:
    """(chunk_id, _id, game) per integer key of each chunk's JSON object; other keys dropped.

    ``game`` is the game's object as JSON text. A key present in several chunks
    gives one row per chunk.
    """
    entries = objects.select("chunk_id", F.explode(F.from_json("body", "map<string,string>")).alias("key", "game"))
    return (entries.where(all_digits(F.col("key")))
            .select("chunk_id", F.col("key").try_cast("bigint").alias("_id"), "game")
            .where(F.col("_id").isNotNull()))


def with_game_fields(games: DataFrame) -> DataFrame:
    """Add ``g`` (every game field as text) and ``flags`` (the platform flags as JSON booleans)."""
    return games.withColumn("g", F.from_json("game", GAME_TEXT_SCHEMA)).withColumn(
        "flags", F.from_json("game", FLAG_SCHEMA))


def keyed_games(objects: DataFrame) -> DataFrame:
    """The keyed_json_games rows: chunk_id, _id, name, name_normalized, n_fields, plus parsed fields."""
    games = with_game_fields(explode_keyed_objects(objects))
    return games.select(
        "chunk_id", "_id",
        F.col("g.name").alias("name"),
        title_key(F.col("g.name")).alias("name_normalized"),
        F.size(F.json_object_keys("game")).alias("n_fields"),
        "game", "g", "flags",
    )


def games_one_per_id(keyed: DataFrame) -> DataFrame:
    """One game per _id: the occurrence from the lowest chunk_id."""
    return first_per_key(keyed, ["_id"], ["chunk_id"])


def _int_or_zero(c: Column) -> Column:
    return F.coalesce(c.try_cast("int"), F.lit(0))


def scalar_field_map(g: Column) -> dict[str, Column]:
    """Typed scalar document fields from the text fields of a game, by output name."""
    def positive_or_null(c):
        v = c.try_cast("int")
        return F.when(v > 0, v)

    def null_if_empty(c):
        return F.when(c != F.lit(""), c)

    return {
        "price_usd": F.coalesce(strict_double(g["price"]), F.lit(0.0)),
        "discount_pct": F.coalesce(strict_int(g["discount"], "int"), F.lit(0)),
        "required_age": _int_or_zero(g["required_age"]),
        "dlc_count": _int_or_zero(g["dlc_count"]),
        "peak_ccu": _int_or_zero(g["peak_ccu"]),
        "achievements": _int_or_zero(g["achievements"]),
        "recommendations": _int_or_zero(g["recommendations"]),
        "positive_reviews": _int_or_zero(g["positive"]),
        "negative_reviews": _int_or_zero(g["negative"]),
        "avg_forever": _int_or_zero(g["average_playtime_forever"]),
        "median_forever": _int_or_zero(g["median_playtime_forever"]),
        "meta_score": positive_or_null(g["metacritic_score"]),
        "user_score": positive_or_null(g["user_score"]),
        "about": null_if_empty(g["about_the_game"]),
        "header_image_url": null_if_empty(g["header_image"]),
    }


def list_field_map(g: Column) -> dict[str, Column]:
    """The document's list fields by output name; a missing or non-array field becomes ``[]``."""
    out = {dst: json_array(g[src]) for dst, src in DOC_LIST_FIELDS}
    out["tags"] = keys_or_array(g["tags"])
    return out


def platform_flags(g: Column, flags: Column) -> list[Column]:
    """True only for the JSON boolean true or the string 'True'; never null."""
    return [F.coalesce(flags[p], F.lit(False)) | F.coalesce(g[p] == F.lit("True"), F.lit(False))
            for p in ("windows", "mac", "linux")]


def owner_bounds_document(c: Column) -> Column:
    """Owner range the document way: null or '' gives (0, 0); otherwise split at ' - '."""
    parts = F.split(c, " - ")

    def whole(x):
        return F.when(all_digits(x), x.try_cast("bigint"))

    missing = F.coalesce(c == F.lit(""), F.lit(True))
    return F.when(missing, F.struct(F.lit(0).cast("bigint").alias("min"), F.lit(0).cast("bigint").alias("max"))) \
        .otherwise(F.struct(whole(F.try_element_at(parts, F.lit(1))).alias("min"),
                            whole(F.try_element_at(parts, F.lit(2))).alias("max")))


def array_lengths(g: Column) -> list[Column]:
    """Lengths of the list fields as the JSON has them; 0 if absent or not a list."""
    return [F.coalesce(F.json_array_length(g[src]), F.lit(0)).alias(dst) for dst, src in DOC_LIST_FIELDS] + [
        json_length(g["tags"]).alias("tags")]


# ------------------------------------------------------------ embedded arrays

def timeline_by_key(series_clean: DataFrame) -> DataFrame:
    """(name_normalized, twitch_timeline): every series row of a non-empty key, sorted by period."""
    rows = series_clean.where(F.col("name_normalized") != "")
    element = F.struct(F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("row_no").alias("_r"),
                       *[F.col(f) for f in TIMELINE_FIELDS])
    agg = rows.groupBy("name_normalized").agg(F.array_sort(F.collect_list(element)).alias("_t"))
    return agg.select("name_normalized", F.transform(
        "_t", lambda e: F.struct(*[e[f].alias(f) for f in TIMELINE_FIELDS])).alias("twitch_timeline"))


def reviews_by_key(reviews_clean: DataFrame) -> DataFrame:
    """(name_normalized, metacritic): every review row of a non-empty key, ordered by row_no."""
    rows = reviews_clean.where(F.col("name_normalized") != "")
    element = F.struct(F.col("row_no").alias("_r"), *[F.col(f) for f in REVIEW_ELEMENT_FIELDS])
    agg = rows.groupBy("name_normalized").agg(F.array_sort(F.collect_list(element)).alias("_m"))
    return agg.select("name_normalized", F.transform(
        "_m", lambda e: F.struct(*[e[f].alias(f) for f in REVIEW_ELEMENT_FIELDS])).alias("metacritic"))


def empty_array_like(col: str, df: DataFrame) -> Column:
    return F.coalesce(F.col(col), F.array().cast(df.schema[col].dataType))


def side_by_side(first: DataFrame, second: DataFrame) -> DataFrame:
    """What both frames hold for each title key, in one row."""
    return first.join(second, "name_normalized", "full_outer")


def embed(games: DataFrame, children: DataFrame, hot_title_keys: list | None = None) -> DataFrame:
    """Left-nest the child arrays of each title key into the games; no match gives ``[]``.

    ``hot_title_keys`` (keys shared by many games) join map-side against a
    broadcast of their arrays instead of meeting in one partition. Without them
    the arrays are written first: a join can split the games of a crowded title
    at run time only where both its sides come straight from a shuffle. For the
    same reason several arrays are put side by side and joined at once, as a
    second join would take the games as the first one left them.
    """
    if hot_title_keys is None:
        children = write_and_reread(children)
    joined = join_splitting_hot_keys(games, children, "name_normalized", hot_title_keys or [], how="left")
    return joined.withColumns({name: empty_array_like(name, joined) for name in children.columns if name != "name_normalized"})


def embed_counts(games: DataFrame, timeline: DataFrame, reviews: DataFrame) -> DataFrame:
    """The lengths that the arrays of these rows would have in each game, without building them."""
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("name_normalized != ''").groupBy("name_normalized").agg(F.count("*").cast("int").alias(name))

    counts = write_and_reread(side_by_side(count(timeline, "timeline"), count(reviews, "reviews")))
    return games.join(counts, "name_normalized", "left").fillna(0, ["timeline", "reviews"])


def build_games_documents(games: DataFrame, series_clean: DataFrame, reviews_clean: DataFrame,
                          hot_title_keys: list | None = None) -> DataFrame:
    """One nested document per game (input: one keyed game per _id)."""
    g, flags = F.col("g"), F.col("flags")
    with_children = embed(games, side_by_side(timeline_by_key(series_clean), reviews_by_key(reviews_clean)), hot_title_keys)
    sc = {k: v.alias(k) for k, v in scalar_field_map(g).items()}
    lists = {k: v.alias(k) for k, v in list_field_map(g).items()}
    windows, mac, linux = platform_flags(g, flags)
    return with_children.select(
        "_id", "name", "name_normalized",
        g["release_date"].alias("release_date"),
        sc["required_age"], sc["price_usd"], sc["discount_pct"], sc["dlc_count"],
        sc["about"], sc["header_image_url"],
        owner_bounds_document(g["estimated_owners"]).alias("owners"),
        sc["peak_ccu"],
        F.struct(windows.alias("windows"), mac.alias("mac"), linux.alias("linux")).alias("platforms"),
        F.struct(sc["meta_score"], sc["user_score"], sc["positive_reviews"], sc["negative_reviews"])
        .alias("steam_scores"),
        F.struct(sc["avg_forever"], sc["median_forever"]).alias("playtime_min"),
        sc["achievements"], sc["recommendations"],
        lists["developers"], lists["publishers"], lists["genres"], lists["categories"], lists["tags"],
        F.struct(lists["supported"], lists["full_audio"]).alias("languages"),
        "metacritic", "twitch_timeline",
    )
