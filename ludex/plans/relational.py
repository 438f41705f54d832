"""The relational load: four staged sources to the 18-table model, plus drop reports.

Every table is written with overwrite, so a rerun (also after a stop part way)
replaces all output. Tables are written in three waves; the tables of a wave
are independent and written concurrently. Shared intermediates (the hub, the
split list items, the totals, the dimensions) are written in an earlier wave
and re-read, which cuts their lineage, spares recomputing them, and makes the
ids a bridge holds exactly the ids of the written dimension. The monthly fact is
partitioned by year. The model's declared rules (columns, keys, references) are
checked in every load and their violations written as reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import all_digits
from ludex.operators import relational as rel
from ludex.operators.common import hot_keys
from ludex.operators.quality import broken_rules, hub_rule_violations, key_uniqueness_violations, orphan_references
from ludex.session import apply_settings
from ludex.sources.tables import write_tables

# Output tables in the order they are written and reported.
TABLES = (
    "game", "developer", "publisher", "genre", "category", "tag", "language",
    "game_developer", "game_publisher", "game_genre", "game_category", "game_tag", "game_language",
    "platform", "game_platform", "twitch_global_month", "twitch_month", "metacritic_entry",
)
# Every row or key that breaks a declared rule of the model, whichever table it is in.
BROKEN_RULES = "_report/broken_rules"


def relational_model_load(spark: SparkSession, catalog: DataFrame, series: DataFrame, totals: DataFrame,
                          reviews: DataFrame, out_dir: str) -> DataFrame:
    """Build and write the model under ``out_dir``; return (table_name, n) counted from the written tables."""
    apply_settings(spark)

    def path(name: str) -> str:
        return f"{out_dir}/{name}"

    # Wave 1: tables that read only the staged sources. The comma lists are split
    # once into _list_items; dimensions and bridges both read the written items.
    items = rel.list_items(catalog.withColumn("app_key", F.when(all_digits(F.col("app_id")),
                                                                F.col("app_id").try_cast("bigint"))), ["app_key", "row_no"],
                           rel.MAX_LIST_ITEMS)
    w1 = write_tables({
        path("game"): rel.build_hub(catalog),
        path("_list_items"): items,
        path("_language_dimension"): rel.build_language_dimension(catalog, rel.MAX_LIST_ITEMS),
        path("platform"): rel.platform_table(spark),
        path("game_platform"): rel.build_game_platforms(catalog),
        path("twitch_global_month"): rel.build_period_totals(totals),
        path("_report/game_duplicates"): rel.hub_dropped_duplicates(catalog),
        path("_report/game_misaligned"): catalog.where(
            ~all_digits(F.col("app_id")) | F.col("app_id").try_cast("bigint").isNull()).select(
            "row_no", "app_id", F.lit("non-numeric app_id").alias("reason")),
        path("_report/list_items_past_limit"): rel.items_past_limit(catalog, rel.MAX_LIST_ITEMS),
        path("_report/twitch_global_month_dropped"): rel.period_totals_dropped(totals),
    })
    hub, items, languages = w1[path("game")], w1[path("_list_items")], w1[path("_language_dimension")]
    totals_table = w1[path("twitch_global_month")]

    # Wave 2: dimensions and facts over the written hub, items and totals. Title keys
    # shared by many games are split out of the title joins (a cheap count on the
    # written hub) so that they never gather in one partition.
    hot = hot_keys(rel.hub_title_keys(hub), "title_key")
    w2 = write_tables({
        path("_list_dimensions"): rel.dimension_from_items(items, ["kind"]),
        path("language"): languages.select(F.col("id").alias("language_id"), F.col("name").alias("language_name")),
        path("game_language"): rel.build_language_roles(catalog, languages, rel.MAX_LIST_ITEMS).select(
            "app_id", "language_id", "role"),
        path("_report/hub_rule_violations"): hub_rule_violations(hub),
        path("_report/repeated_keys"): key_uniqueness_violations(catalog, totals, series, reviews, hub, totals_table),
        path("_report/orphan_references"): orphan_references(catalog, series, hub, totals_table),
        path("twitch_month"): rel.build_series_fact(series, hub, totals_table, hot),
        path("metacritic_entry"): rel.build_review_fact(reviews, hub, hot),
        path("_report/twitch_month_dropped"): rel.series_fact_dropped(series, hub, totals_table),
        path("_report/metacritic_entry_dropped"): rel.review_fact_dropped(reviews, hub),
    }, partition_by={path("twitch_month"): "year"})
    dims = w2[path("_list_dimensions")]

    # Wave 3: the five dimension tables and their bridges, over the written dimensions.
    bridges = rel.bridges_from_items(items.where(F.col("app_key").isNotNull()), dims)
    w3 = {path("_report/bridge_orphans"): items.where(F.col("app_key").isNull()).select("kind", "row_no", "item")}
    checked = {"game": hub, "language": w2[path("language")], "twitch_global_month": totals_table,
               "twitch_month": w2[path("twitch_month")], "metacritic_entry": w2[path("metacritic_entry")]}
    for kind in ("developer", "publisher", "genre", "category", "tag"):
        w3[path(kind)] = checked[kind] = dims.where(F.col("kind") == kind).select(
            F.col("id").alias(f"{kind}_id"), F.col("name").alias(f"{kind}_name"))
        w3[path(f"game_{kind}")] = bridges.where(F.col("kind") == kind).select(
            "app_id", F.col("id").alias(f"{kind}_id"))
    w3[path(BROKEN_RULES)] = broken_rules(checked, *[w2[path(f"_report/{report}")] for report in (
        "hub_rule_violations", "repeated_keys", "orphan_references")])
    write_tables(w3)

    counts = [spark.read.parquet(path(t)).agg(F.count("*").alias("n")).select(F.lit(t).alias("table_name"), "n")
              for t in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

