"""Compare the relational and the document model game by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators import documents as doc
from ludex.operators.common import hot_keys, join_splitting_hot_keys, union_all
from ludex.operators.relational import name_key

# Lists of a games document and the entity that their items are.
DOCUMENT_LISTS = {"developers": "developer", "publishers": "publisher", "genres": "genre", "categories": "category",
                  "tags": "tag", "supported": "supported", "full_audio": "full_audio"}
# A month without padding.
PERIOD = "concat_ws('-', year, month) AS item"


def relational_items(hub: DataFrame, bridges: DataFrame, roles: DataFrame, series_fact: DataFrame,
                     review_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``entity, app_id, item`` of all that the relational model holds: names, and what is compared exactly."""
    names = bridges.select(F.col("kind").alias("entity"), "app_id", F.col("name").alias("item")).unionByName(
        roles.select(F.col("role").alias("entity"), "app_id", F.col("language").alias("item")))
    exact = [hub.select(F.lit("game").alias("entity"), "app_id", F.lit("").alias("item")),
             review_fact.select(F.lit("review").alias("entity"), "app_id", F.coalesce("platform", F.lit("")).alias("item")),
             series_fact.select(F.lit("month").alias("entity"), "app_id", F.expr(PERIOD))]
    return names, union_all(exact)


def document_items(games: DataFrame, series: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same of the document model: ``games`` with their parsed fields, and the cleaned series rows and reviews."""
    lists = doc.list_field_map(F.col("g"))
    labelled = F.array(*[F.struct(F.lit(entity).alias("entity"), lists[name].alias("items"))
                         for name, entity in DOCUMENT_LISTS.items()])
    names = (games.select(F.col("_id").alias("app_id"), F.inline(labelled))
             .select("entity", "app_id", F.explode(F.transform("items", lambda item: F.trim(item))).alias("item")).where("item != ''"))
    keyed = games.where("name_normalized != ''").select(F.col("_id").alias("app_id"), "name_normalized")
    hot = hot_keys(keyed, "name_normalized")
    months = series.where("year IS NOT NULL AND month IS NOT NULL").selectExpr("name_normalized", PERIOD).distinct()
    platforms = reviews.select("name_normalized", F.coalesce("platform", F.lit("")).alias("item")).distinct()
    exact = [join_splitting_hot_keys(keyed, rows, "name_normalized", hot).select(F.lit(entity).alias("entity"), "app_id", "item")
             for entity, rows in (("month", months), ("review", platforms))]
    return names, union_all([games.select(F.lit("game").alias("entity"), F.col("_id").alias("app_id"), F.lit("").alias("item")),
                             *exact])


def held_by_one(relational: DataFrame, documents: DataFrame, ignore_spelling: bool) -> DataFrame:
    """``entity, app_id, item, held_by`` of the items that only one side has; repeats don't matter.

    With ``ignore_spelling`` items are equal whatever their case and accents, and the smallest spelling is named.
    Both sides meet in one grouping, which counts as a full outer join and needs no second shuffle.
    """
    both = relational.withColumn("held_by", F.lit("relational")).unionByName(
        documents.withColumn("held_by", F.lit("documents")))
    key = name_key(F.col("item")) if ignore_spelling else F.col("item")
    return (both.groupBy("entity", "app_id", key.alias("key"))
            .agg(F.min("item").alias("item"), F.min("held_by").alias("held_by"), F.max("held_by").alias("other"))
            .where("held_by = other").select("entity", "app_id", "item", "held_by"))


def model_differences(relational: tuple[DataFrame, DataFrame], documents: tuple[DataFrame, DataFrame]) -> DataFrame:
    """One row per ``entity, app_id, item`` that only the model in ``held_by`` has.

    Takes what ``relational_items`` and ``document_items`` return. A game that one model lacks altogether is one
    difference; its lists, reviews and months are not listed as well.
    """
    names, exact = [held_by_one(*sides, ignore_spelling) for sides, ignore_spelling in
                    zip(zip(relational, documents), (True, False))]
    of_games = names.unionByName(exact.where("entity != 'game'"))
    missing = exact.where("entity = 'game'")
    return missing.unionByName(of_games.join(missing.select("app_id"), "app_id", "left_anti").select(missing.columns))
