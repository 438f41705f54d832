"""Suggest catalogue titles for titles that match none, by edit distance.

Two keys at most two edits apart become equal when each loses up to two
characters. Keys therefore meet through a join on their shortened forms, and no
pair without a common form is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
# A suggestion's distance is less than the title's length divided by this.
LENGTH_PER_EDIT = 4


def without_one(key: Column) -> Column:
    """Every form of ``key`` without one of its characters."""
    length = F.char_length(key)
    return F.when(length > 0, F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        key.substr(F.lit(1), i - 1), key.substr(i + 1, length)))).otherwise(F.array(key))


def shortened_forms(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` with the hash ``form`` of every form that lacks up to two characters, and the ``digits`` of the key."""
    once = without_one(F.col(key))
    forms = F.array_union(F.concat(F.array(key), once), F.flatten(F.transform(once, without_one)))
    return keys.select("*", F.regexp_replace(key, "[^0-9]", "").alias("digits"),
                       F.explode(F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))).alias("form"))


def suggest_titles(titles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``source, title_key, suggestion, distance, games``: the nearest catalogue keys of each unmatched title.

    ``titles`` holds ``source, title_key``, ``catalogue`` one row per game with
    its ``title_key``. A suggestion lies at most two edits away and fewer than a quarter of
    the title's length, and has the same digits in the same order, since a
    sequel is another game. Of these the nearest stay, all of them if equally
    near. Null and empty keys take no part, nor do titles that the catalogue
    has; ``games`` counts the suggestion's games.
    """
    known = catalogue.where("title_key != ''").groupBy("title_key").agg(F.count("*").alias("games"))
    wanted = titles.where("title_key != ''").select("source", "title_key").distinct().join(known, "title_key", "left_anti")
    # A title of up to four characters has no room for an edit.
    forms = shortened_forms(wanted.where(F.char_length("title_key") > LENGTH_PER_EDIT).select("title_key").distinct(), "title_key")
    others = shortened_forms(known.select(F.col("title_key").alias("suggestion"), "games"), "suggestion")
    distance = F.levenshtein("title_key", "suggestion", MAX_DISTANCE)
    # Each key has hundreds of forms, so both sides meet by shuffle: as a broadcast they would fill the driver.
    near = (forms.hint("merge").join(others, ["form", "digits"]).select("title_key", "suggestion", "games").distinct()
            .withColumn("distance", distance)
            .where((F.col("distance") > 0) & (F.col("distance") * LENGTH_PER_EDIT < F.char_length("title_key"))))
    nearest = near.groupBy("title_key").agg(F.min("distance").alias("distance"))
    return wanted.join(near.join(nearest, ["title_key", "distance"]), "title_key").select(
        "source", "title_key", "suggestion", "distance", "games")
