"""How streaming attention to games develops: since release, in waves, by review platform, and next month.

Games that share a title share its streaming rows. Everything is therefore
worked out once for each title, where a title has at most one row for each
calendar month, and handed to its games last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.common import broadcast_if_small
from ludex.operators.relational import checked_totals
from ludex.sources.scratch import write_and_reread

# A title's mean counts as much as this many months of the mean over all titles, in the forecast that blends both.
WEIGHT_OF_ALL_TITLES = 2.0
# The forecast used as long as no earlier month tells which one does best: the blend.
FIRST_CHOICE = 3


def _month_number(year: str = "year", month: str = "month") -> Column:
    """Calendar months counted on from the year 0, wide enough for any year."""
    return F.col(year).cast("bigint") * 12 + F.col(month) - 1


def release_attention_curve(monthly: DataFrame, hub: DataFrame, totals_table: DataFrame) -> DataFrame:
    """Games, hours and mean share of all hours by the number of months since the games' release.

    ``monthly`` has one row per ``title_key, year, month``. Games with the same
    title and month of release are counted first, so that a title of very many
    games joins few rows.
    """
    released = (hub.where("name_normalized != '' AND release_date IS NOT NULL")
                .groupBy(F.col("name_normalized").alias("title_key"),
                         (F.year("release_date") * 12 + F.month("release_date") - 1).alias("released"))
                .agg(F.count(F.lit(1)).alias("n")))
    totals = checked_totals(totals_table).select("year", "month", "total_hours_watched")
    share = F.try_divide(F.col("hours_watched").cast("double"), F.col("total_hours_watched").cast("double"))
    rows = monthly.join(totals, ["year", "month"]).withColumn("share", share).join(released, "title_key")
    since = (_month_number() - F.col("released")).try_cast("int")
    return rows.groupBy(since.alias("months_since_release")).agg(
        F.sum("n").alias("games"), F.sum(F.col("hours_watched") * F.col("n")).alias("hours_watched"),
        F.try_divide(F.sum(F.col("share") * F.col("n")), F.sum(F.when(F.col("share").isNotNull(), F.col("n"))))
        .alias("mean_share"))


def attention_waves(monthly: DataFrame, totals_table: DataFrame) -> DataFrame:
    """Each title's runs of unbroken months, numbered by time from 1.

    Months are neighbours when none of ``totals_table`` lies between them.
    """
    # One row for each calendar month, so one task can number them.
    numbered = totals_table.select("year", "month", F.row_number().over(Window.orderBy("year", "month")).alias("position"))
    by_month = Window.partitionBy("title_key").orderBy("position")
    rows = (monthly.join(broadcast_if_small(numbered), ["year", "month"])
            .withColumn("run", F.col("position") - F.row_number().over(by_month)))
    month = F.struct("position", "year", "month")
    waves = rows.groupBy("title_key", "run").agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("hours_watched").alias("hours_watched"),
        F.max(F.struct("hours_watched", (-F.col("position")).alias("earliest"), "year", "month")).alias("peak"))
    by_wave = Window.partitionBy("title_key").orderBy("first.position")
    return waves.select(
        "title_key", F.row_number().over(by_wave).alias("wave"),
        F.col("first.year").alias("first_year"), F.col("first.month").alias("first_month"),
        F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"), "months", "hours_watched",
        F.col("peak.year").alias("peak_year"), F.col("peak.month").alias("peak_month"),
        (F.col("first.position") - F.lag("last.position").over(by_wave) - 1).alias("gap_months"))


def _log(hours: Column | str) -> Column:
    return F.log1p(F.coalesce(hours, F.lit(0)).cast("double"))


def forecast_attention(monthly: DataFrame, totals_table: DataFrame) -> DataFrame:
    """Each title's expected hours in every month after its first, and in the month after the last known one.

    Four simple forecasts compete: the last month, the mean of all earlier
    months, that of the last three, and the mean blended with that of all
    titles, each of the logarithm of hours. In every month the one with the
    smallest mean error over all earlier months is used, so no figure of a
    month has a part in its own forecast. ``hours_watched`` is null for the
    month to come.
    """
    period = _month_number()
    known = monthly.select("title_key", period.alias("period"), "hours_watched")
    next_period = totals_table.agg(F.max(period) + 1).first()[0]
    to_come = known.select("title_key", F.lit(next_period).cast("bigint").alias("period"),
                           F.lit(None).cast("bigint").alias("hours_watched")).distinct()
    by_month = Window.partitionBy("title_key").orderBy("period")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    rows = known.unionByName(to_come).select(
        "title_key", "period", "hours_watched", F.count(F.lit(1)).over(earlier).alias("n"),
        F.lag("hours_watched").over(by_month).alias("last_hours"), F.sum(_log("hours_watched")).over(earlier).alias("total"),
        F.avg(_log("hours_watched")).over(by_month.rowsBetween(-3, -1)).alias("recent"))
    rows = write_and_reread(rows)

    # Both tables below have one row for each calendar month.
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("period").agg(
        F.sum(F.when(F.col("period") < next_period, _log("hours_watched"))).alias("logs"), F.count(F.lit(1)).alias("rows"))
    all_titles = months.select("period", (F.sum("logs").over(before) / F.sum("rows").over(before)).alias("all_titles"))
    blend = (F.col("total") + WEIGHT_OF_ALL_TITLES * F.col("all_titles")) / (F.col("n") + WEIGHT_OF_ALL_TITLES)
    forecasts = [_log("last_hours"), F.col("total") / F.col("n"), F.col("recent"), blend]
    rows = rows.where("n > 0").join(broadcast_if_small(all_titles), "period").withColumn("forecasts", F.array(*forecasts))
    errors = rows.where(F.col("period") < next_period).groupBy("period").agg(*[
        F.sum(F.abs(F.col("forecasts")[i] - _log("hours_watched"))).alias(f"error_{i}") for i in range(len(forecasts))])
    so_far = months.select("period").join(errors, "period", "left").select("period", *[
        F.sum(f"error_{i}").over(before).alias(f"error_{i}") for i in range(len(forecasts))])
    sums = [F.col(f"error_{i}") for i in range(len(forecasts))]
    best = F.coalesce(F.array_position(F.array(*sums), F.least(*sums)).cast("int") - 1, F.lit(FIRST_CHOICE))
    chosen = broadcast_if_small(so_far.select("period", best.alias("best")))
    return rows.join(chosen, "period").select(
        "title_key", F.floor(F.col("period") / 12).cast("int").alias("year"), (F.col("period") % 12 + 1).cast("int").alias("month"),
        F.greatest(F.expm1(F.get("forecasts", F.col("best"))), F.lit(0.0)).alias("forecast_hours"),
        "hours_watched", "last_hours")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean error of the forecasts, that of taking the last month instead, and the title months compared."""
    past = forecasts.where("hours_watched IS NOT NULL")
    return past.agg(F.avg(F.abs(F.log1p("forecast_hours") - _log("hours_watched"))).alias("mean_error"),
                    F.avg(F.abs(_log("last_hours") - _log("hours_watched"))).alias("mean_error_of_last_month"),
                    F.count(F.lit(1)).alias("title_months"))


def title_families(keys: DataFrame, catalogue_keys: DataFrame) -> DataFrame:
    """``title_key, base`` for the title keys that are, or extend, a catalogue title.

    A title extends one of at least two words when only words without a digit
    follow it, as sequels are works of their own. The base is the shortest such
    title. Every key looks up its own beginnings, so no two titles are compared.
    """
    words = F.split("title_key", " ")
    n = F.size(words)
    beginnings = F.transform(F.when(n > 2, F.sequence(F.lit(2), n - 1)).otherwise(F.array().cast("array<int>")),
                             lambda k: F.struct(F.array_join(F.slice(words, 1, k), " ").alias("base"),
                                                F.array_join(F.slice(words, k + 1, n), " ").alias("rest")))
    beginnings = F.transform(F.filter(beginnings, lambda b: ~b["rest"].rlike("[0-9]")), lambda b: b["base"])
    candidates = keys.select("title_key").distinct().select(
        "title_key", F.explode(F.concat(beginnings, F.array("title_key"))).alias("base"))
    known = catalogue_keys.select(F.col("title_key").alias("base")).distinct()
    return candidates.join(known, "base").groupBy("title_key").agg(
        F.min_by("base", F.char_length("base")).alias("base"))
