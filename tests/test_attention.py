"""Attention jobs: what SQL does not state, or states only for the given tables."""

import math

import pytest

from ludex.jobs import attention, relational
from ludex.operators import attention as att
from ludex.session import output_dir


def monthly(spark, rows):
    return spark.createDataFrame(rows, "title_key string, year int, month int, hours_watched long")


def calendar(spark, months):
    return spark.createDataFrame([(*month, 100) for month in months], "year int, month int, total_hours_watched long")


def test_a_month_without_totals_ends_no_wave(spark):
    months = calendar(spark, [(2020, 11), (2020, 12), (2021, 2), (2021, 3), (2021, 4)])
    rows = monthly(spark, [("a", 2020, 12, 5), ("a", 2021, 2, 5), ("a", 2021, 4, 0), ("b", 2020, 11, None)])
    waves = sorted(tuple(row) for row in att.attention_waves(rows, months).collect())
    assert waves == [("a", 1, 2020, 12, 2021, 2, 2, 10, 2020, 12, None), ("a", 2, 2021, 4, 2021, 4, 1, 0, 2021, 4, 1),
                     ("b", 1, 2020, 11, 2020, 11, 1, None, 2020, 11, None)]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_forecasts_cover_the_fact_and_beat_the_last_month(spark, request, which):
    folder = request.getfixturevalue(which)
    history = {}
    for row in relational.series_fact(spark, folder).collect():
        history.setdefault(row["app_id"], {})[row["year"], row["month"]] = row["hours_watched"]
    last = max((row["year"], row["month"]) for row in relational.period_totals_table(spark, folder).collect())
    to_come = (last[0] + last[1] // 12, last[1] % 12 + 1)
    want = {}
    for game, months in history.items():
        ordered = sorted(months)
        for before, month in zip(ordered, [*ordered[1:], to_come]):
            want[game, *month] = (months.get(month), months[before])
    rows = attention.attention_forecast(spark, folder).collect()
    assert {(r["app_id"], r["year"], r["month"]): (r["hours_watched"], r["last_hours"]) for r in rows} == want
    assert len(rows) == len(want) and all(r["forecast_hours"] >= 0 for r in rows)
    errors = spark.read.parquet(output_dir(spark, "attention_forecast", folder) + "/mean_errors").first()
    assert errors["title_months"] < 100 or errors["mean_error"] < errors["mean_error_of_last_month"]


def test_later_months_change_no_forecast(spark):
    months = [(2020, month) for month in range(1, 9)]
    rows = [(title, *month, 10 ** ((i * month[1]) % 5)) for i, title in enumerate("abcd", 1) for month in months]

    def forecasts(n):
        known = [row for row in rows if row[2] <= n]
        return {tuple(r)[:3]: r["forecast_hours"] for r in
                att.forecast_attention(monthly(spark, known), calendar(spark, months[:n])).collect()}

    early, late = forecasts(5), forecasts(8)
    assert len(early) == 20 and all(math.isclose(late[key], value) for key, value in early.items())


def test_families_join_editions_but_not_sequels(spark):
    def titles(*keys):
        return spark.createDataFrame([(key,) for key in keys], "title_key string")

    catalogue = ["star port", "star port gold edition", "star port 2", "star", "moon"]
    found = att.title_families(titles(*catalogue, "star port 2 remastered", "star port remastered", "moon remastered",
                                      "star portal", "unknown", "star port edition 3"), titles(*catalogue))
    assert {row["title_key"]: row["base"] for row in found.collect()} == {
        "star port": "star port", "star port gold edition": "star port", "star port 2": "star port 2", "star": "star",
        "moon": "moon", "star port 2 remastered": "star port 2", "star port remastered": "star port"}
