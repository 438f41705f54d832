import pytest
from pyspark.sql import functions as F

from ludex.jobs import relational as jobs
from ludex.operators import relational as rel
from ludex.sources.staged import REVIEW_COLUMNS, SERIES_COLUMNS
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("game_hub", jobs.game_hub, jobs.GAME_HUB_SQL),
    ("period_totals_table", jobs.period_totals_table, jobs.PERIOD_TOTALS_TABLE_SQL),
    ("series_fact", jobs.series_fact, jobs.SERIES_FACT_SQL),
    ("review_fact", jobs.review_fact, jobs.REVIEW_FACT_SQL),
    ("game_platforms", jobs.game_platforms, jobs.GAME_PLATFORMS_SQL),
    ("list_item_explode", jobs.list_item_explode, jobs.LIST_ITEM_EXPLODE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert_same_rows(got, want, name)


def test_every_dropped_series_row_has_its_first_reason(spark):
    """Series rows and games made up for the test."""
    hub = spark.createDataFrame([(1, "aa"), (2, "aa"), (3, "bb")], "app_id long, name_normalized string")
    totals = spark.createDataFrame([(2020, 1)], "year int, month int")
    rows = [(1, "zz", "2020", "1"), (2, "AA", "2020", "1"), (3, "aa", "2020", "1"), (4, "bb", "2020", "2"),
            (5, None, "2020", "1"), (6, "bb", "x", "1"), (7, "bb", "2020", "1")]
    series = spark.createDataFrame(rows, "row_no long, game string, year string, month string")
    for column in SERIES_COLUMNS:
        if column not in series.columns:
            series = series.withColumn(column, F.lit("1"))
    got = dict(map(tuple, rel.series_fact_dropped(series, hub, totals).collect()))
    assert got == {1: "unmatched title", 3: "repeated month", 4: "month not in totals", 5: "unmatched title",
                   6: "month not in totals"}


def test_every_dropped_review_row_has_its_first_reason(spark):
    """Review rows and games made up for the test."""
    hub = spark.createDataFrame([(1, "aa"), (2, "aa"), (3, "bb")], "app_id long, name_normalized string")
    rows = [(1, "zz", "PC"), (2, "AA", " PC"), (3, "aa", "PC"), (4, "aa", "Switch"), (5, None, "PC"), (6, "bb", None),
            (7, "bb", None), (8, "", "PC")]
    reviews = spark.createDataFrame(rows, "row_no long, name string, platform string")
    for column in REVIEW_COLUMNS:
        if column not in reviews.columns:
            reviews = reviews.withColumn(column, F.lit("1"))
    got = dict(map(tuple, rel.review_fact_dropped(reviews, hub).collect()))
    assert got == {1: "unmatched title", 3: "repeated platform", 5: "unmatched title", 7: "repeated platform",
                   8: "unmatched title"}
