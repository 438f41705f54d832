"""Staged source tables: where they live and what their columns are.

Staging keeps every delivered field as text; ``row_no`` is the ordinal the
staging load stamped on each record and is the tie-breaker wherever "the first
record" wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 40 catalogue CSV fields, in export order.
CATALOG_COLUMNS = (
    "app_id", "name", "release_date", "estimated_owners", "peak_ccu", "required_age",
    "price", "discount", "dlc_count", "about_the_game", "supported_languages",
    "full_audio_languages", "reviews", "header_image", "website", "support_url",
    "support_email", "windows", "mac", "linux", "metacritic_score", "metacritic_url",
    "user_score", "positive", "negative", "score_rank", "achievements", "recommendations",
    "notes", "avg_playtime_forever", "avg_playtime_two_weeks", "median_playtime_forever",
    "median_playtime_two_weeks", "developers", "publishers", "categories", "genres", "tags",
    "screenshots", "movies",
)
# Monthly series fields, in file order (the rank comes first, month before year).
SERIES_COLUMNS = (
    "rank_in_month", "game", "month", "year", "hours_watched", "hours_streamed",
    "peak_viewers", "peak_channels", "streamers", "avg_viewers", "avg_channels",
    "avg_viewer_ratio",
)
# Platform-wide monthly totals fields, in file order.
TOTALS_COLUMNS = (
    "year", "month", "hours_watched", "avg_viewers", "peak_viewers", "streams",
    "avg_channels", "games_streamed", "viewer_ratio",
)
# Critic review list fields, in file order.
REVIEW_COLUMNS = ("name", "platform", "release_date", "summary", "meta_score", "user_review")

# The catalogue's comma-list fields and the dimension each one feeds.
LIST_KINDS = (
    ("developer", "developers"),
    ("publisher", "publishers"),
    ("genre", "genres"),
    ("category", "categories"),
    ("tag", "tags"),
)
LANGUAGE_FIELDS = (("supported", "supported_languages"), ("full_audio", "full_audio_languages"))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One staged table of a source folder."""
    return spark.read.parquet(table_path(folder, name))


class Sources:
    """The staged tables of one delivery folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table, read once per ``Sources``; reusing one DataFrame lets Spark reuse its exchanges."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def catalog_rows(self) -> DataFrame:
        return self.table("catalog_rows")

    @property
    def catalog_objects(self) -> DataFrame:
        return self.table("catalog_objects")

    @property
    def stream_months(self) -> DataFrame:
        return self.table("stream_months")

    @property
    def stream_totals(self) -> DataFrame:
        return self.table("stream_totals")

    @property
    def critic_reviews(self) -> DataFrame:
        return self.table("critic_reviews")

    @property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    @property
    def platform_aliases(self) -> DataFrame:
        return self.table("platform_aliases")
