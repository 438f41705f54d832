"""Sinks: overwritten tables, JSON Lines sets and versioned tables with upsert.

Parquet files cannot be updated in place, and Spark must never overwrite a path
it is reading. An upsert therefore writes its rows to a new folder and then
records the new version in a small ``_committed`` table. Readers take the
highest recorded version, so a version whose write broke off is never read, and
the previous one stays untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ludex.operators.common import first_per_key


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` (a rerun replaces, never appends) and return it re-read.

    With ``partition_by`` the table has one folder for each value of that column, so a
    filter on it reads only those files.
    """
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    # The rebalance gathers each value's rows into few files and splits values with very many rows.
    df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_tables(frames: dict[str, DataFrame], max_parallel: int = 8,
                 partition_by: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Overwrite several independent tables at once (path -> frame); return them re-read.

    ``partition_by`` names the partition column of those paths that have one.

    Each write is its own Spark job; submitting them from parallel threads lets
    the scheduler run small jobs side by side instead of one after another.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {path: pool.submit(overwrite_table, df, path, (partition_by or {}).get(path)) for path, df in frames.items()}
        return {path: f.result() for path, f in futures.items()}


def write_jsonl(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per line, null fields written as null, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def merge_replace(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: every source row, plus target rows whose key is not in the source (replaced whole)."""
    return target.join(source.select(*keys).distinct(), list(keys), "left_anti").unionByName(source)


class Versions:
    """The committed versions below a folder, each a sub-folder that is never changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self, below: int | None = None) -> Row | None:
        """``version, folder`` of the highest committed version (optionally below ``below``), or None."""
        try:
            committed = self.spark.read.schema("version bigint, folder string, committed_at timestamp").parquet(
                f"{self.root}/_committed")
        except AnalysisException:
            return None
        if below is not None:
            committed = committed.where(F.col("version") < below)
        return committed.orderBy(F.desc("version"), F.desc("committed_at")).first()

    def next_version(self) -> int:
        last = self.latest()
        return last["version"] + 1 if last else 1

    def new_folder(self, version: int) -> str:
        """A path that no earlier attempt at ``version`` has used."""
        return f"{self.root}/version={version}/{uuid.uuid4().hex}"

    def commit(self, version: int, folder: str) -> int:
        """Make ``folder`` the content of ``version``; readers see it from here on."""
        row = self.spark.createDataFrame([(version, folder)], "version bigint, folder string")
        row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_committed")
        return version


class VersionedTable:
    """A Parquet table kept as versions; every upsert writes the whole table anew and then switches to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)

    def latest_version(self) -> int | None:
        """The highest committed version, or None when there is none."""
        last = self.versions.latest()
        return last and last["version"]

    def current(self, below: int | None = None) -> DataFrame | None:
        """The rows of the highest committed version (optionally below ``below``), or None for a new table."""
        last = self.versions.latest(below)
        return last and self.spark.read.parquet(last["folder"])

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (the next one unless given) and return its number.

        Writing a given version again replaces it, so a retried batch is idempotent.
        """
        version = self.versions.next_version() if version is None else version
        folder = self.versions.new_folder(version)
        df.write.parquet(folder)
        return self.versions.commit(version, folder)

    def upsert(self, source: DataFrame, keys: Sequence[str], version: int | None = None) -> int:
        """Replace matching rows whole and insert the rest, as a new version."""
        base = self.current(below=version)
        return self.commit(source if base is None else merge_replace(base, source, keys), version)

    def upsert_first(self, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     version: int) -> int:
        """Keep, per key, the row that sorts first by ``order`` among stored and new rows.

        The result does not depend on the order batches arrive in, so a stream
        can be replayed or delivered out of order and still converge.
        """
        base = self.current(below=version)
        return self.commit(first_per_key(batch if base is None else base.unionByName(batch), keys, order), version)
