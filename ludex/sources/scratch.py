"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ludex.session import work_path


def write_and_reread(df: DataFrame) -> DataFrame:
    """Write ``df`` to a folder of its own below the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, and no
    step runs twice because two later ones use it.
    """
    path = work_path(df.sparkSession, "scratch", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
