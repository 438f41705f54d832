"""Every state that a game's catalogue record has had over repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators import relational as rel

STATE = [name for name in rel.HUB_COLUMNS if name != "app_id"]


def extend_history(stored: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """The stored history with the states that further catalogue records add to it.

    One row per ``app_id, version``: all hub columns as the record ``from_row_no``
    states them, ``to_row_no`` of the record that ended the version (null for
    the current one), and ``changed``, the columns that differ from the version
    before. A record that repeats the current state adds nothing, so records
    may be delivered again. ``row_no`` must grow from one delivery to the next.
    Closed versions are taken over as they are.
    """
    nothing = F.array().cast("array<string>")
    states = rel.type_hub_columns(rel.numeric_catalog(catalog)).select(
        *rel.HUB_COLUMNS, F.col("row_no").alias("from_row_no"), F.lit(1).alias("version"), nothing.alias("changed"))
    if stored is not None:
        last = stored.agg(F.max("from_row_no")).first()[0]
        if last is not None:
            # Every record up to the last version's start is part of the history already.
            states = states.where(F.col("from_row_no") > last)
        states = stored.where("to_row_no IS NULL").select(states.columns).unionByName(states)

    by_record = Window.partitionBy("app_id").orderBy("from_row_no")
    before = F.lag(F.struct(*STATE)).over(by_record)
    differs = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), F.lit(name)) for name in sorted(STATE)]))
    starts = (states.withColumn("before", before)
              .withColumn("changed", F.when(F.col("before").isNull(), F.col("changed")).otherwise(differs))
              .where(F.col("before").isNull() | (F.size("changed") > 0)).drop("before"))
    first_version = F.first("version").over(by_record.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = starts.select(
        *rel.HUB_COLUMNS, (first_version + F.row_number().over(by_record) - 1).alias("version"), "from_row_no",
        F.lead("from_row_no").over(by_record).alias("to_row_no"), "changed")
    return versions if stored is None else stored.where("to_row_no IS NOT NULL").unionByName(versions)
