"""Building blocks shared by the operators: first-row-wins dedupe and checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows; past it
# the join falls back to a shuffle join (which AQE may still broadcast when the
# runtime size turns out small).
BROADCAST_ROW_LIMIT = 1_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (a total order).

    Mirrors ``INSERT IGNORE`` against a primary key with a stated order. The
    ``row_number() == 1`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot key sends one row per map task, not all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened by underscores until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# A key is hot when it holds at least this share of a table's rows.
HOT_KEY_SHARE = 0.01
# At most this many hot keys are split out (a share of 1% allows at most 100 anyway).
MAX_HOT_KEYS = 1_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Key values holding at least ``share`` of the rows of ``df`` (a bounded list).

    One partially aggregated count per key; only keys above the share reach the
    driver, and there can be at most ``1 / share`` of them.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(2, int(total * share))
    counts = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") >= threshold)
    return [r[0] for r in counts.select(key).limit(MAX_HOT_KEYS).collect() if r[0] is not None]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: list,
                            how: str = "inner") -> DataFrame:
    """Join on ``key`` with the rows of hot keys joined map-side and the rest by shuffle.

    ``big`` holds the skewed key values. The rows of ``small`` for the hot keys
    are broadcast (after a size check), so the hot rows of ``big`` never meet in
    one shuffle partition; every other key joins as usual. The result equals
    ``big.join(small, key, how)`` for inner and left joins.
    """
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(broadcast_if_small(small.where(is_hot)), key, how)
    rest = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
