"""Source profiling: column profiles, file statistics, encodings and title-key overlap.

Each profile is one aggregation pass over its source; nothing is pulled to the
driver. Key overlaps are computed from one tagged union grouped by key, so the
three sources are compared in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import strict_int
from ludex.functions.text import shorten, strip, title_key
from ludex.operators.common import top_per_key, union_all

# Candidate encodings, tried in this order; the first that decodes every byte wins.
ENCODING_CANDIDATES = ("utf-8", "utf-8-sig", "cp1252", "latin-1")
# Bytes that Windows-1252 leaves undefined, as the characters ISO-8859-1 maps them to.
CP1252_UNDEFINED = "\x81\x8d\x8f\x90\x9d"


def column_profile(df: DataFrame, table_name: str, skip: Sequence[str] = ("row_no", "loaded_at"),
                   order_col: str = "row_no") -> DataFrame:
    """Per column: 1-based position, type name, missing count (null or '') and a shortened first sample.

    One global aggregate computes every column's count and first non-empty value
    (by ``order_col``); the wide row is then unpivoted.
    """
    cols = [f for f in df.schema.fields if f.name not in skip]
    aggs = []
    for f in cols:
        c = F.col(f.name).cast("string")
        present = c.isNotNull() & (c != "")
        aggs.append(F.count_if(F.coalesce(c, F.lit("")) == "").alias(f"m_{f.name}"))
        aggs.append(F.min(F.when(present, F.struct(F.col(order_col).alias("o"), c.alias("v")))).alias(f"s_{f.name}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"m_{f.name}").alias("missing"), F.col(f"s_{f.name}.v").alias("sample"))
            for i, f in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.position", "p.data_type", "p.missing",
        shorten(F.col("p.sample")).alias("sample"))


def file_stats(raw_lines: DataFrame) -> DataFrame:
    """Per delivered file: bytes (each line plus its newline) and physical lines minus the header."""
    return raw_lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        (F.count("*") - 1).alias("data_lines"))


def detect_encoding(raw_lines: DataFrame) -> DataFrame:
    """Per file, the first candidate encoding under which every byte sequence is valid.

    A newline byte never occurs inside a multi-byte UTF-8 sequence, so a file is
    valid UTF-8 exactly when each of its lines is. A UTF-8 file with a
    byte-order mark is valid UTF-8 too, so ``utf-8-sig`` never wins over it.
    """
    latin = F.decode("line", "ISO-8859-1")
    per_file = raw_lines.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
        F.bool_or(latin.rlike(f"[{CP1252_UNDEFINED}]")).alias("cp1252_undefined"))
    return per_file.select("file_name", F.when(F.col("utf8"), F.lit("utf-8"))
                           .when(~F.col("cp1252_undefined"), F.lit("cp1252"))
                           .otherwise(F.lit("latin-1")).alias("encoding"))


# ------------------------------------------------------------ title keys

def title_sources(catalog: DataFrame, series: DataFrame, reviews: DataFrame) -> list[tuple[str, DataFrame]]:
    """(source, DataFrame(row_no, title)) for the three titled sources."""
    return [("catalog", catalog.select("row_no", F.col("name").alias("title"))),
            ("series", series.select("row_no", F.col("game").alias("title"))),
            ("reviews", reviews.select("row_no", F.col("name").alias("title")))]


def distinct_title_counts(sources, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-empty raw titles and non-empty document title keys, per source."""
    frames = []
    for name, df in sources:
        raw = F.when(F.col("title") != "", F.col("title"))
        key = title_key(F.col("title"))
        key = F.when(key != "", key)
        if approximate:
            aggs = [F.approx_count_distinct(raw, rsd).alias("distinct_raw"),
                    F.approx_count_distinct(key, rsd).alias("distinct_keys")]
        else:
            aggs = [F.count_distinct(raw).alias("distinct_raw"), F.count_distinct(key).alias("distinct_keys")]
        frames.append(df.agg(*aggs).select(F.lit(name).alias("source"), "distinct_raw", "distinct_keys"))
    return union_all(frames)


def key_membership(sources) -> DataFrame:
    """One row per non-empty document title key with a flag per source holding it."""
    tagged = union_all([df.select(title_key(F.col("title")).alias("title_key"), F.lit(name).alias("source"))
                        for name, df in sources]).where(F.col("title_key") != "")
    return tagged.groupBy("title_key").agg(
        *[F.bool_or(F.col("source") == name).alias(f"in_{name}") for name, _ in sources])


def key_overlap(membership: DataFrame) -> DataFrame:
    """Distinct key counts per source and the catalogue's overlaps, with percentages of the other side."""
    c = F.col
    counts = membership.agg(
        F.count_if(c("in_catalog")).alias("c"), F.count_if(c("in_series")).alias("s"),
        F.count_if(c("in_reviews")).alias("r"),
        F.count_if(c("in_catalog") & c("in_series")).alias("cs"),
        F.count_if(c("in_catalog") & c("in_reviews")).alias("cr"),
        F.count_if(c("in_catalog") & c("in_series") & c("in_reviews")).alias("csr"))
    null = F.lit(None).cast("double")

    def pct(n, d):
        return F.lit(100.0) * F.col(n) / F.greatest(F.col(d), F.lit(1))

    rows = [("distinct", "catalog", "c", null), ("distinct", "series", "s", null),
            ("distinct", "reviews", "r", null), ("overlap", "catalog+series", "cs", pct("cs", "s")),
            ("overlap", "catalog+reviews", "cr", pct("cr", "r")),
            ("overlap", "catalog+series+reviews", "csr", null)]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(s).alias("sources"), F.col(n).cast("bigint").alias("n"),
                 p.alias("pct")) for m, s, n, p in rows])).alias("o")).select("o.*")


def common_keys(membership: DataFrame) -> DataFrame:
    """(pair, title_key) for the catalogue's intersections with series, reviews and both."""
    c = F.col
    pairs = F.array(
        F.when(c("in_catalog") & c("in_series"), F.lit("catalog+series")),
        F.when(c("in_catalog") & c("in_reviews"), F.lit("catalog+reviews")),
        F.when(c("in_catalog") & c("in_series") & c("in_reviews"), F.lit("catalog+series+reviews")))
    return (membership.select(F.explode(pairs).alias("pair"), "title_key")
            .where(F.col("pair").isNotNull()))


def sample_matches(membership: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` common keys per pair, alphabetically (binary order)."""
    pairs = common_keys(membership).where(F.col("pair") != "catalog+series+reviews")
    return top_per_key(pairs, ["pair"], ["title_key"], k, rank_col="pos").select("pair", "pos", "title_key")


def top_values(df: DataFrame, column: str, label: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stripped values of a column, ties by value."""
    v = strip(F.col(column))
    counts = df.select(v.alias("value")).where(F.col("value") != "").groupBy("value").agg(F.count("*").alias("n"))
    ranked = top_per_key(counts.withColumn("column_name", F.lit(label)), ["column_name"],
                         [F.col("n").desc(), "value"], k)
    return ranked.select("column_name", "rank", "value", "n")


def period_extremes(df: DataFrame, source: str) -> DataFrame:
    """First and last (year, month) among rows whose year and month read as whole integers."""
    y, m = strict_int(F.col("year"), "int"), strict_int(F.col("month"), "int")
    p = df.select(F.struct(y.alias("y"), m.alias("m")).alias("p"), y.alias("y"), m.alias("m")) \
        .where(F.col("y").isNotNull() & F.col("m").isNotNull())
    agg = p.agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    return agg.select(F.lit(source).alias("source"), F.col("lo.y").alias("first_year"),
                      F.col("lo.m").alias("first_month"), F.col("hi.y").alias("last_year"),
                      F.col("hi.m").alias("last_month"))
