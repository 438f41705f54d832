"""Readers for delivered files: CSV exports, keyed JSON objects, and their byte-level statistics.

All readers keep every field as text (staging types nothing), bind fields by
position, and accept a path, a folder or a glob, so one call reads every file
of a delivery in parallel. Multi-line CSV is not splittable, so each file is
one task; stage it once to Parquet and work from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ludex.operators import documents as doc
from ludex.operators import profile as prof
from ludex.session import apply_settings
from ludex.sources.scratch import write_and_reread


def string_schema(columns: Sequence[str]) -> StructType:
    """An all-text schema with the given column names, in order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_staging_csv(spark: SparkSession, path: str, columns: Sequence[str], escape: str = '"',
                     encoding: str = "UTF-8") -> DataFrame:
    """Comma-separated, optionally quoted text as strings, header skipped, fields bound by position.

    Quoted fields may hold commas and line breaks; a doubled quote inside a
    quoted field is one quote (``escape='"'``). Empty fields stay empty strings,
    and so do fields missing at the end of a short record.
    The header is skipped without being checked, so a header with fewer names
    than fields (a fused name) still binds every field by position.
    """
    apply_settings(spark)
    df = (spark.read.schema(string_schema(columns))
          .option("header", True).option("multiLine", True).option("escape", escape)
          .option("quote", '"').option("encoding", encoding).option("emptyValue", "")
          .option("enforceSchema", True).option("mode", "PERMISSIVE")
          .csv(path))
    # A CSV file holds no nulls: the parser's nulls are empty (or missing trailing) fields.
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_csv_override_header(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A CSV whose header is broken (names fused or missing), read by position into ``columns``."""
    return read_staging_csv(spark, path, columns)


def read_csv_transcoded(spark: SparkSession, path: str, columns: Sequence[str],
                        encoding: str = "windows-1252") -> DataFrame:
    """A CSV in a single-byte code page (Windows-1252 by default), decoded to Unicode."""
    return read_staging_csv(spark, path, columns, encoding=encoding)


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A CSV with column types inferred from the values and header names trimmed of white space."""
    apply_settings(spark)
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", encoding).option("inferSchema", True).csv(path))
    return df.toDF(*[c.strip() for c in df.columns])


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per file: bytes on disk and physical lines minus the header line."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("_metadata.file_size").alias("file_size"))
    return lines.groupBy("file_name").agg(F.max("file_size").alias("bytes"), (F.count("*") - 1).alias("data_lines"))


def detect_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Per file, the first of utf-8, utf-8-sig, cp1252 and latin-1 under which every byte is valid."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").cast("binary").alias("line"))
    return prof.detect_encoding(lines)


def _total_before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier pieces of the file.

    Pieces are summed up within each part of a file, and the parts' sums, one row each, over the file.
    """
    def earlier(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    pieces = pieces.withColumn("_value", value)
    parts = pieces.groupBy("file", "part").agg(F.sum("_value").alias("_sum")).select(
        "file", "part", F.coalesce(F.sum("_sum").over(earlier(Window.partitionBy("file").orderBy("part"))), F.lit(0))
        .alias("_start"))
    within = F.coalesce(F.sum("_value").over(earlier(Window.partitionBy("file", "part").orderBy("place"))), F.lit(0))
    return (pieces.withColumn("_within", within).join(parts, ["file", "part"])
            .withColumn(name, F.col("_start") + F.col("_within")).drop("_value", "_within", "_start"))


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Files each holding one JSON object keyed by id, as (chunk_id, _id, game) rows.

    Files of any size are read in parallel. They are cut at every closing
    brace; running totals of quotes and braces then tell which pieces lie inside
    a text and where an entry of the outer object ends. Only the pieces of one
    entry are ever put together. Non-integer keys are dropped.
    """
    apply_settings(spark)
    pieces = write_and_reread(spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("piece")))
    plain = F.regexp_replace("piece", r"(?s)\\.", "")  # without escaped characters
    quotes = F.char_length(plain) - F.char_length(F.replace(plain, F.lit('"'), F.lit("")))
    pieces = _total_before(pieces, quotes, "quotes_before")
    begins_in_text, ends_in_text = F.col("quotes_before") % 2 == 1, (F.col("quotes_before") + quotes) % 2 == 1
    outside = F.regexp_replace(F.concat(F.when(begins_in_text, '"').otherwise(""), plain), '"[^"]*("|$)', "")
    opened = F.char_length(F.regexp_replace(outside, r"[^{]", ""))
    pieces = (pieces.withColumn("closes", ~ends_in_text)
              .withColumn("deeper", opened - F.col("closes").cast("int")))
    pieces = _total_before(pieces, F.col("deeper"), "depth_before")
    ends_entry = F.col("closes") & (F.col("depth_before") + F.col("deeper") == 1)
    pieces = _total_before(pieces.withColumn("ends_entry", ends_entry), F.col("ends_entry").cast("int"), "entry")
    # What follows the outer object is left out, and so is its own closing brace.
    is_inside = (F.col("depth_before") > 0) | (F.col("quotes_before") == 0) & (F.col("entry") == 0)
    closing = F.when(F.col("depth_before") + F.col("deeper") > 0, "}").otherwise("")
    entries = (pieces.where(is_inside).groupBy("file", "entry")
               .agg(F.array_sort(F.collect_list(F.struct("part", "place", F.concat("piece", closing).alias("text")))).alias("found")))
    body = F.regexp_replace(F.array_join("found.text", ""), r"^[\s\x{FEFF}]*[{,]", "")
    return doc.explode_keyed_objects(entries.select(
        F.xxhash64("file").alias("chunk_id"), F.concat(F.lit("{"), body, F.lit("}")).alias("body")))
