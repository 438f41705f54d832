"""Find documents whose texts are equal apart from white space.

Rows are grouped by a 128-bit hash of the text without white space together
with that text itself, so two texts that merely share a hash stay apart. Map
tasks first reduce their own copies, so a text that fills a third of the corpus
reaches the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread

WHITE_SPACE = (" ", "\t", "\n", "\v", "\f", "\r")


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    kept = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        kept = F.replace(kept, F.lit(character), F.lit(""))
    return kept


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Of equal texts the row with the most characters in the
    original text stays, then the smallest ``doc_id``. Null and blank texts
    count as empty and form one group. A repeated ``doc_id`` counts each time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), without_white_space(F.col("text")).alias("body"),
                        F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).alias("n_chars"))
    # Plain numbers as aggregates keep this a hash aggregate, which holds each text once.
    by_length = (texts.groupBy(F.md5("body").alias("text_md5"), "body", "n_chars")
                 .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    repeated = (by_length.groupBy("text_md5", F.sha2("body", 256).alias("text_sha256"))
                .agg(F.min_by("first_id", F.struct(-F.col("n_chars"), "first_id")).alias("keep_id"),
                     F.sum("copies").alias("group_size"))
                .where("group_size > 1").drop("text_md5"))
    # Written out, both sides of the join are plain scans, which lets Spark split a group that fills a partition.
    repeated = write_and_reread(repeated)
    each = texts.select("doc_id", F.sha2("body", 256).alias("text_sha256"))
    return (each.join(repeated, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents without the rows that repeat another's text; columns stay as they are."""
    gone = write_and_reread(equal_text_groups(docs).where("not kept").select(F.col("doc_id").alias("_gone_id")))
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["_gone_id"], "left_anti")
