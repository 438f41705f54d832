"""Remove passages that an earlier document already has.

Lines are cut further at sentence ends. A passage is a run of three sentences,
or a shorter one that is long enough in characters or makes up its whole
document. Where a passage occurs more than once in the corpus, its first
occurrence stays and the sentences of all later ones go; overlapping runs
merge, so a longer shared passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.common import unused_name
from ludex.sources.scratch import write_and_reread

WINDOW = 3
# From this many characters on, one or two sentences are a passage too: about 35 words.
LONG = 200
# A space between two sentences of a line; starting with the space itself keeps the search fast.
SENTENCE_END = r""" (?<=[.!?…]["')\]»”’]?\s{1,3})(?=\S)"""


def _sentences(text: Column) -> Column:
    """Every sentence of a text with the number of its line; a blank line counts as one sentence."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    return F.flatten(F.transform(lines, lambda line, n: F.transform(
        F.split(line, SENTENCE_END), lambda part: F.struct(n.alias("line"), part.alias("part")))))


def _runs(n: int) -> Column:
    """The passages of ``n`` sentences among ``sentences``."""
    def is_passage(i: Column) -> Column:
        if n == WINDOW:
            return i + n <= F.size("sentences")
        chars = sum((F.get("sentences", i + k)["chars"] for k in range(1, n)), F.get("sentences", i)["chars"])
        return (i + n <= F.size("sentences")) & ((F.size("sentences") == n) | (chars >= LONG))

    starts = F.filter(F.transform("sentences", lambda _, i: i), is_passage)
    return F.transform(starts, lambda i: F.slice("sentences", i + 1, n))


def _windows(docs: DataFrame) -> DataFrame:
    """One row per passage without its blank lines: its 128-bit hash and the numbers of its sentences."""
    numbered = F.transform(_sentences(F.col("text")), lambda x, i: F.struct(
        i.alias("i"), F.trim(x["part"]).alias("part"), F.char_length(x["part"]).alias("chars")))
    # An outer explode, as Spark puts a filter before an inner one that cuts up every text once more.
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.filter(numbered, lambda x: x["part"] != "").alias("sentences"))
            .select("doc_id", F.explode_outer(F.concat(*map(_runs, range(1, WINDOW + 1)))).alias("run"))
            .where(F.col("run").isNotNull())
            .select("doc_id", F.col("run.i").alias("positions"),
                    F.xxhash64("run.part").alias("hash_a"), F.xxhash64(F.lit(1), "run.part").alias("hash_b")))


def repeated_positions(docs: DataFrame) -> DataFrame:
    """One row per document that repeats earlier passages: ``doc_id, positions``, the sentences to remove from 0.

    The first occurrence is the one with the smallest ``doc_id``, then the
    smallest sentence number.
    """
    windows = _windows(docs).withColumn("first_sentence", F.element_at("positions", 1))
    repeated = write_and_reread(
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min(F.struct("doc_id", "first_sentence")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("hash_a", "hash_b", "first"))
    later = (windows.join(repeated, ["hash_a", "hash_b"])
             .where(F.struct("doc_id", "first_sentence") != F.col("first")))
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("positions"))).alias("positions"))


def _joined(sentences: Column) -> Column:
    """The text of sentences in order: a space within a line, a line break between lines."""
    def with_gap(x: Column, i: Column) -> Column:
        before = F.get(sentences, i - 1)["line"]
        return F.concat(F.when(i == 0, "").when(before == x["line"], " ").otherwise("\n"), x["part"])

    return F.array_join(F.transform(sentences, with_gap), "")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that an earlier one has, and ``removed_lines``, how many lines lost text.

    ``docs`` needs ``doc_id`` (unique) and ``text``; its other columns are
    returned as they are, except that an own column named ``removed_lines`` is
    replaced. Sentences are compared without the spaces around them, and blank
    lines count for nothing. One or two short sentences that others have too
    stay, unless they are all that both documents hold. A null text stays null;
    a text of which all sentences go becomes empty.
    """
    # The helper columns take names that the documents don't have.
    gone_id, positions, sentences, left = (unused_name(docs, name) for name in ("_gone_id", "_positions", "_sentences", "_left"))
    gone = write_and_reread(repeated_positions(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias(gone_id), "positions")).withColumnRenamed("positions", positions)
    # What goes grows with the corpus, so both sides meet by id at every size.
    joined = docs.join(gone.hint("merge"), docs["doc_id"] == gone[gone_id], "left")
    found = F.when(F.col(positions).isNotNull(), _sentences(F.col("text")))
    joined = joined.withColumn(sentences, found)
    everything = F.sequence(F.lit(0), F.size(sentences) - 1)
    stays = F.transform(F.array_except(everything, positions), lambda i: F.get(sentences, i))
    lost = F.array_distinct(F.transform(positions, lambda i: F.get(sentences, i)["line"]))
    joined = joined.withColumn(left, F.when(F.col(positions).isNotNull(), stays))
    kept = [F.when(F.col(positions).isNull(), F.col("text")).otherwise(_joined(F.col(left))).alias("text")
            if name.lower() == "text" else F.col(f"`{name}`")
            for name in docs.columns if name.lower() != "removed_lines"]
    return joined.select(*kept, F.when(F.col(positions).isNull(), 0).otherwise(F.size(lost)).alias("removed_lines"))
