"""Draw the documents that read most like a target collection, by importance resampling.

Runs of one to three words are hashed into buckets. How much more often a bucket
occurs in the target than in the raw documents is its gain, and the gains of a
document's features add up to its weight. Random noise added to the weights
turns "the highest scores" into a draw in proportion to them.

Buckets are CRC-32 checksums, and these can go on from a stored state: few words
and word pairs make up most of a text, so their states are worked out once and
sent to every task. Only features outside this head are hashed byte by byte.
Both ways give the same checksum, so the head only saves time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread

BUCKETS = 10_000
# A document needs so many words to be drawn.
LEAST_WORDS = 20
# In UTF-8, digits, small ASCII letters and everything beyond ASCII belong to words.
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")

# The head: a word or pair that makes up HEAD_SHARE of a corpus does so in at least one of its blocks of
# BLOCK_WORDS words. Each block reports those, so none is missed, and the HEAD_SIZE most frequent are kept.
BLOCK_WORDS = 400_000
HEAD_SHARE = 1 / 25_000
HEAD_SIZE = 50_000


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z as a-z."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of words that are frequent in a block of the task's texts, with how often they occur there."""
    def report() -> pa.RecordBatch:
        least = max(2, int(size * HEAD_SHARE))
        kept = [(word, b"", n) for word, n in singles.items() if n >= least]
        kept += [(*pair, n) for pair, n in pairs.items() if n >= least]
        columns = zip(*kept) if kept else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                           zip(columns, (pa.binary(), pa.binary(), pa.int64()))],
                                          names=["word", "following", "n"])

    singles, pairs, size = Counter(), Counter(), 0
    for batch in batches:
        for text in batch.column(0):
            found = words(text.as_py())
            for start in range(0, len(found), BLOCK_WORDS):
                part = found[start:start + BLOCK_WORDS]
                singles.update(part)
                pairs.update(zip(part, part[1:]))
                size += len(part)
                if size >= BLOCK_WORDS:
                    yield report()
                    singles, pairs, size = Counter(), Counter(), 0
    yield report()


class Head:
    """The checksums of frequent words and pairs, from which those of longer features go on."""

    def __init__(self, frequent: list[tuple[bytes, bytes]]):
        self.words = {word: crc32(word) for word, following in frequent if not following}
        self.pairs = {(word, following): crc32(b" " + following, crc32(word)) for word, following in frequent if following}

    def checksums(self, text: list[bytes]) -> np.ndarray:
        """The checksum of every run of one to three words."""
        known, known_pairs = self.words.get, self.pairs.get
        spaced = [b" " + word for word in text]
        single = [known(word) or crc32(word) for word in text]
        double = [known_pairs(pair) or crc32(following, state)
                  for pair, following, state in zip(zip(text, text[1:]), spaced[1:], single)]
        triple = map(crc32, spaced[2:], double)
        return np.fromiter(chain(single, double, triple), np.int64)


def frequent_features(texts: DataFrame) -> Head:
    """The head of the ``text`` column: at most HEAD_SIZE words and pairs, whatever the size of the corpus."""
    counted = (texts.select(F.col("text").cast("string")).mapInArrow(_frequent, "word binary, following binary, n long")
               .groupBy("word", "following").agg(F.sum("n").alias("n")))
    top = counted.orderBy(F.desc("n"), "word", "following").limit(HEAD_SIZE).collect()
    return Head([(bytes(row["word"]), bytes(row["following"])) for row in top])


def bucket_totals(texts: DataFrame, head: Head, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(head.checksums(words(text.as_py())) % buckets, minlength=buckets)
        full = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(totals[full])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often each bucket occurs in the target, rounded down."""
    n_raw, n_target = int(raw.sum()) + len(raw), int(target.sum()) + len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * n_raw / ((s + 1) * n_target)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, head: Head) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; the weight adds up its features' gains."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(1):
                own = words(text.as_py())
                features = head.checksums(own) % len(gains)
                sums.append((len(own), len(features), int(gains[features].sum())))
            columns = np.array(sums, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        add_up, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousand times a document's own Gumbel-distributed number, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(chance))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight, score, rank``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Of the documents with at least 20 words, ``percent``
    in a hundred are drawn, and ``rank`` numbers them from the highest score
    on, ties by ``doc_id``; it is null for all others. A null text counts as
    empty and weighs 0. Repeated rows are ranked one after the other.

    Documents are ranked by one sort over many tasks: a row's rank is its place
    in its task plus the rows of the tasks before.
    """
    head = frequent_features(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    can_be_drawn = F.col("n_words") >= LEAST_WORDS
    # Written first, because a sort reads its input twice.
    weighed = write_and_reread(weigh(docs, gains, head).withColumn("score", F.col("weight") + noise(seed)))
    ordered = write_and_reread(
        weighed.orderBy(can_be_drawn.desc(), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place number the task, the lower 33 bits the row within it.
    task = F.shiftright("place", 33)
    tasks = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("rows"), F.count_if(can_be_drawn).alias("candidates"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    starts = tasks.select(F.col("task"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                          F.floor(F.sum("candidates").over(everywhere) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    # One row per task of the sort, so this side is small at any size.
    return ordered.join(F.broadcast(starts), task == F.col("task")).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
