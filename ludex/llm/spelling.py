"""Group the spelling variants of a corpus' words, found through an index of variable-length grams.

Two words are near when one inserted, deleted or replaced character turns one
into the other. To find all near words without comparing every pair, words are
taken apart into grams: from each character on, the shortest piece that is not
frequent among all words. A dictionary of the frequent pieces decides this, so
a gram depends on its own characters alone, and one edit changes only the grams
that cover it. The index holds each word's rarest grams, as many as it takes
for no single edit to touch them all. Near words then always share one of them.
Words are compared within bands of two neighbouring lengths, and the longer the
words of a band, the longer its grams may be.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread

# Latin letters with or without accents; a word is a run of them as long as possible.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_WORD = 6
FEWEST_OCCURRENCES = 5
# A near word is taken for the right spelling when it occurs so many times as often.
FORM_RATIO = 5

SHORTEST_GRAM = 2
LONGEST_GRAM = 8
# A piece is frequent when it occurs more often than one word in so many has it. As a word has few pieces, this
# also bounds the dictionary: some hundred thousand pieces at most, for any number of words.
DICTIONARY = 5_000
# Words of one gram that are compared in one step; longer lists are dealt into blocks.
LIST = 1_000
# Distinct words that a task counts before it passes them on.
REMEMBERED = 500_000
END = "\0"


def count_words(docs: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_OCCURRENCES) -> DataFrame:
    """``word, n``: the words of the ``text`` column, A-Z as a-z, that have ``shortest`` characters and occur ``fewest`` times.

    All texts are counted whole; a null text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > REMEMBERED:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)
            .select(F.col("word").cast("string").alias("word"), "n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    # The lower case of bytes changes only A-Z.
    return pa.RecordBatch.from_arrays([pa.array([word.encode().lower() for word in counts], pa.binary()),
                                       pa.array(counts.values(), pa.int64())], names=["word", "n"])


def frequent_pieces(words: DataFrame) -> dict[str, int]:
    """The pieces that more than one word in DICTIONARY has, with how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(word[start:start + length] for word in (word + END for word in batch.column(0).to_pylist())
                             for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1) for start in range(len(word) - length + 1))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["piece", "n"])

    pieces = words.select("word").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {row["piece"]: row["n"] for row in pieces.where(F.col("n") > words.count() / DICTIONARY).collect()}


def index_grams(word: str, band: int, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The grams of ``word`` in the index of a band, each with its start: the rarest ones that no single edit can all change.

    A band holds words of ``band`` characters and of one more. Its grams are at most half as long, so that an edit
    never changes them all.
    """
    text, longest = word + END, min(LONGEST_GRAM, max(SHORTEST_GRAM, (band + 1) // 2))
    grams = []
    for start in range(len(text)):
        end = min(start + SHORTEST_GRAM, len(text))
        while text[start:end] in frequent and end < min(start + longest, len(text)):
            end += 1
        gram = text[start:end]
        # Every word has the end mark alone, so it only serves words too short for anything else.
        grams.append((frequent.get(gram, 0) if gram != END else math.inf, gram, start))
    grams.sort()
    # An edit changes the grams that cover its place; all those taken so far cover last_start to first_end.
    last_start, first_end, taken = 0, len(text), 0
    for taken, (_, gram, start) in enumerate(grams):
        if last_start >= first_end and gram != grams[taken - 1][1]:
            return [(gram, start) for _, gram, start in grams[:taken]]
        last_start, first_end = max(last_start, start), min(first_end, start + len(gram))
    return [(gram, start) for _, gram, start in grams]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every two of the distinct ``words`` (``word, n``) that one edit apart, in both directions."""
    frequent = frequent_pieces(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for band in (len(word), len(word) - 1):
                    for gram, start in index_grams(word, band, frequent):
                        # Before an edit, a gram keeps its distance from the word's start, after it that from the end.
                        rows += (band, gram, start, word, n), (band, gram, start - len(word) - 1, word, n)
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int32(), pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                             names=["band", "gram", "place", "word", "n"])

    entries = write_and_reread(words.select("word", "n").mapInArrow(
        index, "band int, gram string, place int, word string, n long"))
    key = ["band", "gram", "place"]
    lists = entries.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    # Written, so that the blocks of a long list go to different tasks.
    entries = write_and_reread(entries.join(lists, key).select(
        F.xxhash64(*key).alias("list"), (F.char_length("word") > F.col("band")).alias("is_longer"), "word", "n",
        F.ceil(F.col("size") / LIST).cast("int").alias("blocks")))
    own = entries.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")).drop("blocks")
    others = entries.where(~F.col("is_longer")).select(
        "list", F.col("word").alias("near"), F.col("n").alias("near_n"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # Two words of the same length meet both ways round, two of different lengths only as longer and shorter.
    pairs = own.join(others, ["list", "block"]).where(
        (F.col("is_longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    # A pair can share several grams. Dealing by word alone serves this step and grouping by word after it.
    return pairs.select(both).repartition("word").distinct()


def follow_to_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word reached by following forms, which never lead back.

    Each round doubles the length of the chains that are followed.
    """
    steps = write_and_reread(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = write_and_reread(steps.join(further, "root", "left").select("word", "root", "next"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return steps


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` needs ``word`` and how often it occurs, ``n``; no word may come twice.
    A word's ``form`` is the most frequent of its ``n_near`` near words (ties:
    the first in code-point order), if that occurs at least ``ratio`` times as
    often, else null; ``form_n`` is how often. Its ``root`` is the end of the
    chain of forms, the word itself where it has none.
    """
    words = write_and_reread(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = write_and_reread(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = follow_to_roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
