"""Score documents by cross-entropy difference between two language models.

A target model is counted from trusted texts, a background model from the whole
corpus. Both count words and pairs of words over the same vocabulary, with the
same smoothing. A document's score is its mean loss per word under the target
model less that under the background model: the lower, the more it reads like
the trusted texts.

The counts grow with the corpus, so no machine holds a whole model. Documents
are dealt into slices that fit a task; each slice counts its words and pairs.
Ranges of keys, as many as slices, add these counts up over all slices, and each
slice gets back the sums for its own keys. Keys and counts travel as packed
arrays, which take half the disk of a row for each key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.shingles import mixed, word_hashes

# How strongly a shorter context speaks where a longer one was rarely seen.
SMOOTHING = 4.0
# A word never seen is taken for one of so many.
UNSEEN_WORDS = 1 << 20
# Bytes of text in a slice.
SLICE = 8_000_000

# Stands after the last word of each text, and so before the first of the next.
BOUNDARY = np.uint64(1)
# The key under which all words are counted.
ALL_WORDS = 2
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest bytes first: the zeros of small numbers then lie together and compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_py(), np.uint8).reshape(8, -1).T).view(kind).ravel()


class _Slice:
    """The words and pairs of some texts: ``keys`` in order, and how often each occurs in all texts."""

    def __init__(self, docs: pa.Table):
        texts = [word_hashes((text.as_py() or "").encode("utf-8", "replace")) for text in docs["text"]]
        texts = [np.append(words, BOUNDARY) if len(words) else words for words in texts]
        self.sizes = np.array([len(words) for words in texts])
        words = np.concatenate(texts)
        pairs = mixed(np.roll(words, 1) * _PLACE + words)
        keys = np.concatenate([words, pairs, np.full(len(words), ALL_WORDS, np.uint64)])
        self.keys, self.places = np.unique(keys, return_inverse=True)

    def counts(self, texts: np.ndarray | None = None) -> np.ndarray:
        """How often each key occurs in all texts, or in those marked in ``texts``."""
        places = self.places if texts is None else self.places[np.tile(np.repeat(texts, self.sizes), 3)]
        return np.bincount(places, minlength=len(self.keys))

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """The mean loss in nats of each text's words after the word before, under a model with these counts."""
        word, pair, total = counts[self.places].reshape(3, -1)
        chance = (word + SMOOTHING / UNSEEN_WORDS) / (total + SMOOTHING)
        chance = (pair + SMOOTHING * chance) / (np.roll(word, 1) + SMOOTHING)
        texts = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(texts, -np.log(chance), len(self.sizes)) / np.maximum(self.sizes, 1)


def _add_up(counts: pa.Table) -> pa.Table:
    """The sums over all slices of one range's counts, for each slice in the order of its keys."""
    keys = [np.cumsum(_unpack(steps, np.uint64), dtype=np.uint64) for steps in counts["key_steps"]]
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(own) for own in keys])[:-1]
    sums = {}
    for name in ("background", "target"):
        total = np.bincount(places, np.concatenate([_unpack(own) for own in counts[name]]), len(found)).astype(np.int64)
        sums[name] = pa.array([_pack(own) for own in np.split(total[places], ends)], pa.binary())
    return pa.table({"slice": counts["slice"], "key_range": counts["key_range"], **sums})


def _score(docs: pa.Table, sums: pa.Table) -> pa.Table:
    own = _Slice(docs)
    losses = {name: np.zeros(len(own.sizes)) for name in ("background", "target")}
    if sums.num_rows:  # none where no text has a word
        sums = sums.sort_by("key_range")
        losses = {name: own.losses(np.concatenate([_unpack(part) for part in sums[name]])) for name in losses}
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": own.sizes.astype(np.int64), "target_loss": losses["target"],
                     "background_loss": losses["background"], "score": losses["target"] - losses["background"]})


def count_by_slice(docs: DataFrame, targets: DataFrame, ranges: int) -> DataFrame:
    """How often each word and pair of words occurs in each slice, one row per slice and range of keys.

    ``targets`` holds the ``doc_id`` of the target texts, dealt into the same slices.
    ``key_steps`` holds the distance of each key from the one before.
    """
    def count(docs: pa.Table, targets: pa.Table) -> pa.Table:
        if not docs.num_rows:  # ids without a document
            return docs_without_words
        own = _Slice(docs)
        is_target = np.isin(docs["doc_id"], targets["doc_id"]) if targets.num_rows else np.zeros(docs.num_rows, bool)
        cuts = np.searchsorted(own.keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
        keys, background, target = (np.split(values, cuts) for values in (own.keys, own.counts(), own.counts(is_target)))
        full = [i for i in range(ranges) if len(keys[i])]
        return pa.table({
            "slice": pa.array([docs["slice"][0].as_py()] * len(full), pa.int64()), "key_range": pa.array(full, pa.int64()),
            "key_steps": pa.array([_pack(np.diff(keys[i], prepend=np.uint64(0))) for i in full], pa.binary()),
            "background": pa.array([_pack(background[i]) for i in full], pa.binary()),
            "target": pa.array([_pack(target[i]) for i in full], pa.binary())})

    docs_without_words = pa.table({name: pa.array([], kind) for name, kind in (
        ("slice", pa.int64()), ("key_range", pa.int64()), ("key_steps", pa.binary()), ("background", pa.binary()),
        ("target", pa.binary()))})
    return docs.groupBy("slice").cogroup(targets.groupBy("slice")).applyInArrow(
        count, "slice long, key_range long, key_steps binary, background binary, target binary")


def total_bytes(docs: DataFrame) -> int:
    """The size of all texts in UTF-8."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def score_documents(docs: DataFrame, targets: DataFrame, text_bytes: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, target_loss, background_loss, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``targets`` the ``doc_id`` of each trusted text; other columns are
    ignored. Every text counts for the background model, trusted ones for the target model as well.
    Words end at white space, A-Z count as a-z, and a text's end is one more token. A
    text without words has no tokens, and zero as losses and score. Without any
    target text the target model knows nothing and finds every word alike.
    ``text_bytes`` is the size of all texts; unless given, ``docs`` is read once more for it.
    """
    slices = (total_bytes(docs) if text_bytes is None else text_bytes) // SLICE + 1
    own_slice = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(slices)).alias("slice")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    # The ids go to the texts, so that the texts are shuffled only once.
    dealt = docs.select(own_slice, doc_id, F.col("text").cast("string").alias("text"))
    sums = count_by_slice(dealt, targets.select(own_slice, doc_id), slices).groupBy("key_range").applyInArrow(
        _add_up, "slice long, key_range long, background binary, target binary")
    return dealt.groupBy("slice").cogroup(sums.groupBy("slice")).applyInArrow(
        _score, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")
