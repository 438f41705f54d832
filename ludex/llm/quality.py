"""Score text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with each. The difference of the two
sizes over their sum, and how small the text becomes at all, go through a
logistic curve fitted to labelled texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are compressed in blocks of this many bytes, so that a long text does not become its own dictionary.
BLOCK = 4096
DICTIONARY_BYTES = 1 << 16
# Labelled texts of each class that a fit reads at most, chosen by a hash of their ids.
EXAMPLES = 2000


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


class _Sizes:
    """Compresses texts with both dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(data), write_checksum=False, write_content_size=False,
            write_dict_id=False) for data in dictionaries]

    def measures(self, text: str | None) -> tuple[float, ...]:
        """What the curve weighs: the size difference, and how far and how evenly the text shrinks."""
        blocks = _blocks(text or "")
        if not blocks:
            return 0.0, 0.0, 0.0
        good, bad = ([len(compressor.compress(block)) for block in blocks] for compressor in self.compressors)
        ratio = (sum(good) + sum(bad)) / (2 * sum(map(len, blocks)))
        return (sum(bad) - sum(good)) / (sum(bad) + sum(good)), ratio, ratio * ratio


@dataclass
class CompressionClassifier:
    """Two dictionaries (good, bad) and the curve: weights of the standardised measures, the constant last."""

    dictionaries: tuple[bytes, bytes]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, measures: np.ndarray) -> np.ndarray:
        values = (measures - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(values @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _dictionary(texts: list[str]) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: all of them serve
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _logistic_fit(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton's method with a small penalty; the constant's weight comes last."""
    x = np.hstack([values, np.ones((len(values), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 0.1 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def fit(labels: DataFrame, docs: DataFrame, examples: int = EXAMPLES) -> CompressionClassifier | None:
    """Fit to ``labels`` (``doc_id, label``: 1 good, 0 bad) of ``docs`` (``doc_id, text``).

    Of each class the ``examples`` documents with the smallest hash of
    ``doc_id`` are read to the driver with their whole texts: one half builds
    the dictionary, the other fits the curve. None unless both labels occur.
    """
    chosen = None
    for label in (1, 0):
        own = (labels.where(F.col("label") == label).select(F.col("doc_id").alias("chosen_id"), "label")
               .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(examples))
        chosen = own if chosen is None else chosen.union(own)
    # The chosen ids are few by definition, so the documents stay where they are.
    rows = sorted(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
                  .select("chosen_id", "label", "text").collect(), key=lambda row: row["chosen_id"])
    texts = [[row["text"] or "" for row in rows if row["label"] == label] for label in (1, 0)]
    if not all(texts):
        return None
    dictionaries = (_dictionary(texts[0][::2]), _dictionary(texts[1][::2]))
    sizes = _Sizes(dictionaries)
    unseen = [own[1::2] or own for own in texts]
    measures = np.array([sizes.measures(text) for own in unseen for text in own])
    good = np.repeat([1, 0], [len(own) for own in unseen])
    centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    return CompressionClassifier(dictionaries, centre, scale, _logistic_fit((measures - centre) / scale, good))


def score_documents(docs: DataFrame, classifier: CompressionClassifier | None) -> DataFrame:
    """One row per document: ``doc_id, score`` from 0 (bad) to 1 (good).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Without a classifier every score is one half.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    if classifier is None:
        return docs.select(ids, F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(classifier.dictionaries)
        for batch in batches:
            measures = np.array([sizes.measures(text.as_py()) for text in batch.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classifier.scores(measures))],
                                             names=["doc_id", "score"])

    return docs.select(ids, F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, classifier: CompressionClassifier | None, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns; all of them without a classifier.

    Rows are scored where they lie and nothing is shuffled. ``docs`` needs ``text``.
    """
    if classifier is None:
        return docs
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(classifier.dictionaries)
        for batch in batches:
            measures = np.array([sizes.measures(own.as_py()) for own in batch.column(text)]).reshape(-1, 3)
            yield batch.filter(pa.array(classifier.scores(measures) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
