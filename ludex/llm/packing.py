"""Pack documents into training sequences that never cross a document.

Every document is tokenised and cut into pieces whose lengths are powers of
two: as many pieces of the longest length as fit, then one piece for each set
bit of the rest. Each piece is a sequence of its own, and sequences of equal
length form a bucket, so a batch drawn from one bucket needs no padding.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 2
MAX_LENGTH = 4096
# Word stems a worker remembers, about 200 MB; a full table starts afresh.
REMEMBERED = 800_000
# Characters of text tokenised at a time.
SLICE = 8_000_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("token_ids", pa.binary()),
])


class WordIds:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer drops white space and never joins what a space separates, so
    a text's ids are its words' ids in a row, and each word is encoded once.
    Punctuation after a word is encoded apart from it too, and letters are
    lower-cased, so "The" and "the," share the ids of "the".
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def _encode(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            encoded = self.tokenizer.encode(part, add_special_tokens=False).ids
            ids = self.known[part] = struct.pack(f"<{len(encoded)}I", *encoded)
        return ids

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if not stem.isalnum():
            return self._encode(word)
        ids = self._encode(stem.lower() if stem.isascii() else stem)
        return ids + self._encode(word[len(stem):]) if len(stem) < len(word) else ids

    def text_ids(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; the texts hold no null."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        encoded = [self._word(word) for word in words.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        begins = np.cumsum(sizes) - sizes
        used = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[used])])
        taken = np.repeat(begins[used] - ends[:-1], sizes[used])
        taken += np.arange(len(taken))
        return np.split(ids[taken], ends[split.offsets.to_numpy()[1:-1] - split.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """The worker's own tables, which later tasks of the same worker find filled."""
    return WordIds(tokenizer_json)


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """The lengths of a document's pieces, longest first; ``max_length`` is a power of two."""
    whole, rest = divmod(n_tokens, max_length)
    return [max_length] * whole + [1 << bit for bit in reversed(range(max_length.bit_length())) if rest >> bit & 1]


def _cutter(tokenizer_json: str, end_id: int, max_length: int) -> Callable[[Iterator[pa.RecordBatch]],
                                                                         Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            first = 0
            while first < len(ids):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + SLICE)))
                yield _pieces(ids[first:last], words.text_ids(texts[first:last]), end, max_length)
                first = last
    return cut


def _pieces(doc_ids: list[int], tokens: list[np.ndarray], end: bytes, max_length: int) -> pa.RecordBatch:
    rows = []
    for doc_id, own in zip(doc_ids, tokens):
        data, n_tokens, start = own.tobytes() + end, len(own) + 1, 0
        for length in piece_lengths(n_tokens, max_length):
            rows.append((doc_id, start, length, n_tokens, data[4 * start:4 * (start + length)]))
            start += length
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)],
                                      schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_OF_DOCUMENT,
                   max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, token_ids, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, and an empty document is one sequence holding only
    ``end_id``. Repeated rows give sequences of their own. ``token_ids`` holds
    the ids as little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before the sequence, and ``length`` is its bucket.

    Texts are read once and nothing is shuffled. ``sequence_id`` follows from
    the position in the input, so a task that runs again gives the same ids.
    The tokenizer's definition is read here and travels with the job, so
    workers need no copy of the file.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        cut = _cutter(file.read(), end_id, max_length)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, token_ids binary")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write one folder per sequence length, from which a trainer draws batches of equal length."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)
