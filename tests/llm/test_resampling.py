import math
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np

from ludex.llm import resampling
from tests.llm.corpus_rows import documents


def plain_features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(found), [crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in (1, 2, 3)
                        for i in range(len(found) - n + 1)]


def plain_draw(texts, target, percent):
    """The whole draw in plain loops, in the order of the ids."""
    features = {i: plain_features(text) for i, text in texts.items()}
    s, t = [0] * 10_000, [0] * 10_000
    for counts, own in ((s, [f for _, f in features.values()]), (t, [plain_features(text)[1] for text in target])):
        for bucket in (bucket for some in own for bucket in some):
            counts[bucket] += 1
    rows = {}
    for i, (n_words, own) in features.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000))))
                     for b in own)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None]
    long = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(long[:len(long) * percent // 100], 1):
        rows[i][4] = rank
    return rows


def test_draw_matches_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 500)
    chance = random.Random(3)
    vocabulary = ["The", "the", "CAT", "Éa", "ﬁ", "x1", "sat", "on", " ", "naïve", "ЖЖ", "dog", "it's"]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(60))) for _ in range(300)]
    texts += [None, "", "1 2 3", "word " * 5000, "a, b; c\td\ne"]
    target = ["the cat sat on the cat", None, "sat on ﬁ " * 20]
    docs = documents(spark, texts, weight="").repartition(7)
    result = {row["doc_id"]: list(row)[1:] for row in resampling.resample(
        docs, spark.createDataFrame([(text,) for text in target], "text string"), 20).collect()}
    assert result == plain_draw(dict(enumerate(texts)), target, 20)
    assert sum(row[4] is not None for row in result.values()) > 20


def test_head_changes_no_checksum():
    text = resampling.words("The cat and the cat and a dog")
    head = resampling.Head([(b"the", b""), (b"cat", b""), (b"the", b"cat"), (b"cat", b"and")])
    assert np.array_equal(head.checksums(text), resampling.Head([]).checksums(text))


def test_empty_tables(spark):
    no_target = spark.createDataFrame([], "text string")
    assert resampling.resample(documents(spark, []), no_target).collect() == []
    assert [row["rank"] for row in resampling.resample(documents(spark, ["a b"]), no_target).collect()] == [None]


def test_repeated_rows_are_ranked_one_after_the_other(spark):
    docs = documents(spark, ["some words " * 15])
    result = resampling.resample(docs.union(docs), docs, 100).collect()
    assert sorted(row["rank"] for row in result) == [1, 2]
