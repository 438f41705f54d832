import math
from collections import Counter

import pytest

from ludex.llm import lm_scoring

TEXTS = [("the cat sat on the mat", True), ("the dog sat on the log", True), ("zq xj zq xj kv zq", False), (None, None),
         ("", True), ("the cat é", None), ("a " * 60_000, False), ("the cat sat on the mat", False)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, target, "x") for i, (text, target) in enumerate(rows)],
                                 "doc_id long, text string, is_target boolean, score string")


def score(spark, rows):
    docs = table(spark, rows)
    return lm_scoring.score_documents(docs, docs.where("is_target")).collect()


def tokens(text):
    """The words of a text between two marks for its ends."""
    words = (text or "").split()
    return [None, *words, None] if words else []


def plain_loss(text, corpus):
    """The mean loss of a text's words under a word pair model counted with dictionaries."""
    words, pairs = Counter(), Counter()
    for other in map(tokens, corpus):
        words.update(other[1:])
        pairs.update(zip(other, other[1:]))
    k, total, own = lm_scoring.SMOOTHING, 0.0, tokens(text)
    for before, word in zip(own, own[1:]):
        chance = (words[word] + k / lm_scoring.UNSEEN_WORDS) / (sum(words.values()) + k)
        total -= math.log((pairs[before, word] + k * chance) / (words[before] + k))
    return total / max(len(own) - 1, 1)


@pytest.mark.parametrize("size", [lm_scoring.SLICE, 20_000])
def test_losses_match_plain_counts(spark, monkeypatch, size):
    monkeypatch.setattr(lm_scoring, "SLICE", size)  # all texts in one slice, or in several
    rows = {row["doc_id"]: row for row in score(spark, TEXTS)}
    everything = [text or "" for text, _ in TEXTS]
    target = [text or "" for text, is_target in TEXTS if is_target]
    for i in (0, 1, 2, 5, 7):
        assert abs(rows[i]["target_loss"] - plain_loss(TEXTS[i][0], target)) < 1e-4
        assert abs(rows[i]["background_loss"] - plain_loss(TEXTS[i][0], everything)) < 1e-4
    assert rows[0]["score"] == rows[7]["score"] < rows[2]["score"]
    assert (rows[3]["n_tokens"], rows[3]["score"], rows[4]["score"]) == (0, 0.0, 0.0)


def test_empty_table(spark):
    assert score(spark, []) == []


def test_word_order_counts(spark):
    # The same words, and so nearly the same letters, in the order of the trusted texts and in another.
    texts = [("red fox runs over old stone walls", True)] * 5 + [("walls stone old over runs fox red", False)] * 5
    rows = {row["doc_id"]: row for row in score(spark, texts)}
    assert rows[0]["n_tokens"] == 8
    assert rows[0]["score"] < rows[5]["score"] - 1


def test_counts_grow_with_the_corpus(spark):
    def keys(n):
        # Made-up words of few letters: new texts bring new pairs of words, but hardly new letters.
        texts = [(" ".join(f"{(i * 37 + k * k) % 101:07b}" for k in range(50)), False) for i in range(n)]
        docs = table(spark, texts).selectExpr("0L AS slice", "doc_id", "text")
        return lm_scoring.count_by_slice(docs, spark.createDataFrame([(0, 0)], "slice long, doc_id long"), 3).selectExpr("sum(length(key_steps)) / 8").first()[0]

    assert keys(40) > 3 * keys(4)
