import random
import re

from ludex.llm import jaccard_join
from ludex.llm.shingles import shingle_set
from tests.llm.corpus_rows import documents


def plain_set(text):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if word]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts):
    """Set sizes and components from comparing all pairs."""
    sets = [plain_set(text) for text in texts]
    label = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            overlap = len(own & sets[j])
            if own and sets[j] and 100 * overlap >= 80 * (len(own) + len(sets[j]) - overlap):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(own), label[i]) for i, own in enumerate(sets)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


def corpus():
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b", "A  B", "a b c", "a b c d e", "a b c d e f", "É b", "é b", "a b c d e"]
    shared = " ".join(f"s{i}" for i in range(60))
    for size in (6, 30, 150, 700):
        for _ in range(4):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [edited(rng, words, edits) for edits in (0, 0, 1, size // 60, size // 40, size // 25, size // 12)]
            texts.append(" ".join(words[:int(size * 0.8)]))
            texts.append(shared + " " + edited(rng, words, 2))
    return texts


def test_components_match_all_pairs(spark):
    texts = corpus()
    rows = jaccard_join.similar_components(documents(spark, texts, n="x", keys="x")).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == brute_force(texts)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    texts = [edited(rng, words, rng.randrange(6)) for _ in range(60)]
    rows = jaccard_join.similar_components(documents(spark, texts)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == brute_force(texts)


def test_one_of_each_component_stays(spark):
    texts = corpus()
    docs = documents(spark, texts, component_id="x")
    left = jaccard_join.drop_similar_documents(docs)
    assert left.columns == docs.columns
    assert {row["doc_id"] for row in left.collect()} == {i for i, (_, label) in brute_force(texts).items() if i == label}
    assert jaccard_join.similar_components(documents(spark, [])).collect() == []


def test_long_texts_and_words():
    text = f"a b {'y' * (1 << 20)} c d e f"
    assert len(shingle_set(text)) == 3
    assert len(shingle_set(text + " " + text)) == 7  # ten runs, of which the last three repeat the first
    assert set(shingle_set("a b c d e f")) < set(shingle_set("a b c d e f g"))
