import random
from collections import Counter

import pytest

from ludex.llm import spelling
from tests.llm.corpus_rows import documents


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def plain_groups(counts, ratio=5):
    """Every pair of words compared."""
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return rows


def table(spark, counts):
    return spark.createDataFrame([(*row, "x") for row in counts.items()], "word string, n long, gram string")


@pytest.mark.parametrize("dictionary, block", [(5_000, 1_000), (20, 3)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, dictionary, block):
    monkeypatch.setattr(spelling, "DICTIONARY", dictionary)
    monkeypatch.setattr(spelling, "LIST", block)
    chance = random.Random(5)
    counts = {}
    while len(counts) < 900:
        word = "".join(chance.choices(["an", "ban", "é", "a", "nd", "ö", "b"], k=chance.randrange(1, 7)))
        counts[word] = chance.choice([5, 5, 6, 25, 30, 150, 800, 5000])
    assert {tuple(row) for row in spelling.group_spellings(table(spark, counts)).collect()} == plain_groups(counts)


def test_a_long_chain_of_forms_ends_at_its_root(spark):
    counts = {"a" * length: 6 ** length for length in range(1, 20)}
    rows = spelling.group_spellings(table(spark, counts)).collect()
    assert {row["root"] for row in rows} == {"a" * 19}


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "REMEMBERED", 2)
    texts = ["Straße STRASSE straße, Éclair éclair", None, "", "short x1letters2 " * 30_000, "don't Éclair Éclair", "ŁaŁetters"]
    counts = {row["word"]: row["n"] for row in spelling.count_words(documents(spark, texts, word=""), 6, 2).collect()}
    # Only A-Z change to lower case, and letters outside Latin-1 end a word.
    assert counts == Counter({"straße": 2, "Éclair": 3, "letters": 30_000})


def test_empty_table(spark):
    assert spelling.group_spellings(spelling.count_words(documents(spark, []))).collect() == []
