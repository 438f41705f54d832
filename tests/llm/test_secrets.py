import random
import re

from ludex.llm import secrets
from tests.llm.corpus_rows import documents

# All credentials here are made up for the tests.
HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "ABCDEFGH12345678"
RANDOM = "Zx81kPq0LmT7vB2nR9sW4yHc5dJf"


def plain_spans(text):
    """The base spans, with the patterns as they are defined: match first, then drop what is too short."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in (("assign", "(?ai)" + assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20),
                                        ("hex", "[0-9a-f]+", 0, 24)):
        found += [(match.start(), kind, match.end()) for match in re.finditer(pattern, text)
                  if len(match[group]) >= least]
    return sorted(found, key=lambda span: (span[0], ["assign", "access", "hex"].index(span[1])))


def spans(text):
    return [(start, secrets.KINDS[kind], end) for start, kind, end, _ in secrets.candidates(text)]


def test_spans_match_plain_patterns():
    parts = ["token", "TOKEN ", "api_key", "apikey", "password", "Passwd", " = ", ":", "='", '"', "abc", "AKIA", "Z9" * 8,
             HEX, "é ", "\n", " ", "😀", "ſecret=abcdefgh", "toKen=abcdefgh", "a" * 24, "x.y/z+w-", "token=token=secret1"]
    chance = random.Random(7)
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randrange(12)))
        assert [span for span in spans(text) if span[1] != "random"] == plain_spans(text)


def test_random_runs_leave_other_spans_and_words_alone():
    assert spans(f"see {RANDOM} there") == [(4, "random", 4 + len(RANDOM))]
    assert [kind for _, kind, _ in spans(f"token={RANDOM}")] == ["assign"]
    assert spans("Donaudampfschifffahrtsgesellschaft and https/www_example_com/articles/2024/index") == []


def test_copied_examples_are_told_from_live_secrets(spark):
    texts = [f"use token = {HEX}"] * 8 + [f"é my {KEY} and {RANDOM}", None, "", "no secret", "word " * 50_000 + HEX]
    rows = [(i, text, f"owner{i}", "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[8]], "doc_id long, text string, source string, found string")
    result = secrets.find_secrets(docs).collect()
    assert sorted(row["doc_id"] for row in result) == sorted([*range(13), 8])
    by_id = {row["doc_id"]: row["spans"] for row in result}
    assert [(s["kind"], s["repositories"], s["owners"], s["is_example"]) for s in by_id[0]] == [
        ("assign", 9, 9, True), ("hex", 9, 9, True)]
    assert [(s["kind"], s["start"], s["end"], s["is_example"]) for s in by_id[8]] == [
        ("access", 5, 25, False), ("random", 30, 30 + len(RANDOM), False)]
    assert by_id[9] == by_id[10] == by_id[11] == []
    assert by_id[12][0]["start"] == 250_000


def test_random_runs_that_many_owners_share_are_no_secrets(spark):
    texts = [f"sample {RANDOM}"] * 6
    docs = spark.createDataFrame([(i, text, f"owner{i}") for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string")
    assert [row["spans"] for row in secrets.find_secrets(docs).collect()] == [[]] * 6
    few = secrets.find_secrets(docs.where("doc_id < 2")).collect()
    assert [[span["owners"] for span in row["spans"]] for row in few] == [[2], [2]]


def test_empty_table(spark):
    assert secrets.find_secrets(documents(spark, [])).collect() == []
