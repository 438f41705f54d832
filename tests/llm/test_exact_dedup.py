import hashlib
import re
from collections import defaultdict

from ludex.llm import exact_dedup
from tests.llm.corpus_rows import documents

TEXTS = ["a b", "ab", " a  b", "ab\n", None, "", "\t\n", "A b", "a b", "long " * 3000, "long" * 3000, "c", "a b"]


def expected(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(own)[1], len(own), min(own)[1] == doc_id, hashlib.sha256(body.encode()).hexdigest())
            for body, own in groups.items() for _, doc_id in own}


def test_groups_match_a_plain_count(spark):
    rows = exact_dedup.equal_text_groups(documents(spark, TEXTS, keep_id="x", body="x")).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in rows} == expected(TEXTS)


def test_kept_rows_keep_their_columns(spark):
    docs = documents(spark, TEXTS, keep_id="x")
    left = exact_dedup.drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert {row["doc_id"] for row in left.collect()} == {i for i, row in expected(TEXTS).items() if row[2]}


def test_empty_table(spark):
    assert exact_dedup.equal_text_groups(documents(spark, [])).collect() == []
