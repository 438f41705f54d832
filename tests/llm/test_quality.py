import random

from ludex.llm import quality


def sentences(rng, n, shout):
    words = "the river ran past old mills and quiet fields where people worked until evening came".split()
    picked = [rng.choice(words) + rng.choice(["", "ly", "ing", "s"]) for _ in range(n)]
    return " ".join(f"{word.upper()}!!" for word in picked) if shout else " ".join(picked) + "."


def labelled(spark, n=240):
    rng = random.Random(5)
    rows = [(i, sentences(rng, rng.randint(5, 900), i % 4 == 0), int(i % 4 != 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def fit(rows):
    return quality.fit(rows.select("doc_id", "label"), rows.select("doc_id", "text"))


def test_held_out_accuracy(spark):
    rows = labelled(spark)
    classifier = fit(rows.where("doc_id < 160"))
    scored = quality.score_documents(rows.where("doc_id >= 160"), classifier).collect()
    assert len(scored) == 80
    assert sum((row["score"] >= 0.5) == (row["doc_id"] % 4 != 0) for row in scored) >= 76


def test_odd_rows(spark):
    classifier = fit(labelled(spark))
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 100_000, "x"), (3, "word", "x")],
                                 "doc_id long, text string, score string")
    rows = quality.score_documents(docs, classifier).collect()
    assert sorted(row["doc_id"] for row in rows) == [1, 2, 3, 3] and all(0 <= row["score"] <= 1 for row in rows)
    assert quality.score_documents(docs.limit(0), classifier).collect() == []


def test_one_label_gives_no_classifier(spark):
    rows = labelled(spark)
    assert fit(rows.where("label = 1")) is None
    assert {row["score"] for row in quality.score_documents(rows, None).collect()} == {0.5}
