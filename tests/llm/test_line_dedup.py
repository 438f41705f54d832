from ludex.llm import line_dedup
from tests.llm.corpus_rows import documents


def brute_force(texts):
    """Remove each line that lies in a three-line window seen at an earlier place."""
    seen, gone = set(), {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        lines = [(n, line.strip(" ")) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        for k in range(len(lines) - 2):
            window = tuple(line for _, line in lines[k:k + 3])
            if window in seen:
                gone[i].update(n for n, _ in lines[k:k + 3])
            seen.add(window)
    return {i: None if text is None else "\n".join(
        line for n, line in enumerate(text.split("\n")) if n not in gone[i]) for i, text in enumerate(texts)}


TEXTS = ["a\nb\nc\nd\ne", "x\na\nb\nc\ny", "a\nb", None, "", "b\nc\nd\n\ne\nz", "q\nq\nq\nq\nq", " a\nb \n\nc", "a\nb\nc\nd\ne",
         "\n\n\n\n", "a\nc\nb"]


def test_later_passages_go(spark):
    docs = documents(spark, TEXTS, removed_lines="x", positions="x")
    cleaned = line_dedup.drop_repeated_passages(docs)
    rows = cleaned.collect()
    assert {row["doc_id"]: row["text"] for row in rows} == brute_force(TEXTS)
    assert {row["doc_id"]: row["removed_lines"] for row in rows}[1] == 3
    assert sorted(cleaned.columns) == sorted(docs.columns)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_passages(documents(spark, [])).collect() == []


def test_columns_of_any_name_keep_their_values(spark):
    names = ["_positions", "_gone_id", "_sentences", "_left", "hash_a", "line"]
    docs = documents(spark, TEXTS, **dict.fromkeys(names, "x"))
    rows = line_dedup.drop_repeated_passages(docs).collect()
    assert {row["doc_id"]: row["text"] for row in rows} == brute_force(TEXTS)
    assert all(row[name] == name for row in rows for name in names)


def cleaned(spark, texts):
    rows = line_dedup.drop_repeated_passages(documents(spark, texts)).collect()
    return [row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_passages_within_lines_go(spark):
    one = "Rain fell on the harbour. The boats stayed in. Nobody fished that day."
    long = " ".join(f"word{i}" for i in range(60))
    texts = [f"{one} Then it stopped.", f"A new start. {one}\nAnother end.", f"{long}\nfirst", f"Before.\n{long}\nAfter.\nEnd.",
             "Only this. And that.", "Only this. And that.", f"{one}\n\nKept."]
    assert cleaned(spark, texts) == [texts[0], "A new start.\nAnother end.", texts[2], "Before.\nAfter.\nEnd.",
                                     texts[4], "", "\nKept."]


def test_short_common_sentences_stay(spark):
    texts = ["Thank you. See below.  The first text is about ships.", "Thank you. See below. Here we speak of trees.\nThe end.",
             "Thank you.", "A word on birds. Thank you. See below.", "See below. Thank you.\nThe end."]
    assert cleaned(spark, texts) == texts
