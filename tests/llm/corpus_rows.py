"""Small tables with odd rows for the corpus operators."""

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts, **more):
    """One document per text, numbered from 0; ``more`` adds string columns that hold their own name."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(text or ""), *more) for i, text in
            enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join([DOCS, *(f"{name} string" for name in more)]))
