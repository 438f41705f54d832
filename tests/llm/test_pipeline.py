import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.write_and_reread(stage(spark, docs, medium_dir))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert docs.select("doc_id").distinct().count() == sizes[-1]


def test_run_packs_what_is_left(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir)
    assert sequences.where("length > 4096 or octet_length(token_ids) <> 4 * length").count() == 0
    assert sequences.count() == sequences.select("sequence_id").distinct().count() > 0


def test_null_texts_and_columns_of_any_name_pass_every_stage(spark, small_dir):
    names = ["copy", "score", "_positions", "_parts", "keep_id", "component_id", "text_sha256"]
    source = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    nothing = source.limit(1).selectExpr("-1L AS doc_id", "CAST(NULL AS STRING) AS text", "lang", "source", "n_chars")
    docs = source.select("doc_id", "text", "lang", "source", "n_chars").unionByName(nothing)
    docs = docs.selectExpr("*", *[f"concat('{name}', doc_id) AS `{name}`" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_and_reread(stage(spark, docs, small_dir))
        assert docs.columns[5:] == names
    rows = docs.collect()
    assert rows and all(row[name] == f"{name}{row['doc_id']}" for row in rows for name in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() > 0


def test_no_documents_give_no_sequences(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.write_and_reread(stage(spark, docs, small_dir))
    assert docs.count() == 0
