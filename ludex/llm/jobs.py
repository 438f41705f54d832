"""The corpus jobs: each applies one operator to the tables in a folder.

Every job takes ``(spark, source_dir)``, a folder holding ``documents``,
``pages``, ``embeddings`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (exact_dedup, extraction, jaccard_join, line_dedup, lm_scoring, mixing, neighbours, packing,
                       quality, resampling, secrets, url_filter)
from ludex.llm.url_filter import Rule

URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    sequences = packing.pack_documents(_table(spark, source_dir, "documents"), word_tokenizer())
    return sequences.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset")


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_dedup.equal_text_groups(_table(spark, source_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.drop_repeated_passages(_table(spark, source_dir, "documents"))


def evenly_mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated so that every source has the same expected share, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return (url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES, model)
            .select("page_id", "host", "path", "rule", "verdict", "unwanted"))


def _held_out() -> Column:
    """Documents whose labels are kept for measuring: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> quality.CompressionClassifier | None:
    """Fitted to those of ``docs`` whose labels are not held out."""
    labels = (_table(spark, source_dir, "labels").where(F.col("quality").isNotNull() & ~_held_out())
              .select("doc_id", F.col("quality").alias("label")))
    return quality.fit(labels, docs.select("doc_id", "text"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document and whether it counts as good."""
    docs = _table(spark, source_dir, "documents")
    scored = quality.score_documents(docs, quality_classifier(spark, docs, source_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return neighbours.nearest_by_inner_product(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extraction.main_text(_table(spark, source_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def trusted_text_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document reads like those labelled good, by two language models of the whole corpus."""
    good = _table(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return lm_scoring.score_documents(_table(spark, source_dir, "documents").select("doc_id", "text"), good)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the smallest id among those it is linked with by similar text."""
    return jaccard_join.similar_components(_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials; its source is taken for their owner.

    ``spans`` lists all of them, ``base_sha256`` is a checksum of the list without random-looking runs, and
    ``n_examples`` counts those whose value is a widely copied example.
    """
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda span: span["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["is_example"])).cast("long").alias("n_examples"))


def documents_like_the_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight, and its rank if it is among the 5 in 100 drawn for reading like the benchmark texts."""
    drawn = resampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
