"""From crawled documents to training sequences, one stage after the other.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it, so a stage never repeats
another's work and a run survives lost executors. A null text counts as empty,
an empty table gives an empty result, and further columns keep their values
up to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.llm import exact_dedup, jaccard_join, jobs, mixing, packing, quality
from ludex.operators.common import unused_name
from ludex.sources.scratch import write_and_reread


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the compression classifier, fitted to the labelled ones, rejects."""
    return quality.keep_good_documents(docs, jobs.quality_classifier(spark, docs, source_dir))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal apart from white space."""
    return exact_dedup.drop_equal_texts(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar text."""
    return jaccard_join.drop_similar_documents(docs)


def mix_evenly(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that every source has the same expected share, and shuffle them."""
    return mixing.mix_sources(docs, number=unused_name(docs, "copy")).select([f"`{name}`" for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into sequences of token ids."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_equal_texts),
    ("similar documents", drop_similar_texts),
    ("mixing sources", mix_evenly),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequences of the ``documents`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, source_dir))
    return docs
