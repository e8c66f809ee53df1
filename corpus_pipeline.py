"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact and encode it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import contamination, languages, pieces, secrets, simhash
from starforge.llm.common import documents, tokenizer_path, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose letters fit no language the labelled ones teach."""
    return languages.keep_known(docs, languages.train(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_benchmark(docs, documents(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redacted(docs, secrets.train(secrets.labelled_samples(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, ending with the end id."""
    return pieces.encode(docs, tokenizer_path(pieces.MODEL))


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written as Parquet and read by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
