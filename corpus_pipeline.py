"""Cleaning of a text corpus for language-model training, as a chain of stages.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the one before
kept, and returns a DataFrame; all but the last return the columns of ``documents``.
Between stages the documents are written as Parquet, so a stage never computes an
earlier one again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, decontamination, secrets, simhash, toxicity
from strata.llm.text import table
from strata.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return toxicity.non_toxic(docs, table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return simhash.first_of_each_class(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of ten words from any benchmark item."""
    return decontamination.clean_documents(docs, table(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials replaced."""
    return secrets.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents as token ids."""
    return bpe.with_tokens(docs).select("row.doc_id", "row.lang", "row.source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate tables go to the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
