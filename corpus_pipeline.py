"""Cleans a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the tables
``documents``, ``labels`` and ``benchmark``, and returns the documents that it
keeps with all their columns. The last stage returns token ids.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from rentscope.sources.tables import read_table, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` does not find toxic."""
    return toxicity.remove_toxic(docs, toxicity.learn(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of ``benchmark``."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of personal data in its place; ``n_chars`` follows the new text."""
    redacted = personal_data.redact_personal_data(docs, personal_data.train_tagger())
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    vocabulary = byte_bpe.load_vocabulary()
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Each stage is written to the shared folder and read again by the next."""
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
