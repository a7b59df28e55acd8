"""Turn the documents table into tokens for training: filter, remove copies and leaks, encode.

Every stage works on what the one before kept. Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import jaccard, jobs, leaks, pieces, quality, toxicity
from tessella.session import work_dir
from tessella.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, data_dir, docs))


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_poor(docs, quality.fit_references(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = jaccard.link_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every remaining document."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each result is written as Parquet and read again."""
    folder = work_dir(spark, "corpus")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
