"""Ready-made jobs over stored tables: each takes a session and the folder of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import filter_audit, jaccard, leaks, licenses, ngrams, pieces, quality, resampling, shards, toxicity, urls, warc
from tessella.session import work_dir
from tessella.sources.tables import table_path

FOLDS = 5  # the labelled documents of one fold are kept out of training


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out(folds: int = FOLDS, fold: int = 0):
    """Whether a document belongs to the fold kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def piece_model(folder: str | None = None) -> bytes:
    """The bytes of the merge-type model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and passages of every document."""
    docs = documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shards.place_rows(documents(spark, data_dir), ["doc_id"])


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    decoded = pieces.encode_texts(documents(spark, data_dir), piece_model(), check=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = documents(spark, data_dir)
    return quality.judge_quality(docs, quality.fit_references(docs))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return leaks.find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and filter verdict of every page's URL."""
    return urls.judge_urls(spark.read.parquet(table_path(data_dir, "pages")))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.scan_licenses(documents(spark, data_dir))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near copies of every document."""
    return jaccard.link_documents(documents(spark, data_dir))


def score_documents_with_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of all but one seventh of them."""
    test = held_out(7, 2)
    scored = ngrams.score_texts(documents(spark, data_dir), ~test)
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order they could run in."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return filter_audit.audit_filters(docs, filter_audit.store_failures(docs), labels)


PAGE_URN = "urn:page:"


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and list the records as read back."""
    warc.register(spark)
    folder = work_dir(spark, "archive")
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    # Stored first, so that the planner knows its size and can leave the payloads where they are.
    warc.find_revisits(pages, "page_id", "html").write.parquet(f"{folder}/revisits")
    urn = lambda key: F.concat(F.lit(PAGE_URN), F.col(key).cast("string"))
    records = pages.join(spark.read.parquet(f"{folder}/revisits"), "page_id", "left").select(
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("warc_type"),
        urn("page_id").alias("warc_record_id"), F.col("url").alias("warc_target_uri"),
        urn("refers_to").alias("warc_refers_to"), F.col("html").cast("binary").alias("payload"))
    records.write.format("warc").mode("append").save(f"{folder}/archives")

    read = spark.read.format("warc").schema(
        "warc_type string, warc_record_id string, warc_refers_to string, payload_length long, payload_digest string")
    page = lambda urn: F.substring_index(urn, ":", -1).cast("long")
    return read.load(f"{folder}/archives").where(F.col("warc_type").isin("response", "revisit")).select(
        page("warc_record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        F.col("warc_type").alias("record_type"), page("warc_refers_to").alias("refers_to"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and rank of every document in a draw that favours texts like the benchmark's."""
    drawn = resampling.resample(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
