"""Answer scoring requests from a stream, once per request id.

* Requests are read with ``readStream`` and a declared schema.
* A streaming aggregation by request id keeps, in Spark's state store, the
  row with the smallest ``received_at`` together with the first and last
  micro-batch time the id was seen (``current_timestamp()`` is fixed per
  micro-batch). An id is new in a batch exactly when both times are that
  batch's, so retries and copies are never answered twice, also across
  restarts, and no batch rereads earlier answers.
* Results of batch ``k`` are written to ``<out>/batch_id=k`` with overwrite: a
  batch replayed after a failure replaces its own output, which makes the
  append exactly-once. The checkpoint lets a stopped query resume.
* The current image and vector tables are materialized once at start. A model
  version is loaded when a batch asks for it and let go by the first batch that
  does not, so memory follows the versions in use, not those stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessella.functions.arrays import argmax_first
from tessella.operators.nn import apply_model_rows, score_images, ship, spread_for_compute
from tessella.session import work_dir
from tessella.sources import models as Mo
from tessella.sources.images import ingest_images
from tessella.sources.schemas import SCORE_REQUESTS
from tessella.sources.tables import read_table, table_path
from tessella.sources.vectors import valid_current_vectors

RESULT_SCHEMA = (
    "request_id bigint, model_id bigint, version int, status string, pred int, "
    "scores array<double>, received_at timestamp"
)
RESULT_COLUMNS = ["request_id", "model_id", "version", "status", "pred", "scores", "received_at"]


class RequestScorer:
    """Scores one micro-batch of requests against fixed current tables."""

    def __init__(self, spark: SparkSession, data_dir: str, tables_dir: str):
        self.layers = read_table(spark, data_dir, "model_layers")
        self.weights = read_table(spark, data_dir, "model_weights")
        checks = Mo.validate_model_weights(self.layers, self.weights).select("model_id", "version", "valid").collect()
        self.valid = {(r["model_id"], r["version"]) for r in checks if r["valid"]}
        latest: dict[int, int] = {}
        for m, v in self.valid:
            latest[m] = max(latest.get(m, v), v)
        self.latest = latest
        ingest_images(read_table(spark, data_dir, "images"), stored=True).select(
            "image_id", "channels", "height", "width", "v"
        ).write.mode("overwrite").parquet(f"{tables_dir}/images")
        valid_current_vectors(read_table(spark, data_dir, "vectors")).select("vec_id", "v").write.mode(
            "overwrite"
        ).parquet(f"{tables_dir}/vectors")
        self.images = spark.read.parquet(f"{tables_dir}/images")
        self.vectors = spark.read.parquet(f"{tables_dir}/vectors")
        self.spark = spark
        self.loaded: dict[tuple[int, int], tuple] = {}  # model and its broadcast variable by id and version

    def _valid(self) -> DataFrame:
        return self.spark.createDataFrame(sorted(self.valid), "model_id bigint, version int")

    def _versions(self) -> DataFrame:
        rows = [(m, v) for m, v in sorted(self.latest.items())]
        return self.spark.createDataFrame(rows, "model_id bigint, latest int")

    def _load(self, asked: set[tuple[int, int]]) -> None:
        """Hold exactly the ``asked`` model versions; those held already are not sent again."""
        for key in self.loaded.keys() - asked:
            self.loaded.pop(key)[1].unpersist()
        for key in sorted(asked - self.loaded.keys()):
            model = Mo.load_model(self.layers, self.weights, *key)
            self.loaded[key] = model, ship(self.images, model)

    def score(self, reqs: DataFrame) -> DataFrame:
        """``reqs``: one row per request id; returns the result rows.

        ``reqs`` is read twice, first for the model versions that it names.
        """
        r = reqs.join(F.broadcast(self._versions()), "model_id", "left").withColumn(
            "version", F.coalesce(F.col("model_version"), F.col("latest"))
        )
        named = r.select("model_id", "version").distinct().join(F.broadcast(self._valid()), ["model_id", "version"])
        self._load({tuple(x) for x in named.collect()})
        scored_parts = []
        for (model_id, version), (model, shipped) in self.loaded.items():
            mine = r.where((F.col("model_id") == model_id) & (F.col("version") == version))
            if len(model.input_shape) == 3:
                c, h, w = model.input_shape
                imgs = self.images.where(
                    (F.col("channels") == c) & (F.col("height") == h) & (F.col("width") == w)
                ).select("image_id", "v")
                inp = mine.where(F.col("image_id").isNotNull()).join(imgs, "image_id").select(
                    F.col("request_id").alias("image_id"), F.lit(None).cast("int").alias("label"), "v"
                )
                out = score_images(spread_for_compute(inp, "image_id"), model, shipped).select(
                    F.col("image_id").alias("request_id"), "pred", F.col("logits").alias("scores")
                )
            else:
                inp = mine.where(F.col("vec_id").isNotNull()).join(self.vectors, "vec_id")
                out = apply_model_rows(inp, model, "v", "scores", ["request_id"],
                                       shipped=shipped).select(
                    "request_id", argmax_first(F.col("scores")).alias("pred"), "scores"
                )
            scored_parts.append(out)
        result = r.select("request_id", "model_id", "version", "received_at")
        if scored_parts:
            scored = scored_parts[0]
            for p in scored_parts[1:]:
                scored = scored.unionByName(p)
            result = result.join(scored, "request_id", "left")
        else:
            result = result.withColumn("pred", F.lit(None).cast("int")).withColumn(
                "scores", F.lit(None).cast("array<double>"))
        status = F.when(F.col("scores").isNotNull(), F.lit("ok")).otherwise(F.lit("rejected"))
        return result.select(
            "request_id", "model_id", F.col("version").cast("int").alias("version"), status.alias("status"),
            "pred", "scores", "received_at",
        )


def first_requests(batch: DataFrame) -> DataFrame:
    """Per request id, its row with the smallest ``received_at`` (batch form)."""
    others = [c for c in batch.columns if c != "request_id"]
    return batch.groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_r")
    ).select("request_id", "_r.*")


def first_seen(requests: DataFrame) -> DataFrame:
    """Streaming state per request id: its earliest row and the first and last
    micro-batch times it appeared in."""
    others = [c for c in requests.columns if c != "request_id"]
    stamped = requests.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_r"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
    )


def run_stream(spark: SparkSession, source: str, data_dir: str, out_dir: str, state_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every request file under ``source`` that the checkpoint has not
    seen yet, then stop (``availableNow``)."""
    scorer = RequestScorer(spark, data_dir, f"{state_dir}/tables")
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source)

    def process(updated: DataFrame, batch_id: int) -> None:
        new = updated.where(F.col("_first_batch") == F.col("_last_batch")).select("request_id", "_r.*").persist()
        scorer.score(new).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
        new.unpersist()

    query = (
        first_seen(requests).writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_source(path: str) -> str:
    """A file stream reads a folder or a glob; a single stored file is named
    through a one-file glob pattern."""
    folder, name = os.path.split(path.rstrip("/"))
    if not name or os.path.isdir(path):
        return path
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers written so far under ``out_dir`` (empty when none)."""
    try:
        return spark.read.parquet(out_dir).select(*RESULT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], RESULT_SCHEMA)


def stream_score_requests(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the request stream over the stored requests and return all answers.
    Called again with the same ``run_dir``, it answers only requests that are new."""
    run = run_dir or work_dir(spark, "score-requests")
    run_stream(spark, stream_source(table_path(data_dir, "score_requests")), data_dir,
               f"{run}/results", f"{run}/state")
    return read_results(spark, f"{run}/results")
