"""Batch inference jobs: two-layer sigmoid networks over vectors and convolutional
classifiers over images, with their evaluation reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrays import argmax_first, is_finite, logsumexp
from tessella.operators.neighbors import nearest_rows
from tessella.operators.nn import apply_model_rows, forward, received, score_images, ship
from tessella.session import work_dir
from tessella.sources.images import ingest_images, labeled_images
from tessella.sources.models import Layer, Model, highest_valid_version, load_model
from tessella.sources.tables import read_table
from tessella.sources.vectors import WIDTH, valid_current_vectors, vector_quarantine

VECTOR_MODEL = 101
SOFTMAX_MODEL = 301
IMAGE_MODEL = 201
FULL_IMAGE_MODEL = 202


def formula_weight(layer: int, o: int, j: int) -> float:
    """Deterministic test weight, exact in binary: ``((7o² + 3j² + 5oj + 11o + 13j + 17l) mod 31 - 15) / 16``."""
    return ((7 * o * o + 3 * j * j + 5 * o * j + 11 * o + 13 * j + 17 * layer) % 31 - 15) / 16.0


def formula_mlp(sizes=(64, 16, 10)) -> Model:
    """Linear-sigmoid-linear-sigmoid network with formula weights and zero bias."""
    model = Model(0, 0, [sizes[0]])
    for l, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:]), start=1):
        W = np.array([[formula_weight(l, o, j) for j in range(n_in)] for o in range(n_out)])
        model.layers.append(Layer(2 * l - 1, "linear", n_in, n_out, weight=W, bias=np.zeros(n_out)))
        model.layers.append(Layer(2 * l, "sigmoid"))
    return model


def score_embeddings(embeddings: DataFrame, scale: float = 8.0) -> DataFrame:
    """Score every valid 64-element embedding with the formula network:
    ``(vec_id, label, pred, score)``, score rounded to 6 decimals."""
    e = F.col("embedding")
    ok = embeddings.where(
        e.isNotNull() & (F.size(e) == WIDTH) & F.forall(e, lambda t: t.isNotNull() & is_finite(t))
    )
    scored = apply_model_rows(ok, formula_mlp(), "embedding", "z", ["vec_id", "label"], scale=scale)
    pred = argmax_first(F.col("z"))
    return scored.select("vec_id", "label", pred.alias("pred"), F.round(F.col("z")[pred], 6).alias("score"))


def score_embeddings_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: the formula two-layer network over the embeddings table."""
    return score_embeddings(read_table(spark, data_dir, "embeddings"))


def score_vectors(vectors: DataFrame, model: Model) -> DataFrame:
    """``(vec_id, label, pred, score, probs)`` for every valid current vector."""
    cur = valid_current_vectors(vectors)
    scored = apply_model_rows(cur, model, "v", "probs", ["vec_id", "label"])
    pred = argmax_first(F.col("probs"))
    return scored.select("vec_id", "label", pred.alias("pred"), F.col("probs")[pred].alias("score"), "probs")


def vector_model(spark: SparkSession, data_dir: str, version: int | None = None) -> Model:
    """Model 101 at ``version`` (default: the highest valid version), loaded to the driver."""
    layers = read_table(spark, data_dir, "model_layers")
    weights = read_table(spark, data_dir, "model_weights")
    if version is None:
        version = highest_valid_version(layers, weights, VECTOR_MODEL)
        if version is None:
            raise ValueError("model 101 has no valid version")
    return load_model(layers, weights, VECTOR_MODEL, version)


def score_vectors_mlp(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score every current valid vector with model 101 (highest valid version by default)."""
    model = vector_model(spark, data_dir, version)
    return score_vectors(read_table(spark, data_dir, "vectors"), model)


def score_vectors_softmax(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Class probabilities of the 64-to-10 linear softmax classifier (model 301)
    for every current valid vector: ``(vec_id, label, pred, score, probs)``."""
    layers = read_table(spark, data_dir, "model_layers")
    weights = read_table(spark, data_dir, "model_weights")
    if version is None:
        version = highest_valid_version(layers, weights, SOFTMAX_MODEL)
        if version is None:
            raise ValueError("model 301 has no valid version")
    model = load_model(layers, weights, SOFTMAX_MODEL, version)
    cur = valid_current_vectors(read_table(spark, data_dir, "vectors"))
    z = apply_model_rows(cur, model, "v", "z", ["vec_id", "label"])
    lse = logsumexp(F.col("z"))
    probs = z.select("vec_id", "label", F.transform("z", lambda t: F.exp(t - lse)).alias("probs"))
    pred = argmax_first(F.col("probs"))
    return probs.select("vec_id", "label", pred.alias("pred"), F.col("probs")[pred].alias("score"), "probs")


def write_vector_scores(spark: SparkSession, data_dir: str, out_dir: str, version: int | None = None) -> dict:
    """Write ``<out_dir>/scores`` and the quarantine of invalid current vectors."""
    paths = {"scores": f"{out_dir}/scores", "quarantine": f"{out_dir}/quarantine"}
    score_vectors_mlp(spark, data_dir, version).write.mode("overwrite").parquet(paths["scores"])
    vector_quarantine(read_table(spark, data_dir, "vectors")).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def predicted_class_counts(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Vectors per predicted class of model 101 with the mean winning score."""
    s = score_vectors_mlp(spark, data_dir, version)
    return s.groupBy("pred").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))


def element_importance(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """How much model 101 relies on each vector element: ``(k, changed, shift)``.

    Every current valid vector is scored again with element ``k`` replaced by its mean over all
    vectors. ``changed`` counts the vectors whose predicted class differs then, ``shift`` is the
    mean absolute change of an output. Without vectors these are 0 and null.
    """
    table = work_dir(spark, "scored-vectors")
    valid_current_vectors(read_table(spark, data_dir, "vectors")).select("v").write.parquet(table)
    rows = spark.read.parquet(table)
    means = rows.agg(*(F.avg(F.col("v")[k]) for k in range(WIDTH))).first()
    shipped = ship(rows, (vector_model(spark, data_dir, version), means))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mean = received(shipped)
        changed, shift, outputs = np.zeros(WIDTH, np.int64), np.zeros(WIDTH), 0
        for batch in batches:
            x = batch["v"].flatten().to_numpy().reshape(len(batch), WIDTH)
            before = forward(model, x)
            outputs += before.size
            for k in range(WIDTH):
                other = x.copy()
                other[:, k] = mean[k]
                after = forward(model, other)
                changed[k] += (after.argmax(axis=1) != before.argmax(axis=1)).sum()
                shift[k] += np.abs(after - before).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH)), pa.array(changed), pa.array(shift), pa.array(np.full(WIDTH, outputs))],
                                         ["k", "changed", "shift", "outputs"])

    sums = rows.mapInArrow(run, "k long, changed long, shift double, outputs long").groupBy("k").agg(
        F.sum("changed").alias("changed"), (F.sum("shift") / F.nullif(F.sum("outputs"), F.lit(0))).alias("shift"))
    every = spark.range(WIDTH).withColumnRenamed("id", "k")
    return every.join(sums, "k", "left").select(F.col("k").cast("int").alias("k"), F.coalesce("changed", F.lit(0)).alias("changed"), "shift")


# ------------------------------------------------------------------ images


def image_model(spark: SparkSession, data_dir: str, model_id: int = IMAGE_MODEL,
                version: int | None = None) -> Model:
    """An image classifier at ``version`` (default: the highest valid version), loaded to the driver."""
    layers = read_table(spark, data_dir, "model_layers")
    weights = read_table(spark, data_dir, "model_weights")
    if version is None:
        version = highest_valid_version(layers, weights, model_id)
        if version is None:
            raise ValueError(f"model {model_id} has no valid version")
    return load_model(layers, weights, model_id, version)


def model_inputs(ingested: DataFrame, model: Model) -> DataFrame:
    """Current valid images of the model's input shape, labelled with the coarse label."""
    c, h, w = model.input_shape
    return ingested.where(
        (F.col("channels") == c) & (F.col("height") == h) & (F.col("width") == w)
    ).select("image_id", "split", F.col("coarse").alias("label"), "v")


def score_images_cnn(spark: SparkSession, data_dir: str, model_id: int = IMAGE_MODEL,
                     version: int | None = None) -> DataFrame:
    """Logits and predicted class of every current valid image: ``(image_id, label, pred, logits)``."""
    model = image_model(spark, data_dir, model_id, version)
    inputs = model_inputs(ingest_images(read_table(spark, data_dir, "images"), spread=True), model)
    return score_images(inputs, model)


def score_images_full_cnn(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Batch inference with the full-size image classifier (model 202: 145,578
    parameters, about 12.4 million multiply-adds per image)."""
    return score_images_cnn(spark, data_dir, FULL_IMAGE_MODEL, version)


def _test_scores(spark, data_dir, model_id, version):
    model = image_model(spark, data_dir, model_id, version)
    inputs = model_inputs(ingest_images(read_table(spark, data_dir, "images"), spread=True), model)
    test = inputs.where((F.col("split") == "test") & F.col("label").isNotNull())
    return model, score_images(test, model)


def evaluate_image_classifier(spark: SparkSession, data_dir: str, model_id: int = IMAGE_MODEL,
                              version: int | None = None) -> DataFrame:
    """Test-split count, correct predictions, accuracy and mean cross-entropy."""
    model, s = _test_scores(spark, data_dir, model_id, version)
    loss = logsumexp(F.col("logits")) - F.col("logits")[F.col("label")]
    agg = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("pred") == F.col("label"), 1)).alias("correct"),
        F.avg(loss).alias("mean_loss"),
    )
    return agg.select(
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.lit(model.version).cast("int").alias("version"),
        "n", "correct",
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
        "mean_loss",
    )


def evaluate_full_image_classifier(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Test-split evaluation of the full-size classifier (model 202)."""
    return evaluate_image_classifier(spark, data_dir, FULL_IMAGE_MODEL, version)


def evaluate_vector_classifier(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Accuracy of the two-layer network's predicted class against the stored
    label, over current valid vectors with a label in 0..9."""
    model = vector_model(spark, data_dir, version)
    s = score_vectors(read_table(spark, data_dir, "vectors"), model).where(F.col("label").between(0, 9))
    agg = s.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("pred") == F.col("label"), 1)).alias("correct"))
    return agg.select(
        F.lit(model.model_id).cast("bigint").alias("model_id"), F.lit(model.version).cast("int").alias("version"),
        "n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: int = IMAGE_MODEL,
                     version: int | None = None) -> DataFrame:
    """Test images per (true coarse label, predicted class)."""
    _, s = _test_scores(spark, data_dir, model_id, version)
    return s.groupBy("label", "pred").agg(F.count(F.lit(1)).alias("n"))


def similar_images(spark: SparkSession, data_dir: str, k: int = 10, version: int = 1) -> DataFrame:
    """The ``k`` train images most similar to each test image: ``(image_id, rank, neighbor_id, distance)``.

    Images are compared by what the full-size classifier computes before its last layer.
    The smaller image_id comes first on equal distances.
    """
    model = image_model(spark, data_dir, FULL_IMAGE_MODEL, version)
    body = Model(model.model_id, model.version, model.input_shape, model.layers[:-1])
    images = labeled_images(ingest_images(read_table(spark, data_dir, "images"), spread=True), tuple(model.input_shape))
    table = work_dir(spark, "image-features")
    apply_model_rows(images, body, "v", "features", ["image_id", "split"]).write.parquet(table)
    features = spark.read.parquet(table)
    test, train = (features.where(F.col("split") == s).select(F.col("image_id").alias("id"), F.col("features").alias("v")) for s in ("test", "train"))
    return nearest_rows(test, train, k).withColumnRenamed("id", "image_id")


def write_image_scores(spark: SparkSession, data_dir: str, out_dir: str, model_id: int = IMAGE_MODEL,
                       version: int | None = None) -> str:
    """Write the image predictions to ``<out_dir>/image_scores``; returns the path."""
    path = f"{out_dir}/image_scores"
    score_images_cnn(spark, data_dir, model_id, version).write.mode("overwrite").parquet(path)
    return path


# ------------------------------------------------ reference SQL (DuckDB dialect)

# the formula network over embeddings: 64 -> 16 -> 10, sigmoid after each layer, zero bias
FORMULA_MLP_SCORES_SQL = """
WITH E AS (
  SELECT vec_id, label, list_transform(embedding, lambda e: 8.0 * e::DOUBLE) AS x FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda e: e IS NULL OR isnan(e) OR isinf(e))) = 0),
H AS (SELECT vec_id, label, list_transform(range(16), lambda o:
        1.0 / (1.0 + exp(-list_sum(list_transform(range(64), lambda j:
          ((((7*o*o + 3*j*j + 5*o*j + 11*o + 13*j + 17) % 31) - 15) / 16.0) * x[j + 1]))))) AS h FROM E),
Z AS (SELECT vec_id, label, list_transform(range(10), lambda o:
        1.0 / (1.0 + exp(-list_sum(list_transform(range(16), lambda j:
          ((((7*o*o + 3*j*j + 5*o*j + 11*o + 13*j + 34) % 31) - 15) / 16.0) * h[j + 1]))))) AS z FROM H)
SELECT vec_id, label, (list_position(z, list_max(z)) - 1)::INT AS pred, round(list_max(z), 6) AS score FROM Z
"""
