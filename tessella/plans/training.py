"""Model checks, single layers, losses, gradients and training loops.

Training is data-parallel. A full-batch step broadcasts the current parameters
(released after the step), each partition computes summed gradients of its rows in
NumPy, and a small aggregation adds the partial sums (one per partition and
parameter). Mini-batch training runs an epoch per job, in tasks that exchange gradients.
Only parameters and summed gradients reach the driver. Inputs
are checkpointed once per run, and parameters after every epoch, so a run can
resume from the last completed epoch.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessella.functions.arrays import logsumexp
from tessella.operators.descent import deal_batches, run_epoch, task_count
from tessella.operators.heads import Heads, head_sums
from tessella.operators.nn import apply_model_rows, partial_gradients, ship
from tessella.operators.positions import ordinal
from tessella.plans.scoring import FULL_IMAGE_MODEL, vector_model
from tessella.session import checkpoint_root, work_dir
from tessella.sources import models as Mo
from tessella.sources.images import image_positions, ingest_images, labeled_dataset, labeled_images
from tessella.sources.tables import read_table
from tessella.sources.vectors import finite_rows, load_tensor, tensor_rows, valid_current_vectors

SOFTMAX_MODEL = 301
SMALL_IMAGE_MODEL = 201
N_CLASSES = 10


def _model(spark, data_dir, model_id, version):
    return Mo.load_model(read_table(spark, data_dir, "model_layers"),
                         read_table(spark, data_dir, "model_weights"), model_id, version)


# ---------------------------------------------------------- model metadata


def validate_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: expected, present, missing, extra and repeated parameters, and validity."""
    return Mo.validate_model_weights(read_table(spark, data_dir, "model_layers"),
                                     read_table(spark, data_dir, "model_weights"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output shape, parameters and multiply-adds of every layer, with running totals."""
    return Mo.model_summary(read_table(spark, data_dir, "model_layers"))


def init_model_weights(spark: SparkSession, data_dir: str, model_id: int = SMALL_IMAGE_MODEL, version: int = 1,
                       seed: int = 0) -> DataFrame:
    """Fresh parameters for a model version's layer list in the weights layout,
    uniform in ±1/sqrt(fan_in), the same for a given seed on any cluster."""
    return Mo.initial_weights(read_table(spark, data_dir, "model_layers"), model_id, version, seed)


def linear_layer(spark: SparkSession, data_dir: str, model_id: int = 101, version: int = 2,
                 layer_seq: int = 1) -> DataFrame:
    """``x·Wᵀ + b`` of a stored dense layer for every row of X; an incomplete
    layer is an error (other layers of the version are not needed)."""
    model = Mo.load_model(read_table(spark, data_dir, "model_layers"), read_table(spark, data_dir, "model_weights"),
                          model_id, version, only_seq=layer_seq)
    layer = next(l for l in model.layers if l.seq == layer_seq)
    single = Mo.Model(model_id, version, [int(layer.in_size)], [layer])
    x = load_tensor(read_table(spark, data_dir, "vectors"))
    return apply_model_rows(x, single, "v", "y", ["id"])


# ------------------------------------------------------- softmax classifier


def softmax_rows(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of X with every element finite and a label in 0..9: ``(v, label)`` and the ``keep`` columns."""
    x = tensor_rows(read_table(spark, data_dir, "vectors"))
    finite = F.forall("v", lambda t: ~F.isnan(t) & (F.abs(t) != F.lit(float("inf"))))
    return x.where(finite & F.col("label").between(0, N_CLASSES - 1)).select(*keep, "v", "label")


def mean_cross_entropy(rows: DataFrame, model: Mo.Model) -> DataFrame:
    """``(n, mean_loss)`` of a one-layer linear classifier's raw logits."""
    scored = apply_model_rows(rows, model, "v", "z", ["label"])
    loss = logsumexp(F.col("z")) - F.col("z")[F.col("label")]
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("mean_loss"))


def cross_entropy_loss(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Row count and mean cross-entropy of model 301's raw logits on the rows of X."""
    return mean_cross_entropy(softmax_rows(spark, data_dir), _model(spark, data_dir, SOFTMAX_MODEL, version))


def _gradient_totals(rows: DataFrame, model: Mo.Model):
    """Summed gradients, summed loss and row count of ``rows`` (one Spark job)."""
    shipped = ship(rows, model)
    parts = partial_gradients(rows, model, shipped).select("layer", "kind", F.posexplode("g").alias("pos", "g"))
    sums = parts.groupBy("layer", "kind", "pos").agg(F.sum("g").alias("g")).toArrow()
    shipped.destroy()  # each training step ships new parameters; release the old ones
    layers, kinds, pos, values = (sums[c].to_numpy() for c in ("layer", "kind", "pos", "g"))

    def summed(layer: int, kind: str, shape) -> np.ndarray:
        own = (layers == layer) & (kinds == kind)
        out = np.zeros(int(np.prod(shape)))
        out[pos[own]] = values[own]
        return out.reshape(shape)

    loss, n = summed(0, "total", 2)
    return {key: summed(*key, a.shape) for key, a in model.parameters.items()}, float(loss), int(n)


def gradient_frame(spark: SparkSession, grads: dict, n: int) -> DataFrame:
    """Summed gradients divided by the row count, in the weights layout; none without rows."""
    means = {key: g / n for key, g in grads.items()} if n else {}
    return Mo.weights_frame(spark, means).withColumnRenamed("v", "g")


def gradients_softmax(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Gradient of the mean cross-entropy for every weight and bias of model 301."""
    model = _model(spark, data_dir, SOFTMAX_MODEL, version)
    grads, _, n = _gradient_totals(softmax_rows(spark, data_dir), model)
    return gradient_frame(spark, grads, n)


def apply_step(model: Mo.Model, grads: dict, n: int, lr: float) -> Mo.Model:
    """``w ← w − lr·g`` (g = summed gradient / n), no momentum or decay."""
    new = copy.deepcopy(model)
    for key, values in new.parameters.items():
        values -= lr * grads[key] / n
    return new


def sgd_step_frame(weights: DataFrame, grads: DataFrame, lr: float = 0.01) -> DataFrame:
    """One plain gradient step on weights-layout tables ``(layer, kind, idx, v)``
    and ``(layer, kind, idx, g)``; a gradient without a parameter is an error."""
    keys = ["layer", "kind", "idx"]
    joined = weights.join(grads, keys, "full_outer")
    orphan = F.col("v").isNull() & F.col("g").isNotNull()
    new_v = F.when(orphan, F.raise_error(F.lit("gradient without a parameter"))).otherwise(
        F.col("v") - F.lit(float(lr)) * F.coalesce(F.col("g"), F.lit(0.0))
    )
    return joined.select(*keys, new_v.cast("double").alias("v"))


def sgd_step(spark: SparkSession, data_dir: str, version: int = 1, lr: float = 0.01) -> DataFrame:
    """Model 301 after one gradient step on the rows of the cross-entropy job."""
    w = (
        read_table(spark, data_dir, "model_weights")
        .where((F.col("model_id") == SOFTMAX_MODEL) & (F.col("version") == version))
        .select("layer", "kind", Mo.parse_idx(F.col("idx")).alias("idx"), "v")
    )
    return sgd_step_frame(w, gradients_softmax(spark, data_dir, version), lr)


def _resume(spark: SparkSession, state_dir: str, model: Mo.Model, epochs: int):
    """Last completed epoch (at most ``epochs``), its parameters and the loss history."""
    try:
        state = spark.read.parquet(state_dir).where(F.col("epoch") <= epochs)
        last = state.agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return 0, model, []
    if last is None:
        return 0, model, []
    history = [(r["epoch"], r["loss"]) for r in state.select("epoch", "loss").distinct().orderBy("epoch").collect()]
    resumed = Mo.model_from_weights(model, state.where(F.col("epoch") == last))
    return int(last), resumed, history


def _save_epoch(spark: SparkSession, state_dir: str, model: Mo.Model, epoch: int, loss: float) -> None:
    df = Mo.weights_frame(spark, model.parameters).withColumns({"epoch": F.lit(epoch), "loss": F.lit(float(loss))})
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(state_dir))


def train(spark: SparkSession, rows: DataFrame, model: Mo.Model, epochs: int, lr: float,
          state_dir: str) -> tuple[Mo.Model, list[tuple[int, float]]]:
    """Full-batch gradient descent: one step on all ``rows`` per epoch.

    The loss of an epoch is the mean cross-entropy with the parameters before the
    step. Parameters and loss are saved after each
    epoch under ``state_dir``; a rerun resumes after the last saved epoch.
    """
    start, model, history = _resume(spark, state_dir, model, epochs)
    for epoch in range(start + 1, epochs + 1):
        grads, loss_sum, n = _gradient_totals(rows, model)
        if n:
            model = apply_step(model, grads, n, lr)
        loss = loss_sum / n if n else float("nan")
        _save_epoch(spark, state_dir, model, epoch, loss)
        history.append((epoch, loss))
    return model, history


def train_in_batches(spark: SparkSession, rows: DataFrame, model: Mo.Model, epochs: int, lr: float, state_dir: str,
                     batch_size: int, scale: float = 1.0, tasks: int | None = None) -> tuple[Mo.Model, list[tuple[int, float]]]:
    """Mini-batch gradient descent over ``rows`` ``(id, v, label)`` with ids 0..n-1, in id order.

    Every epoch is one Spark job (see ``operators.descent``). Parameters and loss are saved
    after each epoch as in ``train``. Without rows the parameters stay and the loss is NaN.
    """
    start, model, history = _resume(spark, state_dir, model, epochs)
    if start >= epochs:
        return model, history
    model = copy.deepcopy(model)
    tasks = tasks or task_count(rows, batch_size)
    dealt = deal_batches(rows, batch_size, tasks)
    n = dealt.count()
    for epoch in range(start + 1, epochs + 1):
        loss = run_epoch(dealt, model, n, batch_size, tasks, lr, scale) if n else float("nan")
        _save_epoch(spark, state_dir, model, epoch, loss)
        history.append((epoch, loss))
    return model, history


def write_model_version(spark: SparkSession, data_dir: str, model: Mo.Model, out_dir: str) -> tuple[int, str]:
    """Write ``model`` in the weights layout as the next version of its model id."""
    current = (
        read_table(spark, data_dir, "model_weights")
        .where(F.col("model_id") == model.model_id)
        .agg(F.max("version")).first()[0]
    )
    version = int(current or 0) + 1
    w = Mo.weights_frame(spark, model.parameters).select(
        F.lit(model.model_id).cast("bigint").alias("model_id"), F.lit(version).alias("version"),
        "layer", "kind", F.to_json("idx").alias("idx"), "v",
    )
    path = f"{out_dir}/weights"
    w.write.mode("overwrite").parquet(path)
    return version, path


def train_softmax(spark: SparkSession, data_dir: str, state_dir: str, out_dir: str | None = None,
                  epochs: int = 20, lr: float = 0.01, version: int = 1):
    """Full-batch gradient descent of model 301 on the cross-entropy rows."""
    checkpoint_root(spark)
    model = _model(spark, data_dir, SOFTMAX_MODEL, version)
    rows = softmax_rows(spark, data_dir).select("v", "label").checkpoint(eager=True)
    model, history = train(spark, rows, model, epochs, lr, state_dir)
    if out_dir:
        write_model_version(spark, data_dir, model, out_dir)
    return model, history


def train_softmax_vectors(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01,
                          run_dir: str | None = None) -> DataFrame:
    """Loss per epoch of full-batch training of the 64-to-10 linear classifier.
    Called again with the same ``run_dir``, it resumes after the last completed epoch."""
    run = run_dir or work_dir(spark, "train-softmax")
    _, history = train_softmax(spark, data_dir, f"{run}/state", f"{run}/model", epochs, lr)
    return spark.createDataFrame(history, "epoch int, loss double")


def train_softmax_weights(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01,
                          run_dir: str | None = None) -> DataFrame:
    """The trained parameters of the 64-to-10 linear classifier, as its next model version."""
    run = run_dir or work_dir(spark, "train-softmax")
    train_softmax(spark, data_dir, f"{run}/state", f"{run}/model", epochs, lr)
    return spark.read.parquet(f"{run}/model/weights").withColumn("idx", Mo.parse_idx(F.col("idx")))


def train_on_arrival(spark: SparkSession, data_dir: str, lr: float = 0.01, version: int = 1, run_dir: str | None = None,
                     save_every: int = 25) -> DataFrame:
    """Test the linear vector classifier on each day's vectors, then train it on them: ``(day, n, loss, correct)``.

    Every stored version of a vector counts on the UTC day it arrived, repeated rows once; rows
    without a time, a label in 0..9 or 64 finite elements are left out. A day is one job, which
    gives its loss and its gradient together, and reads that day's rows only. The last weights are written as the next
    model version. Called again with the same ``run_dir``, it goes on after the last finished
    day; rows that arrive late for a finished day are not used.
    """
    run = run_dir or work_dir(spark, "train-arrivals")
    layer = _model(spark, data_dir, SOFTMAX_MODEL, version).layers[0]
    weight, bias = layer.weight, layer.bias
    schema = "day date, n bigint, loss double, correct bigint, weight array<double>, bias array<double>"
    try:
        done = [tuple(r) for r in spark.read.schema(schema).parquet(f"{run}/days").orderBy("day").collect()]  # one row per day
    except AnalysisException:
        done = []
    if done:
        weight, bias = np.array(done[-1][4]).reshape(weight.shape), np.array(done[-1][5])

    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int"))
    arrived = read_table(spark, data_dir, "vectors").withColumn("day", day).where(F.col("day").isNotNull() & F.col("label").between(0, N_CLASSES - 1))
    if done:
        arrived = arrived.where(F.col("day") > F.lit(done[-1][0]))
    table = work_dir(spark, "arrivals")
    finite_rows(arrived.distinct()).select("day", "v", "label").hint("rebalance", "day").write.partitionBy("day").parquet(table)
    rows = spark.read.schema("v array<double>, label int, day date").parquet(table)

    new = []
    days = [r.day for r in rows.select("day").distinct().orderBy("day").collect()]
    for at, today in enumerate(days, start=1):
        sums = head_sums(rows.where(F.col("day") == F.lit(today)), Heads(weight[None], bias[None]))
        n = int(sums.n[0])
        weight, bias = weight - lr * sums.weight[0] / n, bias - lr * sums.bias[0] / n
        new.append((today, n, float(sums.loss[0]) / n, int(sums.correct[0]), weight.ravel().tolist(), bias.tolist()))
        if at % save_every == 0 or at == len(days):
            spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{run}/days")
            done, new = done + new, []
    layer.weight, layer.bias = weight, bias
    write_model_version(spark, data_dir, Mo.Model(SOFTMAX_MODEL, version, [weight.shape[1]], [layer]), f"{run}/model")
    return spark.createDataFrame([r[:4] for r in done], "day date, n bigint, loss double, correct bigint")


# --------------------------------------------------------- image classifier


def cnn_gradients(spark: SparkSession, data_dir: str, model_id: int = SMALL_IMAGE_MODEL,
                  version: int = 1) -> DataFrame:
    """Gradient of the mean cross-entropy over the train images for every parameter."""
    model = _model(spark, data_dir, model_id, version)
    train_rows = labeled_images(ingest_images(read_table(spark, data_dir, "images"), spread=True)).where("split = 'train'")
    grads, _, n = _gradient_totals(train_rows, model)
    return gradient_frame(spark, grads, n)


def rescale_input(model: Mo.Model, factor: float) -> Mo.Model:
    """The same function for inputs multiplied by ``1/factor``: the first
    parameter layer's weights are multiplied by ``factor`` (exact for a linear
    first layer, which convolutions and dense layers are)."""
    out = copy.deepcopy(model)
    first = next(l for l in out.layers if l.weight is not None)
    first.weight = first.weight * factor
    return out


def train_cnn(spark: SparkSession, data_dir: str, state_dir: str, out_dir: str | None = None,
              model_id: int = SMALL_IMAGE_MODEL, version: int = 1, epochs: int = 20, lr: float = 0.01,
              batch_size: int = 64, pixel_scale: float = 1.0 / 255.0, init: str = "random", seed: int = 0):
    """Mini-batch gradient descent on the train split, fixed batches every epoch.

    ``init="random"`` starts from fresh parameters (uniform in ±1/sqrt(fan_in),
    seeded); ``init="stored"`` starts from the stored version, and ``init="as_is"`` from its
    weights as they are, although they were made for other pixel values. Steps run on
    pixels multiplied by ``pixel_scale``; the returned and written model has
    that scale folded into its first layer, so it scores raw 0..255 pixels like
    the stored models.
    """
    model = _model(spark, data_dir, model_id, version)
    if init == "random":
        layers = read_table(spark, data_dir, "model_layers")
        model = Mo.model_from_weights(model, Mo.initial_weights(layers, model_id, version, seed))
    elif init == "stored":
        model = rescale_input(model, 1.0 / pixel_scale)
    elif init != "as_is":
        raise ValueError("init is 'random', 'stored' or 'as_is'")
    rows = labeled_dataset(ingest_images(read_table(spark, data_dir, "images"), stored=True)).where("split = 'train'")
    model, history = train_in_batches(spark, rows, model, epochs, lr, state_dir, batch_size, pixel_scale)
    model = rescale_input(model, pixel_scale)
    if out_dir:
        write_model_version(spark, data_dir, model, out_dir)
    return model, history


def train_cnn_classifier(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01,
                         batch_size: int = 64, run_dir: str | None = None) -> DataFrame:
    """Loss per epoch of mini-batch training of the small image classifier.
    Called again with the same ``run_dir``, it resumes after the last completed epoch."""
    run = run_dir or work_dir(spark, "train-cnn")
    _, history = train_cnn(spark, data_dir, f"{run}/state", f"{run}/model", epochs=epochs, lr=lr,
                           batch_size=batch_size)
    return spark.createDataFrame(history, "epoch int, loss double")


def train_cnn_classifier_history(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01,
                                 batch_size: int = 64, run_dir: str | None = None) -> DataFrame:
    """Loss per epoch of the small image classifier, trained from its stored weights on pixels
    divided by 255. Resumes like ``train_cnn_classifier``."""
    run = run_dir or work_dir(spark, "train-cnn-history")
    _, history = train_cnn(spark, data_dir, f"{run}/state", f"{run}/model", epochs=epochs, lr=lr,
                           batch_size=batch_size, init="as_is")
    return spark.createDataFrame(history, "epoch int, loss double")


def fine_tune_head(spark: SparkSession, data_dir: str, run: str, model_id: int = FULL_IMAGE_MODEL, version: int = 1,
                   epochs: int = 20, lr: float = 0.01, batch_size: int = 64, pixel_scale: float = 1.0 / 255.0):
    """Train only the last layer of an image classifier; returns the losses per epoch.

    The other layers run once over all labelled images. Their outputs are stored
    under ``run`` and serve every epoch, as does one last pass that tests the last layer of
    all epochs together. Rows: ``(epoch, train_loss, test_loss, test_correct)``.
    """
    model = _model(spark, data_dir, model_id, version)
    head = Mo.Model(model_id, version, [int(model.layers[-1].in_size)], model.layers[-1:])
    body = Mo.Model(model_id, version, model.input_shape, model.layers[:-1])
    images = read_table(spark, data_dir, "images")
    table = f"{run}/features"
    try:
        features = spark.read.parquet(table)
    except AnalysisException:
        inputs = labeled_images(ingest_images(images, spread=True))
        apply_model_rows(inputs, body, "v", "v_out", ["image_id", "split", "label"], pixel_scale).write.mode("append").parquet(table)
        features = spark.read.parquet(table)
    features = features.withColumnRenamed("v_out", "v")
    ids = image_positions(ingest_images(images)).where("split = 'train'").select("id", "image_id")
    head, history = train_in_batches(spark, features.join(ids, "image_id"), head, epochs, lr, f"{run}/state", batch_size)

    saved = spark.read.parquet(f"{run}/state").where(F.col("epoch") <= epochs) if epochs else None
    heads = [Mo.model_from_weights(head, saved.where(F.col("epoch") == e)).layers[0] for e, _ in history]
    tested = None
    if heads:
        tested = head_sums(features.where("split = 'test'"), Heads(np.stack([h.weight for h in heads]), np.stack([h.bias for h in heads])), gradients=False)
    write_model_version(spark, data_dir, Mo.Model(model_id, version, model.input_shape, body.layers + head.layers), f"{run}/model")
    return [(epoch, loss, float(tested.loss[k] / tested.n[k]) if tested.n[k] else None, int(tested.correct[k]))
            for k, (epoch, loss) in enumerate(history)]


def fine_tune_image_head(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01,
                         run_dir: str | None = None) -> DataFrame:
    """Losses per epoch while the last layer of the full-size image classifier adapts to the labelled images.
    Called again with the same ``run_dir``, it resumes after the last completed epoch."""
    run = run_dir or work_dir(spark, "fine-tune")
    return spark.createDataFrame(fine_tune_head(spark, data_dir, run, epochs=epochs, lr=lr),
                                 "epoch int, train_loss double, test_loss double, test_correct bigint")


# ---------------------------------------------------------- vector networks


def train_mlp(spark: SparkSession, data_dir: str, run: str, epochs: int = 20, lr: float = 0.01, batch_size: int = 256):
    """Mini-batch descent of the two-layer network on the labelled current vectors, in vec_id order.
    The loss is the cross-entropy of its sigmoid outputs, read as logits."""
    model = vector_model(spark, data_dir)
    rows = valid_current_vectors(read_table(spark, data_dir, "vectors")).where(F.col("label").between(0, N_CLASSES - 1))
    numbered = ordinal(rows.select("vec_id", "v", "label"), ["vec_id"])
    model, history = train_in_batches(spark, numbered, model, epochs, lr, f"{run}/state", batch_size)
    write_model_version(spark, data_dir, model, f"{run}/model")
    return model, history


def train_vectors_mlp(spark: SparkSession, data_dir: str, epochs: int = 20, lr: float = 0.01, batch_size: int = 256,
                      run_dir: str | None = None) -> DataFrame:
    """The parameters of the two-layer network after training, which are also written as its next version.
    Called again with the same ``run_dir``, it resumes after the last completed epoch."""
    run = run_dir or work_dir(spark, "train-mlp")
    model, _ = train_mlp(spark, data_dir, run, epochs, lr, batch_size)
    return Mo.weights_frame(spark, model.parameters)


def tune_learning_rate(spark: SparkSession, data_dir: str, rates: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
                       folds: int = 5, steps: int = 20, version: int = 1) -> DataFrame:
    """Cross-validated loss of the linear vector classifier for each learning rate.

    Rows are dealt to ``folds`` by their rank in vec_id order. One classifier per rate and fold
    trains on the rows of the other folds; each step is one job for all of them, and one more
    job tests every row with the classifiers that have not seen it. ``best`` marks the
    smallest loss, the smaller rate on ties; without rows there is none.
    """
    layer = _model(spark, data_dir, SOFTMAX_MODEL, version).layers[0]
    rows = ordinal(softmax_rows(spark, data_dir, keep=["vec_id"]), ["vec_id"]).select("v", "label", (F.col("id") % folds).alias("fold"))
    rates = sorted(set(map(float, rates)))
    lr, fold = np.repeat(rates, folds), np.tile(np.arange(folds), len(rates))
    heads = Heads(np.stack([layer.weight] * len(lr)), np.stack([layer.bias] * len(lr)), fold)
    for _ in range(steps):
        sums = head_sums(rows, heads)
        step = lr / np.maximum(sums.n, 1)
        heads = Heads(heads.weight - step[:, None, None] * sums.weight, heads.bias - step[:, None] * sums.bias, fold)
    tested = head_sums(rows, heads, gradients=False)
    n, loss, correct = (x.reshape(len(rates), folds).sum(axis=1) for x in (tested.n, tested.loss, tested.correct))
    mean = [float(total / count) if count else None for total, count in zip(loss, n)]
    known = [m for m in mean if m is not None and not np.isnan(m)]
    best = mean.index(min(known)) if known else None
    return spark.createDataFrame([(rate, int(n[k]), mean[k], int(correct[k]), k == best) for k, rate in enumerate(rates)],
                                 "lr double, n bigint, loss double, correct bigint, best boolean")


# ------------------------------------------------ reference SQL (DuckDB dialect)

# expected parameter positions of every layer list, matched against the stored weights
WEIGHT_COVERAGE_SQL = """
WITH L AS (SELECT DISTINCT model_id, version, seq, op, in_size, out_size, kernel FROM model_layers),
E AS (
  SELECT model_id, version, seq AS layer, 'weight' AS kind, [o, j]::INT[] AS idx
  FROM L, range(L.out_size) a(o), range(L.in_size) b(j) WHERE op = 'linear'
  UNION ALL
  SELECT model_id, version, seq, 'weight', [o, c, ky, kx]::INT[]
  FROM L, range(L.out_size) a(o), range(L.in_size) b(c), range(L.kernel) d(ky), range(L.kernel) e(kx)
  WHERE op = 'conv2d'
  UNION ALL
  SELECT model_id, version, seq, 'bias', [o]::INT[] FROM L, range(L.out_size) a(o) WHERE op IN ('linear', 'conv2d')),
W AS (SELECT model_id, version, layer, kind, CAST(idx AS INT[]) AS idx, count(*) AS cnt
      FROM model_weights GROUP BY ALL),
J AS (SELECT coalesce(E.model_id, W.model_id) AS model_id, coalesce(E.version, W.version) AS version,
             E.model_id IS NOT NULL AS is_exp, coalesce(W.cnt, 0) AS cnt
      FROM E FULL OUTER JOIN W ON E.model_id = W.model_id AND E.version = W.version AND E.layer = W.layer
        AND E.kind = W.kind AND E.idx = W.idx),
S AS (SELECT model_id, version,
             count(*) FILTER (WHERE is_exp) AS expected,
             count(*) FILTER (WHERE is_exp AND cnt >= 1) AS present,
             coalesce(sum(cnt) FILTER (WHERE NOT is_exp), 0) AS extra,
             count(*) FILTER (WHERE is_exp AND cnt > 1) AS repeated
      FROM J GROUP BY ALL),
V AS (SELECT DISTINCT model_id, version FROM model_layers)
SELECT V.model_id, V.version, coalesce(expected, 0)::BIGINT AS expected, coalesce(present, 0)::BIGINT AS present,
       (coalesce(expected, 0) - coalesce(present, 0))::BIGINT AS missing, coalesce(extra, 0)::BIGINT AS extra,
       coalesce(repeated, 0)::BIGINT AS repeated,
       coalesce(expected, 0) = coalesce(present, 0) AND coalesce(extra, 0) = 0 AND coalesce(repeated, 0) = 0 AS valid
FROM V LEFT JOIN S USING (model_id, version)
"""
