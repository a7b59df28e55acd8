"""Softmax loss, gradients, plain gradient steps and resumable training at sf0.01,
checked against NumPy over the same rows."""

import numpy as np
import pytest

from tessella.plans import training as T
from tessella.sources import models as Mo
from tessella.sources.tables import read_table


@pytest.fixture(scope="module")
def setup(spark, sf001):
    rows = T.softmax_rows(spark, sf001).collect()
    X = np.array([r.v for r in rows])
    y = np.array([r.label for r in rows])
    model = T._model(spark, sf001, T.SOFTMAX_MODEL, 1)
    return X, y, model


def _numpy_grads(X, y, W, b):
    z = X @ W.T + b
    m = z.max(axis=1, keepdims=True)
    p = np.exp(z - m)
    p /= p.sum(axis=1, keepdims=True)
    loss = float(np.mean(m[:, 0] + np.log(np.exp(z - m).sum(axis=1)) - z[np.arange(len(y)), y]))
    d = p.copy()
    d[np.arange(len(y)), y] -= 1
    return loss, d.T @ X / len(y), d.mean(axis=0)


def test_loss_and_gradients_match_numpy(spark, sf001, setup):
    X, y, model = setup
    W, b = model.layers[0].weight, model.layers[0].bias
    loss, gW, gb = _numpy_grads(X, y, W, b)
    r = T.cross_entropy_loss(spark, sf001).first()
    assert r.n == len(y) and abs(r.mean_loss - loss) < 1e-9
    g = {(r.kind, tuple(r.idx)): r.g for r in T.gradients_softmax(spark, sf001).collect()}
    assert len(g) == W.size + b.size
    for (o, j), v in np.ndenumerate(gW):
        assert abs(g[("weight", (o, j))] - v) < 1e-12
    for o, v in enumerate(gb):
        assert abs(g[("bias", (o,))] - v) < 1e-12
    # the weight gradients of each input sum to zero over the outputs
    assert np.allclose(gW.sum(axis=0), 0, atol=1e-12)


def test_sgd_step(spark, sf001, setup):
    X, y, model = setup
    W, b = model.layers[0].weight, model.layers[0].bias
    _, gW, gb = _numpy_grads(X, y, W, b)
    got = {(r.kind, tuple(r.idx)): r.v for r in T.sgd_step(spark, sf001, lr=0.01).collect()}
    assert all(abs(got[("weight", (o, j))] - (W[o, j] - 0.01 * gW[o, j])) < 1e-12 for (o, j), _ in np.ndenumerate(W))
    assert all(abs(got[("bias", (o,))] - (b[o] - 0.01 * gb[o])) < 1e-12 for o in range(len(b)))


def test_gradient_without_parameter_is_an_error(spark):
    w = spark.createDataFrame([(1, "bias", [0], 1.0)], "layer int, kind string, idx array<int>, v double")
    g = spark.createDataFrame([(1, "bias", [5], 1.0)], "layer int, kind string, idx array<int>, g double")
    with pytest.raises(Exception):
        T.sgd_step_frame(w, g).collect()


def test_training_resumes_to_the_same_result(spark, sf001, tmp_out, setup):
    X, y, model = setup
    full_model, full = T.train_softmax(spark, sf001, f"{tmp_out}/a", epochs=6)
    T.train_softmax(spark, sf001, f"{tmp_out}/b", epochs=3)        # stopped after epoch 3
    resumed_model, resumed = T.train_softmax(spark, sf001, f"{tmp_out}/b", epochs=6)
    assert [e for e, _ in resumed] == list(range(1, 7))
    assert np.allclose([l for _, l in full], [l for _, l in resumed], atol=1e-12)
    assert np.allclose(full_model.layers[0].weight, resumed_model.layers[0].weight, atol=1e-12)
    losses = [l for _, l in full]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))
    # numpy replay of the same steps
    W, b = model.layers[0].weight.copy(), model.layers[0].bias.copy()
    for e in range(6):
        loss, gW, gb = _numpy_grads(X, y, W, b)
        assert abs(loss - losses[e]) < 1e-9
        W, b = W - 0.01 * gW, b - 0.01 * gb


def test_written_model_version(spark, sf001, tmp_out):
    model, _ = T.train_softmax(spark, sf001, f"{tmp_out}/s", out_dir=f"{tmp_out}/m", epochs=1)
    w = spark.read.parquet(f"{tmp_out}/m/weights")
    assert w.count() == 650
    assert {r.version for r in w.select("version").distinct().collect()} == {2}
    from pyspark.sql import functions as F

    layers = read_table(spark, sf001, "model_layers").where("model_id = 301").withColumn("version", F.lit(2))
    again = Mo.load_model(layers, w, 301, 2)
    assert np.allclose(again.layers[0].weight, model.layers[0].weight)


def test_cnn_gradients_against_central_difference(spark, sf001):
    from tessella.operators import nn
    from tessella.sources.images import ingest_images, labeled_dataset

    g = {(r.layer, r.kind, tuple(r.idx)): r.g for r in T.cnn_gradients(spark, sf001).collect()}
    model = T._model(spark, sf001, 201, 1)
    assert len(g) == model.n_params
    rows = labeled_dataset(ingest_images(read_table(spark, sf001, "images"))).where("split = 'train'").collect()
    x = np.array([r.v for r in rows]).reshape(len(rows), 3, 32, 32)
    y = np.array([r.label for r in rows])

    def mean_loss():
        z = nn.forward(model, x)
        lse, _ = nn.log_softmax_parts(z)
        return float(np.mean(lse - z[np.arange(len(y)), y]))

    # first-layer weights multiply raw 0..255 pixels: a step of 1e-4 already moves
    # pooling maxima across their kinks, so the difference uses a smaller step
    h = 1e-6
    for seq, kind, idx in [(1, "weight", (0, 0, 2, 2)), (3, "bias", (1,)), (9, "weight", (3, 5)), (8, "bias", (0,))]:
        layer = next(l for l in model.layers if l.seq == seq)
        arr = layer.weight if kind == "weight" else layer.bias
        old = arr[idx]
        arr[idx] = old + h
        up = mean_loss()
        arr[idx] = old - h
        down = mean_loss()
        arr[idx] = old
        num = (up - down) / (2 * h)
        assert abs(num - g[(seq, kind, idx)]) <= 1e-4 * max(1.0, abs(num))


def test_fast_validity_agrees_with_full_report(spark, data_root):
    import os

    for d in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")):
        if not os.path.isdir(d):
            continue
        layers, weights = read_table(spark, d, "model_layers"), read_table(spark, d, "model_weights")
        report = Mo.validate_model_weights(layers, weights).collect()
        for m in {r.model_id for r in report}:
            want = sorted(r.version for r in report if r.model_id == m and r.valid)
            assert Mo.valid_versions(layers, weights, m) == want


def test_cnn_training_loss_falls_and_scale_folding_is_exact(spark, sf001, tmp_out):
    from tessella.operators import nn

    model, history = T.train_cnn(spark, sf001, f"{tmp_out}/cnn", epochs=3)
    losses = [l for _, l in history]
    assert len(losses) == 3 and all(b < a for a, b in zip(losses, losses[1:]))
    rng = np.random.default_rng(0)
    x = rng.integers(0, 256, (3, 3, 32, 32)).astype(float)
    folded = T.rescale_input(model, 1 / 255.0)
    assert np.allclose(nn.forward(folded, x), nn.forward(model, x / 255.0), rtol=1e-10, atol=1e-10)
