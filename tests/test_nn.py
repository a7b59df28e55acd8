"""Layer kernels against brute-force loops, gradients against central differences,
the two-layer network against its known outputs, and evaluation consistency."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators import nn
from tessella.plans import image_jobs, scoring
from tessella.sources.models import Layer, Model


def _conv_loops(x, W, b, pad):
    n, c, h, w = x.shape
    o, _, k, _ = W.shape
    out = np.zeros((n, o, h + 2 * pad - k + 1, w + 2 * pad - k + 1))
    for a in range(n):
        for q in range(o):
            for y in range(out.shape[2]):
                for z in range(out.shape[3]):
                    s = b[q]
                    for ch in range(c):
                        for ky in range(k):
                            for kx in range(k):
                                yy, xx = y + ky - pad, z + kx - pad
                                if 0 <= yy < h and 0 <= xx < w:
                                    s += W[q, ch, ky, kx] * x[a, ch, yy, xx]
                    out[a, q, y, z] = s
    return out


def test_conv2d_is_unflipped_cross_correlation():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2, 3, 7, 6))
    W = rng.normal(size=(4, 3, 5, 5))
    b = rng.normal(size=4)
    assert np.allclose(nn.conv2d_forward(x, W, b, 2), _conv_loops(x, W, b, 2))


def _tiny_model(rng):
    def lin(seq, i, o):
        return Layer(seq, "linear", i, o, weight=rng.normal(0, 0.3, (o, i)), bias=rng.normal(0, 0.1, o))

    conv = Layer(1, "conv2d", 2, 3, 3, 1, 1, weight=rng.normal(0, 0.3, (3, 2, 3, 3)), bias=rng.normal(0, 0.1, 3))
    return Model(1, 1, [2, 6, 6], [
        conv, Layer(2, "max_pool2d", kernel=2, stride=2), Layer(3, "flatten"),
        lin(4, 27, 5), Layer(5, "sigmoid"), lin(6, 5, 4),
    ])


def _loss(model, x, y):
    z = nn.forward(model, x)
    lse, _ = nn.log_softmax_parts(z)
    return float((lse - z[np.arange(len(y)), y]).sum())


def test_gradients_match_central_differences():
    rng = np.random.default_rng(1)
    model = _tiny_model(rng)
    x = rng.normal(size=(5, 2, 6, 6))
    x[0, 0, 0, 0] = x[0, 0, 0, 1]  # a tied pooling block: the gradient goes to the first maximum
    y = rng.integers(0, 4, 5)
    _, grads = nn.cross_entropy_grad(model, x, y)
    h = 1e-5
    for layer in model.layers:
        if layer.weight is None:
            continue
        dW, db = grads[layer.seq]
        for arr, g in ((layer.weight, dW), (layer.bias, db)):
            flat, gflat = arr.reshape(-1), g.reshape(-1)
            for k in rng.choice(flat.size, size=min(6, flat.size), replace=False):
                old = flat[k]
                flat[k] = old + h
                up = _loss(model, x, y)
                flat[k] = old - h
                down = _loss(model, x, y)
                flat[k] = old
                num = (up - down) / (2 * h)
                assert abs(num - gflat[k]) <= 1e-4 * max(1.0, abs(num)), (layer.seq, k, num, gflat[k])


def test_first_maximum_takes_the_pooling_gradient():
    x = np.array([[[[2.0, 2.0], [1.0, 2.0]]]])
    out, arg = nn.max_pool_forward(x, 2)
    dx = nn.max_pool_backward(x.shape, arg, np.ones_like(out), 2)
    assert out[0, 0, 0, 0] == 2.0 and dx.reshape(-1).tolist() == [1.0, 0.0, 0.0, 0.0]


def _two_layer(w2):
    w1 = np.array([[0.2, 0.5], [-0.4, 0.6]])
    return Model(0, 0, [2], [
        Layer(1, "linear", 2, 2, weight=w1, bias=np.zeros(2)), Layer(2, "sigmoid"),
        Layer(3, "linear", 2, 2, weight=w2, bias=np.zeros(2)), Layer(4, "sigmoid"),
    ])


@pytest.mark.parametrize("w2,want", [
    (np.array([[0.1, -0.3], [-0.5, 0.8]]), [0.476946, 0.528696]),   # each layer its own weights
    (np.array([[0.2, 0.5], [-0.4, 0.6]]), [0.589025, 0.518025]),    # first layer's weights twice
])
def test_two_layer_network_outputs(spark, w2, want):
    df = spark.createDataFrame([(0, [0.5, 0.3])], "id long, v array<double>")
    got = nn.apply_model_rows(df, _two_layer(w2), "v", "out", ["id"]).first().out
    assert np.allclose(got, want, atol=1e-6)
    hidden = 1 / (1 + np.exp(-np.array([[0.2, 0.5], [-0.4, 0.6]]) @ np.array([0.5, 0.3])))
    assert np.allclose(hidden, [0.562177, 0.495000], atol=1e-6)


def test_add_one_model(spark):
    from tessella.plans.vector_jobs import add_one_model, apply_model

    df = spark.createDataFrame([(0, [3.0, float("nan"), float("-inf")])], "id long, v array<double>")
    out = apply_model(apply_model(df, add_one_model(1.0)), add_one_model(-1.0)).first().v
    assert out[0] == 3.0 and np.isnan(out[1]) and out[2] == float("-inf")


def test_image_scores_match_numpy_and_reports_agree(spark, sf001):
    model = scoring.image_model(spark, sf001)
    scored = {r.image_id: r for r in scoring.score_images_cnn(spark, sf001).collect()}
    imgs = image_jobs.ingest_images(spark, sf001).where(
        (F.col("channels") == 3) & (F.col("height") == 32) & (F.col("width") == 32)).limit(8).collect()
    for r in imgs:
        z = nn.forward(model, np.array(r.v).reshape(1, 3, 32, 32))[0]
        assert np.allclose(scored[r.image_id].logits, z) and scored[r.image_id].pred == int(np.argmax(z))
    ev = scoring.evaluate_image_classifier(spark, sf001).first()
    cm = scoring.confusion_matrix(spark, sf001).collect()
    assert sum(r.n for r in cm) == ev.n
    assert sum(r.n for r in cm if r.label == r.pred) == ev.correct
    assert ev.accuracy == pytest.approx(ev.correct / ev.n)


def test_full_image_classifier_matches_numpy(spark, sf001):
    model = scoring.image_model(spark, sf001, 202)
    images = image_jobs.ingest_images(spark, sf001).where("channels = 3 and height = 32 and width = 32").collect()
    scored = {r.image_id: r for r in scoring.score_images_full_cnn(spark, sf001).collect()}
    assert scored.keys() == {r.image_id for r in images}
    losses, correct = [], 0
    for r in images:
        z = nn.forward(model, np.array(r.v).reshape(1, 3, 32, 32))[0]
        assert np.allclose(scored[r.image_id].logits, z) and scored[r.image_id].pred == int(np.argmax(z))
        if r.split == "test" and r.coarse is not None:
            losses.append(z.max() + np.log(np.exp(z - z.max()).sum()) - z[r.coarse])
            correct += int(np.argmax(z)) == r.coarse
    ev = scoring.evaluate_full_image_classifier(spark, sf001).first()
    assert (ev.model_id, ev.n, ev.correct) == (202, len(losses), correct)
    assert ev.mean_loss == pytest.approx(np.mean(losses))


def test_conv2d_job_matches_kernel(spark, sf001):
    out = {r.image_id: r.v for r in image_jobs.conv2d(spark, sf001).limit(3).collect()}
    model = scoring.image_model(spark, sf001, 201, 1)
    layer = model.layers[0]
    src = {r.image_id: r for r in image_jobs.labeled_dataset(spark, sf001).collect()}
    for iid, v in out.items():
        x = np.array(src[iid].v).reshape(1, 3, 32, 32)
        want = _conv_loops(x[:, :, :8, :8], layer.weight, layer.bias, 2)  # a corner block by loops
        got = np.array(v).reshape(4, 32, 32)
        full = nn.conv2d_forward(x, layer.weight, layer.bias, 2)[0]
        assert np.allclose(got, full)
        assert np.allclose(got[:, :6, :6], want[0, :, :6, :6])


def test_vector_scores_and_class_counts_match_numpy(spark, sf001):
    from tessella.sources.tables import read_table
    from tessella.sources.vectors import valid_current_vectors

    model = scoring.vector_model(spark, sf001)
    assert model.version == 2
    got = {r.vec_id: r for r in scoring.score_vectors_mlp(spark, sf001).collect()}
    cur = valid_current_vectors(read_table(spark, sf001, "vectors")).collect()
    assert len(got) == len(cur)
    for r in cur:
        z = nn.forward(model, np.array([r.v]))[0]
        g = got[r.vec_id]
        assert np.allclose(g.probs, z) and g.pred == int(np.argmax(z)) and g.score == pytest.approx(z.max())
        assert g.label == r.label
    counts = {r.pred: (r.n, r.mean_score) for r in scoring.predicted_class_counts(spark, sf001).collect()}
    assert sum(n for n, _ in counts.values()) == len(got)
    for p, (n, m) in counts.items():
        mine = [g.score for g in got.values() if g.pred == p]
        assert n == len(mine) and m == pytest.approx(np.mean(mine))


def test_initial_weights_cover_the_layer_list(spark, sf001):
    from tessella.plans import training
    from tessella.sources import models as Mo
    from tessella.sources.tables import read_table

    w = training.init_model_weights(spark, sf001)
    rows = w.collect()
    model = Mo.load_model(read_table(spark, sf001, "model_layers"), read_table(spark, sf001, "model_weights"), 201, 1)
    assert len(rows) == model.n_params
    fan = {1: 3 * 25, 3: 4 * 25, 5: 4 * 25, 8: 128, 9: 16}
    assert all(abs(r.v) < 1 / math.sqrt(fan[r.layer]) for r in rows)


def test_vector_classifier_accuracy_matches_scores(spark, sf001):
    ev = scoring.evaluate_vector_classifier(spark, sf001).first()
    rows = [r for r in scoring.score_vectors_mlp(spark, sf001).collect() if r.label is not None and 0 <= r.label <= 9]
    assert ev.n == len(rows) and ev.correct == sum(r.pred == r.label for r in rows)
    assert ev.model_id == 101 and ev.version == 2


def test_softmax_scores_match_numpy(spark, sf001):
    from tessella.plans import training
    from tessella.sources.tables import read_table
    from tessella.sources.vectors import valid_current_vectors

    model = training._model(spark, sf001, 301, 1)
    W, b = model.layers[0].weight, model.layers[0].bias
    got = {r.vec_id: r for r in scoring.score_vectors_softmax(spark, sf001).collect()}
    for r in valid_current_vectors(read_table(spark, sf001, "vectors")).collect():
        z = W @ np.array(r.v) + b
        p = np.exp(z - z.max())
        p /= p.sum()
        g = got[r.vec_id]
        assert np.allclose(g.probs, p, atol=1e-12) and g.pred == int(np.argmax(p))
        assert abs(sum(g.probs) - 1) < 1e-12


@pytest.mark.parametrize("pad,stride", [(0, 1), (2, 1), (1, 2), (4, 1)])
def test_convolution_gradients_match_differences(pad, stride):
    rng = np.random.default_rng(4)
    x, W, b = rng.normal(size=(2, 2, 6, 7)), rng.normal(size=(3, 2, 3, 3)), rng.normal(size=3)
    dout = rng.normal(size=nn.conv2d_forward(x, W, b, pad, stride).shape)
    value = lambda: (nn.conv2d_forward(x, W, b, pad, stride) * dout).sum()
    for array, got in zip((x, W, b), nn.conv2d_backward(x, W, dout, pad, stride)):
        assert got.shape == array.shape
        for at in [tuple(rng.integers(0, n) for n in array.shape) for _ in range(8)]:
            old = array[at]
            array[at] = old + 0.5
            up = value()
            array[at] = old - 0.5
            down = value()
            array[at] = old
            assert np.isclose(got[at], up - down)  # the layer is linear in each of them


def test_pooling_takes_the_first_maximum_and_nan_first():
    x = np.array([[1.0, 5.0, 2.0, 2.0], [5.0, 0.0, 2.0, 2.0], [np.nan, 9.0, 3.0, np.nan], [np.nan, 1.0, np.nan, 4.0]])[None, None]
    out, arg = nn.max_pool_forward(x, 2)
    assert np.array_equal(out[0, 0], [[5, 2], [np.nan, np.nan]], equal_nan=True) and arg[0, 0].tolist() == [[1, 0], [0, 1]]
