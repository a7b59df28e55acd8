"""Mini-batch training, stacked classifiers, standard pixels and shuffled batches against NumPy."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators import descent, nn
from tessella.operators.heads import Heads, head_sums
from tessella.plans import image_jobs, training
from tessella.sources import images as I
from tessella.sources.models import Layer, Model
from tessella.sources.tables import read_table


def replay(model, x, y, epochs, lr, size):
    """Plain mini-batch descent in one process; returns the loss per epoch."""
    losses = []
    for _ in range(epochs):
        total = 0.0
        for start in range(0, len(x), size):
            part, label = x[start:start + size], y[start:start + size]
            loss, grads = nn.cross_entropy_grad(model, part, label)
            total += loss
            for (seq, kind), values in model.parameters.items():
                values -= lr * grads[seq][kind == "bias"] / len(part)
        losses.append(total / len(x))
    return losses


@pytest.mark.parametrize("cores, batch_size, tasks", [(12, 64, 8), (4, 64, 4), (12, 7, 1)])
def test_a_batch_is_shared_by_the_cores(cores, batch_size, tasks):
    rows = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores)))
    assert descent.task_count(rows, batch_size) == tasks


@pytest.mark.parametrize("tasks", [1, 3])
def test_an_epoch_equals_plain_descent(spark, tasks):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(53, 4)), rng.integers(0, 3, 53)
    make = lambda: Model(1, 1, [4], [
        Layer(1, "linear", 4, 5, weight=np.arange(20.0).reshape(5, 4) / 20, bias=np.zeros(5)), Layer(2, "sigmoid"),
        Layer(3, "linear", 5, 3, weight=np.arange(15.0).reshape(3, 5) / 15, bias=np.ones(3))])
    rows = spark.createDataFrame([(k, (a * 2).tolist(), int(b)) for k, (a, b) in enumerate(zip(x, y))],
                                 "id long, v array<double>, label int").repartition(7)
    model, want = make(), make()
    dealt = descent.deal_batches(rows, 8, tasks)
    assert dealt.rdd.getNumPartitions() == tasks
    losses = [descent.run_epoch(dealt, model, 53, 8, tasks, 0.1, scale=0.5) for _ in range(3)]
    assert np.allclose(losses, replay(want, x, y, 3, 0.1, 8), atol=1e-12)
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(model.parameters.values(), want.parameters.values()))


def test_a_stopped_run_goes_on_to_the_same_result(spark, sf001, tmp_out):
    whole, losses = training.train_mlp(spark, sf001, f"{tmp_out}/a", epochs=3)
    training.train_mlp(spark, sf001, f"{tmp_out}/b", epochs=2)
    resumed, again = training.train_mlp(spark, sf001, f"{tmp_out}/b", epochs=3)
    assert np.allclose([l for _, l in losses], [l for _, l in again], atol=1e-12)
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(whole.parameters.values(), resumed.parameters.values()))
    rows = (training.valid_current_vectors(read_table(spark, sf001, "vectors")).where("label between 0 and 9").orderBy("vec_id").collect())
    want = training.vector_model(spark, sf001)
    x, y = np.array([r.v for r in rows]), np.array([r.label for r in rows])
    assert np.allclose([l for _, l in losses], replay(want, x, y, 3, 0.01, 256), atol=1e-10)
    out = training.train_vectors_mlp(spark, sf001, epochs=3, run_dir=f"{tmp_out}/a")
    got = {(r.layer, r.kind, tuple(r.idx)): r.v for r in out.collect()}
    assert len(got) == want.n_params and abs(got[3, "weight", (2, 5)] - want.parameters[3, "weight"][2, 5]) < 1e-10


def train_images(spark, folder, split):
    rows = I.labeled_dataset(I.ingest_images(read_table(spark, folder, "images"))).where(F.col("split") == split).orderBy("id").collect()
    return np.array([r.v for r in rows]).reshape(-1, 3, 32, 32), np.array([r.label for r in rows])


def test_image_training_equals_plain_descent(spark, sf001, tmp_out):
    out = training.train_cnn_classifier_history(spark, sf001, epochs=2, run_dir=tmp_out).orderBy("epoch").collect()
    x, y = train_images(spark, sf001, "train")
    want = replay(training._model(spark, sf001, 201, 1), x / 255, y, 2, 0.01, 64)
    assert np.allclose([r.loss for r in out], want, rtol=1e-9)


def test_fine_tuning_moves_only_the_last_layer(spark, sf001, tmp_out):
    out = training.fine_tune_image_head(spark, sf001, epochs=3, run_dir=tmp_out).orderBy("epoch").collect()
    model = training._model(spark, sf001, 202, 1)
    body = Model(0, 0, model.input_shape, model.layers[:-1])
    head = Model(0, 0, [64], model.layers[-1:])
    x, y = train_images(spark, sf001, "train")
    tx, ty = train_images(spark, sf001, "test")
    x, tx = nn.forward(body, x / 255), nn.forward(body, tx / 255)
    for row in out:
        assert abs(row.train_loss - replay(head, x, y, 1, 0.01, 64)[0]) < 1e-9
        z = nn.forward(head, tx)
        assert abs(row.test_loss - (nn.log_softmax_parts(z)[0] - z[np.arange(len(ty)), ty]).mean()) < 1e-9
        assert row.test_correct == (z.argmax(axis=1) == ty).sum()
    written = spark.read.parquet(f"{tmp_out}/model/weights")
    assert written.count() == model.n_params and written.select("version").distinct().collect()[0][0] == 2
    frozen = written.where("layer = 1 and kind = 'bias' and idx = '[3]'").first().v
    assert frozen == model.parameters[1, "bias"][3]


def test_tuning_never_trains_on_the_scored_rows(spark, sf001):
    out = training.tune_learning_rate(spark, sf001, steps=3).orderBy("lr").collect()
    rows = training.softmax_rows(spark, sf001, ["vec_id"]).orderBy("vec_id").collect()
    x, y = np.array([r.v for r in rows]), np.array([r.label for r in rows])
    fold = np.arange(len(y)) % 5
    losses = []
    for row in out:
        loss, correct = 0.0, 0
        for f in range(5):
            model = training._model(spark, sf001, 301, 1)
            replay(model, x[fold != f], y[fold != f], 3, row.lr, len(y))
            z = nn.forward(model, x[fold == f])
            own = y[fold == f]
            loss += (nn.log_softmax_parts(z)[0] - z[np.arange(len(own)), own]).sum()
            correct += (z.argmax(axis=1) == own).sum()
        losses.append(loss / len(y))
        assert (row.n, row.correct) == (len(y), correct) and abs(row.loss - losses[-1]) < 1e-9
    assert [row.best for row in out] == [l == min(losses) for l in losses]


def test_stacked_classifiers_without_rows(spark):
    rows = spark.createDataFrame([], "v array<double>, label int")
    sums = head_sums(rows, Heads(np.ones((2, 3, 4)), np.ones((2, 3))))
    assert sums.n.tolist() == [0, 0] and sums.weight.shape == (2, 3, 4)


def test_standard_pixels(spark, sf001, tmp_out):
    out = image_jobs.standardize_images(spark, sf001, run_dir=f"{tmp_out}/s").collect()
    by_split = {s: np.array([r.v for r in out if r.split == s]).reshape(-1, 3, 1024) for s in ("train", "test")}
    assert np.allclose(by_split["train"].mean(axis=(0, 2)), 0, atol=1e-12) and np.allclose(by_split["train"].std(axis=(0, 2)), 1)
    x = train_images(spark, sf001, "train")[0].reshape(-1, 3, 1024)
    kept = {r.channel: (r.mean, r.deviation) for r in spark.read.parquet(f"{tmp_out}/s/moments").collect()}
    assert np.allclose([kept[c] for c in range(3)], np.stack([x.mean(axis=(0, 2)), x.std(axis=(0, 2))], axis=1))
    flat = spark.createDataFrame([([5.0] * 4 + [1.0, 2.0],)], "v array<double>")
    moments = I.channel_moments(flat, 3)
    assert moments[0] == (5.0, 0.0) and I.standardize(flat, moments).first().v == [0, 0, 0, 0, -1, 1]


def test_shuffled_places_are_fair_permutations():
    for n in (1, 2, 5, 257, 4097):
        ids = np.arange(n)
        orders = [I.shuffled_places(ids, np.full(n, key), n) for key in range(40)]
        assert all(sorted(o) == ids.tolist() for o in orders)
    assert len({tuple(o) for o in orders}) == 40
    near = np.mean([np.mean(np.abs(np.diff(o)) == 1) for o in orders])
    assert near < 4 / 4097
    # Each of 5 images gets each of 5 places equally often: 4000 draws, 800 expected each.
    places = I.shuffled_places(np.tile(np.arange(5), 4000), np.repeat(np.arange(4000), 5), 5).reshape(-1, 5)
    counts = np.array([np.bincount(places[:, k], minlength=5) for k in range(5)])
    assert ((counts - 800) ** 2 / 800).sum() < 45


def test_shuffled_minibatches(spark, sf001):
    out = image_jobs.shuffled_minibatches(spark, sf001, epochs=3).collect()
    n = len(out) // 3
    for epoch in (1, 2, 3):
        own = [r for r in out if r.epoch == epoch]
        assert len({r.image_id for r in own}) == n
        assert sorted(64 * r.batch + r.offset for r in own) == list(range(n))
    again = image_jobs.shuffled_minibatches(spark, sf001, epochs=3).collect()
    assert set(out) == set(again) != set(image_jobs.shuffled_minibatches(spark, sf001, epochs=3, seed=1).collect())
