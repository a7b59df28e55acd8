"""Element importance, nearest rows and training by day against NumPy."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators.neighbors import nearest_rows
from tessella.operators.nn import forward
from tessella.plans import scoring, training
from tessella.sources.images import ingest_images, labeled_images
from tessella.sources.tables import read_table
from tessella.sources.vectors import valid_current_vectors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_element_importance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    x = np.array([r.v for r in valid_current_vectors(read_table(spark, data_dir, "vectors")).select("v").collect()])
    model = scoring.vector_model(spark, data_dir)
    before = forward(model, x)
    got = {r.k: r for r in scoring.element_importance(spark, data_dir).collect()}
    assert sorted(got) == list(range(64))
    for k in range(64):
        other = x.copy()
        other[:, k] = x[:, k].mean()
        after = forward(model, other)
        assert got[k].changed == (after.argmax(1) != before.argmax(1)).sum()
        assert np.isclose(got[k].shift, np.abs(after - before).mean(), rtol=1e-9)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_nearest_rows_equal_a_full_comparison(spark, block_rows):
    """Repeated rows, far from the origin, so that ties and cancellation both occur."""
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 3, (40, 4)) + 1e6
    queries = np.concatenate([rows[:5], rng.integers(0, 3, (12, 4)) + 1e6])
    frame = lambda x: spark.createDataFrame([(i * 10, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = {(r.id, r["rank"]): (r.neighbor_id, r.distance) for r in nearest_rows(frame(queries), frame(rows), 6, block_rows).collect()}
    assert len(got) == len(queries) * 6
    for i, q in enumerate(queries):
        distance = np.sqrt(((rows - q) ** 2).sum(1))
        for rank, j in enumerate(np.lexsort((np.arange(40), distance))[:6], start=1):
            assert got[i * 10, rank] == (j * 10, distance[j])
    few = nearest_rows(frame(queries), frame(rows[:3]), 6, block_rows)
    assert few.count() == len(queries) * 3
    assert nearest_rows(frame(queries), frame(rows).where("false"), 6).count() == 0
    assert nearest_rows(frame(queries).where("false"), frame(rows), 6).count() == 0


def test_similar_images(spark, sf001):
    rows = labeled_images(ingest_images(read_table(spark, sf001, "images"))).collect()
    model = scoring.image_model(spark, sf001, scoring.FULL_IMAGE_MODEL, 1)
    model.layers.pop()
    features = forward(model, np.array([r.v for r in rows]).reshape(-1, 3, 32, 32))
    train = sorted((r.image_id, k) for k, r in enumerate(rows) if r.split == "train")
    ids, at = np.array(train).T
    got = {}
    for r in scoring.similar_images(spark, sf001).orderBy("rank").collect():
        got.setdefault(r.image_id, []).append((r.neighbor_id, r.distance))
    assert got.keys() == {r.image_id for r in rows if r.split == "test"}
    for k, r in enumerate(rows):
        if r.split == "test":
            distance = np.sqrt(((features[at] - features[k]) ** 2).sum(1))
            first = np.argsort(distance, kind="stable")[:10]
            assert [n for n, _ in got[r.image_id]] == ids[first].tolist()
            assert np.allclose([d for _, d in got[r.image_id]], distance[first], rtol=1e-9)


def _arrivals(spark, path, rows):
    """A small data folder with made-up vectors and zero weights for the linear classifier."""
    spark.createDataFrame([(k, None, v, y, t) for k, v, y, t in rows],
                          "vec_id long, image_id long, v string, label int, updated_at timestamp").write.parquet(f"{path}/vectors.parquet")
    spark.createDataFrame([(301, "linear", 1, 1, "linear", 64, 10, None, None, None, "[64]")],
                          "model_id long, name string, version int, seq int, op string, in_size int, out_size int, kernel int, padding int, stride int, "
                          "input_shape string").write.parquet(f"{path}/model_layers.parquet")
    weights = [(301, 1, 1, "weight", f"[{o},{j}]", 0.0) for o in range(10) for j in range(64)] + [(301, 1, 1, "bias", f"[{o}]", 0.0) for o in range(10)]
    spark.createDataFrame(weights, "model_id long, version int, layer int, kind string, idx string, v double").write.parquet(f"{path}/model_weights.parquet")


def test_each_day_tests_then_trains(spark, tmp_out):
    rng = np.random.default_rng(5)
    start = datetime.datetime(2026, 3, 1, 22, tzinfo=datetime.timezone.utc)
    x, y = rng.integers(-4, 5, (30, 64)) / 4, rng.integers(0, 10, 30)
    text = lambda v: "[" + ",".join(map(str, v)) + "]"
    good = [(k // 2, text(x[k]), int(y[k]), start + datetime.timedelta(hours=3 * k)) for k in range(30)]
    odd = [good[0], good[7], (90, None, 1, start), (91, text(x[0][:9]), 1, start), (92, text(x[0]), None, start), (93, text(x[0]), 10, start),
           (94, text(x[0]).replace("[", "[NaN,", 1), 2, start), (95, text(x[0]), 1, None)]
    days = np.array([(start + datetime.timedelta(hours=3 * k)).date() for k in range(30)])
    W, b, want = np.zeros((10, 64)), np.zeros(10), []
    for day in sorted(set(days)):
        own, label = x[days == day], y[days == day]
        z = own @ W.T + b
        p = np.exp(z) / np.exp(z).sum(1, keepdims=True)
        at = np.arange(len(own))
        want.append((day, len(own), -np.log(p[at, label]).mean(), (z.argmax(1) == label).sum()))
        p[at, label] -= 1
        W, b = W - 0.01 * p.T @ own / len(own), b - 0.01 * p.mean(0)

    def same(got):
        return len(got) == len(want) and all(g.day == w[0] and g.n == w[1] and abs(g.loss - w[2]) < 1e-12 and g.correct == w[3] for g, w in zip(got, want))

    _arrivals(spark, f"{tmp_out}/all", good + odd)
    assert same(training.train_on_arrival(spark, f"{tmp_out}/all", run_dir=f"{tmp_out}/a", save_every=2).orderBy("day").collect())
    written = spark.read.parquet(f"{tmp_out}/a/model/weights").where("kind = 'bias'").orderBy(F.length("idx"), "idx").collect()
    assert {r.version for r in written} == {2} and np.allclose([r.v for r in written], b, atol=1e-14)

    early = [r for r in good + odd if r[3] is None or r[3].date() < days[15]]
    _arrivals(spark, f"{tmp_out}/early", early)
    first = training.train_on_arrival(spark, f"{tmp_out}/early", run_dir=f"{tmp_out}/b").count()
    assert 0 < first < len(want)
    assert same(training.train_on_arrival(spark, f"{tmp_out}/all", run_dir=f"{tmp_out}/b").orderBy("day").collect())
    assert same(training.train_on_arrival(spark, f"{tmp_out}/all", run_dir=f"{tmp_out}/b").orderBy("day").collect())

    _arrivals(spark, f"{tmp_out}/none", good[:1])
    spark.read.parquet(f"{tmp_out}/none/vectors.parquet").where("false").write.parquet(f"{tmp_out}/empty/vectors.parquet")
    for name in ("model_layers", "model_weights"):
        spark.read.parquet(f"{tmp_out}/none/{name}.parquet").write.parquet(f"{tmp_out}/empty/{name}.parquet")
    assert training.train_on_arrival(spark, f"{tmp_out}/empty").count() == 0
