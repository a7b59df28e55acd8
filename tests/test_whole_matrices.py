"""Matrix extremes and stretched powers against NumPy, and models over batches."""

import math
import os

import numpy as np
import pytest

from tessella.operators.linalg import sparse_gram
from tessella.plans import matrix_jobs, training, vector_jobs
from tessella.sources import models as Mo


def _dense(spark, data_dir, where):
    """Accepted cells of the chosen matrices as NumPy arrays by (matrix_id, b)."""
    shapes = {r.matrix_id: r for r in spark.read.parquet(os.path.join(data_dir, "matrix_catalog.parquet")).where(where).collect()}
    out = {(m, b): np.zeros((r.n_rows, r.n_cols)) for m, r in shapes.items() for b in range(r.n_batch)}
    for r in matrix_jobs.validate_matrix_cells(spark, data_dir).collect():
        if r.matrix_id in shapes:
            out[r.matrix_id, r.b][r.i, r.j] = r.v
    return shapes, out


def _extremes(line):
    nan = np.flatnonzero(np.isnan(line))
    if len(nan):
        return math.nan, int(nan[0]), math.nan, int(nan[0])
    return float(line.min()), int(line.argmin()), float(line.max()), int(line.argmax())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matrix_extremes(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, arrays = _dense(spark, data_dir, "true")
    want = {}
    for (m, b), a in arrays.items():
        if a.size:
            want |= {(m, b, 0, j): _extremes(a[:, j]) for j in range(a.shape[1])}
            want |= {(m, b, 1, i): _extremes(a[i]) for i in range(a.shape[0])}
            want[m, b, -1, 0] = _extremes(a.ravel())
    rows = matrix_jobs.matrix_extremes(spark, data_dir).collect()
    got = {tuple(r[:4]): tuple(r[4:]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        np.testing.assert_equal(got[key], values, err_msg=str(key))


def test_broadcast_power(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    shapes, arrays = _dense(spark, data_dir, "role in ('left', 'right')")
    sets = {}
    for m, r in shapes.items():
        sets.setdefault(r.set_id, {})[r.role] = arrays[m, 0]
    want = {}
    with np.errstate(all="ignore"):
        for s, pair in sets.items():
            if len(pair) == 2:
                v = np.abs(pair["left"]) ** pair["right"][:, 0]
                want |= {(s, i, j): v[i, j] for i, j in np.ndindex(*v.shape)}
    got = {tuple(r[:3]): r.v for r in matrix_jobs.broadcast_power(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    keys = list(want)
    np.testing.assert_allclose([got[k] for k in keys], [want[k] for k in keys], rtol=1e-12)


@pytest.mark.parametrize("tile_cols", [3, 5, 100])
def test_sparse_gram_in_tiles(spark, tile_cols):
    """Several row blocks and column tiles, with infinite and NaN cells."""
    rng = np.random.default_rng(3)
    a = np.where(rng.random((40, 11)) < 0.3, rng.integers(-5, 6, (40, 11)), 0).astype(float)
    a[3, 2], a[7, 9], a[12, 2], a[20, 5] = math.inf, -math.inf, -math.inf, math.nan
    cells = spark.createDataFrame([(i, j, float(a[i, j])) for i, j in np.ndindex(*a.shape)], "i long, j long, v double")
    want = {}
    for row in a:
        used = np.flatnonzero(row)
        for j in used.tolist():
            for k in used.tolist():
                want[j, k] = want.get((j, k), 0.0) + row[j] * row[k]
    rows = sparse_gram(cells, 11, block_cells=40, tile_cols=tile_cols).collect()
    got = {(r.j, r.k): r.v for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, value in want.items():
        np.testing.assert_equal(got[key], value, err_msg=str(key))


def test_batch_model(spark, sf001):
    one = vector_jobs.point_network(np.array([[0.5, 0.3, math.nan, 1.0]]))[0]
    np.testing.assert_allclose(one, [0.476946, 0.528696, math.nan, math.nan], atol=1e-6)
    x = {r.id: np.array(r.v) for r in vector_jobs.load_tensor(spark, sf001).collect()}
    got = {r.id: np.array(r.v) for r in vector_jobs.apply_batch_model(spark, sf001).collect()}
    assert got.keys() == x.keys()
    assert all(np.array_equal(got[k], vector_jobs.point_network(x[k][None])[0], equal_nan=True) for k in x)
    own = vector_jobs.apply_batch_model(spark, sf001, lambda batch, factor: batch[:, :3] * factor, factor=2.0).collect()
    assert all(np.array_equal(r.v, x[r.id][:3] * 2, equal_nan=True) for r in own)


def test_trained_softmax_weights(spark, sf001, tmp_out):
    """One epoch is one step; a second call with the same folder goes on from there."""
    step = {(r.layer, r.kind, tuple(r.idx)): r.v for r in training.sgd_step(spark, sf001).collect()}
    once = training.train_softmax_weights(spark, sf001, epochs=1, run_dir=tmp_out).collect()
    assert len(once) == 650 and {(r.model_id, r.version) for r in once} == {(301, 2)}
    assert all(abs(step[r.layer, r.kind, tuple(r.idx)] - r.v) < 1e-12 for r in once)
    saved = os.path.join(tmp_out, "state", "epoch=1")
    before = sorted(os.listdir(saved))
    assert [r.epoch for r in training.train_softmax_vectors(spark, sf001, epochs=2, run_dir=tmp_out).collect()] == [1, 2]
    assert sorted(os.listdir(saved)) == before


def test_parameters_survive_the_weights_layout(spark):
    model = Mo.Model(1, 1, [2], [Mo.Layer(1, "conv2d", weight=np.arange(24.0).reshape(2, 3, 2, 2), bias=np.array([5.0, 7.0]))])
    back = Mo.model_from_weights(model, Mo.weights_frame(spark, model.parameters).repartition(3))
    assert all(np.array_equal(back.parameters[k], a) for k, a in model.parameters.items())
