"""Principal components and Spark ML vectors against NumPy."""

import math
import random

import numpy as np
from pyspark.ml.linalg import DenseVector

from tessella.operators import linalg
from tessella.plans import vector_jobs as V


def test_components_diagonalize_the_covariance(spark, sf001, tmp_out):
    out = V.principal_components(spark, sf001, run_dir=tmp_out).orderBy("component").collect()
    rows = {r.vec_id: r.v for r in V._rows(spark, sf001).collect() if all(map(math.isfinite, r.v))}
    x = np.array(list(rows.values()))
    x -= x.mean(axis=0)
    d = np.array([r.direction for r in out])
    assert np.allclose(d @ d.T, np.eye(64), atol=1e-9)
    assert np.allclose([r.variance for r in out], np.linalg.eigvalsh(x.T @ x / len(x))[::-1], atol=1e-10)
    assert np.allclose(((x @ d.T) ** 2).mean(axis=0), [r.variance for r in out], atol=1e-10)
    assert abs(sum(r.share for r in out) - 1) < 1e-9 and all(a[np.abs(a).argmax()] > 0 for a in d)
    kept = {r.vec_id: r.v for r in spark.read.parquet(f"{tmp_out}/coordinates").collect()}
    assert kept.keys() == rows.keys() and np.allclose([kept[k] for k in rows], x @ d.T, atol=1e-9)


def test_ml_vectors_round_trip(spark):
    rows = spark.createDataFrame([(1, [1.0, float("nan"), float("-inf")]), (2, [0.0, -0.0, 5e-324])], "vec_id long, v array<double>")
    there = V.ml_vectors(rows)
    assert isinstance(there.first().v, DenseVector)
    assert str(V.array_rows(there).collect()) == str(rows.collect())


def test_products_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(linalg, "TILE", 4)
    rng = random.Random(0)
    make = lambda n, m: np.array([[rng.choice([0.0, 1.5, -2.0]) for _ in range(m)] for _ in range(n)])
    pairs = {g: (make(n, m), make(m, p)) for g, (n, m, p) in enumerate([(9, 13, 6), (1, 4, 1), (4, 5, 8)])}
    pairs[0][0][2, 7] = np.nan
    pairs[2][1][4, 3] = np.inf
    frame = lambda at, names: spark.createDataFrame(
        [(g, i, j, float(v)) for g, pair in pairs.items() for (i, j), v in np.ndenumerate(pair[at])], f"g int, {names[0]} long, {names[1]} long, v double")
    got = {(r.g, r.i, r.j): r.v for r in linalg.cell_matmul(frame(0, "ik"), frame(1, "kj"), ["g"]).collect()}
    with np.errstate(invalid="ignore"):
        want = {(g, i, j): v for g, (a, b) in pairs.items() for (i, j), v in np.ndenumerate(a @ b)}
    assert got.keys() == want.keys()
    assert all(np.isclose(got[k], want[k], equal_nan=True) for k in want)
