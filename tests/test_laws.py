"""Laws the jobs must satisfy: round trips and algebraic identities at sf0.01."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessella.plans import matrix_jobs, signal_jobs, vector_jobs


def _cells(df):
    return {tuple(r[:-1]): r[-1] for r in df.collect()}


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_transpose_twice_restores_cells(spark, sf001):
    acc = matrix_jobs.validate_matrix_cells(spark, sf001).where("b = 0")
    cat = spark.read.parquet(f"{sf001}/matrix_catalog.parquet").where("n_batch = 1").select("matrix_id")
    want = _cells(acc.join(cat, "matrix_id").select("matrix_id", "i", "j", "v"))
    once = matrix_jobs.transpose(spark, sf001)
    twice = once.select("matrix_id", F.col("j").alias("i"), F.col("i").alias("j"), "v")
    got = _cells(twice)
    assert got.keys() == want.keys() and all(_same(got[k], want[k]) for k in got)


def test_reshape_back_restores_cells(spark, sf001):
    cat = {r.matrix_id: r for r in spark.read.parquet(f"{sf001}/matrix_catalog.parquet").collect()}
    acc = _cells(matrix_jobs.validate_matrix_cells(spark, sf001).where("b = 0").select("matrix_id", "i", "j", "v"))
    for (m, i, j), v in _cells(matrix_jobs.reshape(spark, sf001)).items():
        n, cols = cat[m].n_rows, cat[m].n_cols
        f = i * n + j  # the new shape is cols × n
        assert _same(acc[(m, f // cols, f % cols)], v)


def test_rows_to_cells_and_back(spark, sf001):
    x = {r.id: r.v for r in vector_jobs.load_tensor(spark, sf001).collect()}
    back = {}
    for r in vector_jobs.convert_layout_rows_to_cells(spark, sf001).collect():
        back.setdefault(r.id, [None] * 64)[r.j] = r.v
    assert back.keys() == x.keys()
    assert all(all(_same(a, b) for a, b in zip(back[k], x[k])) for k in x)


def test_add_then_subtract(spark, sf001):
    plus = {(r.signal_id, r.t): r.v for r in signal_jobs.add_scalar(spark, sf001, 2.5).collect()}
    base = {(r.signal_id, r.t): r.value for r in signal_jobs.samples(spark, sf001).collect()}
    assert plus.keys() == base.keys()
    assert all(_same(plus[k] - 2.5, base[k]) or abs(plus[k] - 2.5 - base[k]) < 1e-9 for k in base)


def test_sigmoid_symmetry_and_unit_circle(spark, sf001):
    x = {r.id: np.array(r.v) for r in vector_jobs.load_tensor(spark, sf001).collect()}
    for r in vector_jobs.sigmoid(spark, sf001).collect():
        s = np.array(r.v)
        finite = np.isfinite(x[r.id])
        assert np.allclose(s[finite], 1 - 1 / (1 + np.exp(x[r.id][finite])), atol=1e-12)
    for r in signal_jobs.sin_cos(spark, sf001).collect():
        if not math.isnan(r.sin):
            assert abs(r.sin ** 2 + r.cos ** 2 - 1) < 1e-12


def test_pair_laws(spark, sf001):
    add = {r.pair_id: r.v for r in vector_jobs.elementwise_add(spark, sf001).collect()}
    pairs = vector_jobs.pair_rows(spark, sf001).collect()
    for p in pairs:
        swapped = [b + a for a, b in zip(p.l, p.r)]
        assert all(_same(a, b) for a, b in zip(add[p.pair_id], swapped))
    prod = {r.pair_id: r.v for r in vector_jobs.elementwise_multiply(spark, sf001).collect()}
    dot = {r.pair_id: r.dot for r in vector_jobs.dot(spark, sf001).collect()}
    for k, v in prod.items():
        s = sum(v)
        assert (math.isnan(s) and math.isnan(dot[k])) or abs(s - dot[k]) < 1e-9
    for r in vector_jobs.compare(spark, sf001).collect():
        assert not any(g and l for g, l in zip(r.gt, r.lt))


def test_power_two_is_square(spark, sf001):
    from tessella.functions.arrays import ieee_pow

    p = vector_jobs.pair_rows(spark, sf001).select(
        "pair_id", "l", F.transform("l", lambda t: ieee_pow(F.abs(t), F.lit(2.0))).alias("sq")).collect()
    for r in p:
        assert all(_same(a, b * b) or abs(a - b * b) < 1e-15 for a, b in zip(r.sq, r.l))
