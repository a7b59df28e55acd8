"""Matrix validation, patches and products on rows built here, checked against
NumPy and brute-force loops (NaN cells, conflicting versions, tied patches)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators.linalg import cell_matmul, cell_matrix_power, sparse_gram
from tessella.plans import matrix_jobs
from tessella.sources import matrices as M

T0 = dt.datetime(2026, 1, 1)
CAT = "matrix_id long, set_id long, role string, dtype string, storage string, n_batch int, n_rows long, " \
      "n_cols long, owner string, created_at timestamp"
CELLS = "matrix_id long, b int, i long, j long, v double, written_at timestamp"
PATCH = "patch_id long, matrix_id long, b int, i long, j long, v double, patched_at timestamp"


def _catalog(spark):
    return spark.createDataFrame([
        (10, 1, "left", "float64", "dense", 1, 2, 3, "made-up", T0),
        (11, 1, "right", "float64", "sparse", 1, 3, 2, "made-up", T0),
    ], CAT)


def _cells(spark):
    later = T0 + dt.timedelta(days=1)
    return spark.createDataFrame([
        (10, 0, 0, 0, 1.0, T0), (10, 0, 0, 0, 1.0, T0),          # copy
        (10, 0, 0, 1, 2.0, T0), (10, 0, 0, 1, 5.0, later),       # superseded by a later value
        (10, 0, 1, 2, None, later), (10, 0, 1, 2, 3.0, T0),      # newest is null: older non-null wins
        (10, 0, 2, 0, 9.0, T0),                                  # out of shape
        (99, 0, 0, 0, 1.0, T0),                                  # unknown matrix
        (11, 0, 0, 0, 4.0, T0), (11, 0, 2, 1, float("nan"), T0),
    ], CELLS)


def test_cell_reasons(spark):
    got = sorted((r.matrix_id, r.i, r.j, r.written_at == T0, r.reason)
                 for r in M.classify_cells(_catalog(spark), _cells(spark)).collect())
    assert got == [
        (10, 0, 0, True, None), (10, 0, 1, False, None), (10, 0, 1, True, "superseded"),
        (10, 1, 2, False, "null_value"), (10, 1, 2, True, None), (10, 2, 0, True, "out_of_shape"),
        (11, 0, 0, True, None), (11, 2, 1, True, None), (99, 0, 0, True, "unknown"),
    ]


def test_patches_newest_wins_and_ties_are_rejected(spark):
    later = T0 + dt.timedelta(hours=1)
    patches = spark.createDataFrame([
        (1, 10, 0, 0, 0, 7.0, T0), (2, 10, 0, 0, 0, 8.0, later),        # 2 wins
        (3, 10, 0, 1, 1, 6.0, later), (4, 10, 0, 1, 1, 6.5, later),     # tie: both rejected
        (5, 10, 0, 1, 0, None, later), (6, 77, 0, 0, 0, 1.0, T0),       # null value, unknown matrix
        (7, 10, 0, 5, 0, 1.0, T0), (8, 11, 0, 2, 0, 2.5, T0),           # out of shape; new cell
    ], PATCH)
    cat, cells = _catalog(spark), _cells(spark)
    changes = sorted(tuple(r) for r in M.cell_changes(cat, cells, patches).collect())
    assert changes == [(10, 0, 0, 0, 1.0, 8.0, 2), (11, 0, 2, 0, 0.0, 2.5, 8)]
    q = {r.patch_id: r.reason for r in M.patch_quarantine(cat, patches).collect()}
    assert q == {3: "ambiguous", 4: "ambiguous", 5: "null_value", 6: "unknown_matrix", 7: "out_of_shape"}
    once = sorted(tuple(r) for r in M.patched_cells(cat, cells, patches).collect())
    patched = spark.createDataFrame([(*r, T0 + dt.timedelta(days=9)) for r in once], CELLS)
    twice = sorted(tuple(r) for r in M.patched_cells(cat, patched, patches).collect())
    assert [str(r) for r in once] == [str(r) for r in twice]
    assert (10, 0, 0, 0, 8.0) in once and (10, 0, 1, 1, 6.0) not in once


def _dense(rows, n, m):
    a = np.zeros((n, m))
    for i, j, v in rows:
        a[i, j] = v
    return a


def test_cell_matmul_propagates_nan_like_dense_arithmetic(spark):
    rng = np.random.default_rng(2)
    A = rng.integers(-3, 4, (4, 5)).astype(float)
    B = rng.integers(-3, 4, (5, 3)).astype(float)
    A[1, 2] = np.nan
    a = spark.createDataFrame([(i, k, float(A[i, k])) for i in range(4) for k in range(5)], "i long, k long, v double")
    b = spark.createDataFrame([(k, j, float(B[k, j])) for k in range(5) for j in range(3)], "k long, j long, v double")
    got = {(r.i, r.j): r.v for r in cell_matmul(a, b).collect()}
    want = A @ B
    assert len(got) == 12
    for (i, j), v in got.items():
        assert (math.isnan(v) and math.isnan(want[i, j])) or abs(v - want[i, j]) < 1e-9


@pytest.mark.parametrize("e", [0, 1, 2, 3, 5, 8])
def test_matrix_power_by_squaring(spark, e):
    rng = np.random.default_rng(e)
    S = rng.normal(0, 0.6, (4, 4))
    cells = spark.createDataFrame([(1, i, j, float(S[i, j])) for i in range(4) for j in range(4)],
                                  "g long, i long, j long, v double")
    shapes = spark.createDataFrame([(1, 4)], "g long, n_rows long")
    got = {(r.i, r.j): r.v for r in cell_matrix_power(cells, e, ["g"], shapes=shapes).collect()}
    want = np.linalg.matrix_power(S, e)
    assert len(got) == 16
    assert all(abs(v - want[i, j]) < 1e-9 for (i, j), v in got.items())


def test_sparse_gram_matches_pairwise_sums(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        for j in rng.choice(40, size=rng.integers(0, 6), replace=False):
            rows.append((i, int(j), float(rng.integers(1, 5))))
    rows.append((3, 39, float("nan")))
    rows.append((4, 38, 0.0))
    cells = spark.createDataFrame(rows, "i long, j long, v double")
    got = {(r.j, r.k): r.v for r in sparse_gram(cells, 40, block_cells=400).collect()}
    by_row = {}
    for i, j, v in rows:
        if v != 0:
            by_row.setdefault(i, {})[j] = v
    want = {}
    for cols in by_row.values():
        for j, a in cols.items():
            for k, b in cols.items():
                want[(j, k)] = want.get((j, k), 0.0) + a * b
    assert set(got) == set(want)
    for key, v in want.items():
        assert (math.isnan(v) and math.isnan(got[key])) or abs(got[key] - v) < 1e-9


def test_layout_and_item_vectors_at_sf001(spark, sf001):
    acc = {(r.matrix_id, r.b, r.i, r.j): r.v for r in matrix_jobs.validate_matrix_cells(spark, sf001).collect()}
    cat = {r.matrix_id: r for r in spark.read.parquet(f"{sf001}/matrix_catalog.parquet").collect()}
    for r in matrix_jobs.convert_layout_cells_to_rows(spark, sf001).collect():
        n = cat[r.matrix_id].n_cols
        assert len(r.v) == n
        for j in range(n):
            want = acc.get((r.matrix_id, r.b, r.i, j), 0.0)
            assert (math.isnan(want) and math.isnan(r.v[j])) or r.v[j] == want
    items = matrix_jobs.flatten_items(spark, sf001).collect()
    stacked = [m for m in cat.values() if m.role in ("stack_left", "stack_right")]
    assert len(items) == sum(m.n_batch for m in stacked)
    for r in items:
        m = cat[r.matrix_id]
        assert len(r.v) == m.n_rows * m.n_cols
        for (mid, b, i, j), v in acc.items():
            if mid == r.matrix_id and b == r.b:
                got = r.v[i * m.n_cols + j]
                assert (math.isnan(v) and math.isnan(got)) or got == v


def test_apply_cell_patches_job_at_sf001(spark, sf001):
    rows = matrix_jobs.apply_cell_patches(spark, sf001).collect()
    keys = [(r.matrix_id, r.b, r.i, r.j) for r in rows]
    assert len(keys) == len(set(keys)) and all(r.new_v is not None for r in rows)
    patches = {r.patch_id: r for r in spark.read.parquet(f"{sf001}/cell_patches.parquet").collect()}
    for r in rows:
        p = patches[r.patch_id]
        assert (p.matrix_id, p.b, p.i, p.j, p.v) == (r.matrix_id, r.b, r.i, r.j, r.new_v)


def test_dense_rows_fill_gaps_in_linear_time(spark):
    wide = 50_000
    rows = spark.createDataFrame(
        [(1, [(0, 1.5), (3, float("nan"))], 5), (2, [(4, -2.0)], 5), (3, None, 2),
         (4, [(k, float(k)) for k in range(1, wide, 2)], wide)],
        "id int, pairs array<struct<at: long, v: double>>, n long")
    got = {r.id: r.v for r in rows.select("id", matrix_jobs._dense(F.col("pairs"), F.col("n")).alias("v")).collect()}
    np.testing.assert_array_equal(got[1], [1.5, 0, 0, math.nan, 0])
    assert got[2] == [0, 0, 0, 0, -2.0] and got[3] == [0, 0]
    assert got[4] == [float(k) if k % 2 else 0.0 for k in range(wide)]


def test_role_filter_lies_below_the_first_shuffle(spark):
    left = M.accepted_cells(_catalog(spark), _cells(spark)).where("role = 'left'")
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("= left")
    assert sorted((r.i, r.j, r.v) for r in left.collect()) == [(0, 0, 1.0), (0, 1, 5.0), (1, 2, 3.0)]
