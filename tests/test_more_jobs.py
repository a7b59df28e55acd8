"""Jobs checked against NumPy or against the rows they partition, at sf0.01."""

import numpy as np
from pyspark.sql import functions as F

from tessella.plans import matrix_jobs, training, vector_jobs


def test_cast_matches_numpy(spark, sf001):
    x = {r.id: np.array(r.v) * 8.0 for r in vector_jobs.load_tensor(spark, sf001).collect()}
    got = {r.id: r for r in vector_jobs.cast(spark, sf001).collect()}
    errors = {r.id for r in vector_jobs.cast_errors(spark, sf001).collect()}
    assert set(got) | errors == set(x) and not (set(got) & errors)
    for i in errors:
        assert not np.all(np.isfinite(x[i])) or np.any(np.abs(np.trunc(x[i])) > 32767)
    for i, r in got.items():
        v = x[i]
        assert r.as_bool == [bool(a != 0) for a in v]
        assert r.as_short == np.trunc(v).astype(np.int16).tolist()
        assert r.as_long == np.trunc(v).astype(np.int64).tolist()
        assert r.as_half == v.astype(np.float16).astype(np.float32).tolist()
        assert r.as_float == v.astype(np.float32).tolist()
        assert r.as_double == v.tolist()


def test_cells_and_quarantine_partition_distinct_rows(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/matrix_cells.parquet")
    distinct = cells.dropDuplicates(["matrix_id", "b", "i", "j", "written_at"]).count()
    ok = matrix_jobs.validate_matrix_cells(spark, sf001).count()
    bad = matrix_jobs.matrix_cell_quarantine(spark, sf001)
    assert ok + bad.count() == distinct
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"unknown", "out_of_shape", "null_value", "superseded"}


def test_model_summary_totals(spark, sf001):
    rows = training.model_summary(spark, sf001).where(F.col("model_id") == 202).orderBy("seq").collect()
    assert rows[-1].total_params == 145578 and rows[-1].total_macs == 12354176
    assert [r.out_shape for r in rows[:3]] == [[32, 32, 32], [32, 16, 16], [32, 16, 16]]
    assert rows[6].out_shape == [1024]


def test_linear_layer_matches_numpy(spark, sf001):
    model = training._model(spark, sf001, 101, 2)
    layer = model.layers[0]
    x = {r.id: np.array(r.v) for r in vector_jobs.load_tensor(spark, sf001).collect()}
    for r in training.linear_layer(spark, sf001).collect():
        want = layer.weight @ x[r.id] + layer.bias
        got = np.array(r.y)
        same = (np.isnan(want) & np.isnan(got)) | np.isclose(got, want, rtol=1e-12, atol=1e-12)
        assert len(r.y) == 16 and same.all()


def test_squeeze_and_select_axis_shapes(spark, sf001):
    cat = {r.matrix_id: r for r in spark.read.parquet(f"{sf001}/matrix_catalog.parquet").collect()}
    for r in matrix_jobs.squeeze(spark, sf001).collect():
        c = cat[r.matrix_id]
        full = [c.n_batch, c.n_rows, c.n_cols]
        assert r.shape == (full[1:] if c.n_batch == 1 else full) and r.rank == len(r.shape)
    counts = {}
    for r in matrix_jobs.select_axis(spark, sf001).collect():
        counts[r.matrix_id] = counts.get(r.matrix_id, 0) + 1
    assert all(counts[m] == cat[m].n_cols for m in counts)
    assert set(counts) == {m for m, c in cat.items() if c.n_batch == 1 and c.n_rows > 0}


def test_linear_layer_needs_only_its_own_weights(spark, sf001):
    import pytest

    ok = training.linear_layer(spark, sf001, version=3, layer_seq=1).count()
    assert ok == vector_jobs.load_tensor(spark, sf001).count()
    with pytest.raises(ValueError):
        training.linear_layer(spark, sf001, version=3, layer_seq=3)
