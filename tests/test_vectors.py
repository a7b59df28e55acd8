"""Current-version selection, validation, merging and the tensor X on small rows
built here, including copies, newer invalid versions and malformed text."""

import datetime as dt

from pyspark.sql import functions as F

from tessella.sources import vectors as V

T0 = dt.datetime(2026, 1, 1)


def _vec(vals):
    return "[" + ",".join(vals) + "]"


def _good(x):
    return _vec([repr(float(x))] * 64)


def _rows():
    # made-up vector records: copies, a newer invalid version, ragged, NaN, null element, malformed
    return [
        (1, None, _good(0.5), 1, T0),
        (1, None, _good(0.25), 2, T0 + dt.timedelta(days=1)),
        (1, None, _good(0.25), 2, T0 + dt.timedelta(days=1)),
        (2, 7, _good(0.125), 3, T0),
        (2, 7, _vec(["0.1"] * 63), 3, T0 + dt.timedelta(days=2)),
        (3, None, _vec(["NaN"] + ["0.0"] * 63), None, T0),
        (4, None, _vec(["null"] + ["0.0"] * 63), 4, T0),
        (5, None, "[1,2", 5, T0),
        (6, None, None, 6, T0),
        (7, None, _vec(["-Infinity"] + ["1.0"] * 63), 7, T0),
    ]


def _df(spark, rows=None):
    return spark.createDataFrame(rows or _rows(), "vec_id long, image_id long, v string, label int, updated_at timestamp")


def test_reasons_of_current_versions(spark):
    got = {r.vec_id: r.reason for r in V.current_vectors(_df(spark)).collect()}
    assert got == {1: None, 2: "wrong_length", 3: "non_finite", 4: "null_element", 5: "malformed",
                   6: "null_vector", 7: "non_finite"}


def test_valid_current_vectors_keep_newest_and_drop_hidden_old_versions(spark):
    got = {r.vec_id: (r.v[0], r.label) for r in V.valid_current_vectors(_df(spark)).collect()}
    assert got == {1: (0.25, 2)}


def test_tensor_rows_keep_nan_and_infinity(spark):
    got = sorted(r.vec_id for r in V.tensor_rows(_df(spark)).collect())
    assert got == [1, 3, 7]
    ids = {r.vec_id: r.id for r in V.load_tensor(_df(spark)).collect()}
    assert ids == {1: 0, 3: 1, 7: 2}


def test_merge_is_idempotent_and_order_free(spark):
    rows = _rows()
    whole = V.merge_vector_versions(None, _df(spark, rows))
    a, b = rows[::2], rows[1::2]
    ab = V.merge_vector_versions(V.merge_vector_versions(None, _df(spark, a)), _df(spark, b))
    ba = V.merge_vector_versions(V.merge_vector_versions(None, _df(spark, b)), _df(spark, a))
    again = V.merge_vector_versions(whole, _df(spark, rows))

    def key(df):
        return sorted((r.vec_id, r.v, r.label, r.updated_at) for r in df.collect())

    assert key(whole) == key(ab) == key(ba) == key(again)


def test_upsert_writes_state_current_and_quarantine(spark, tmp_out):
    first = V.upsert_vectors_into(spark, _df(spark, _rows()[:5]), f"{tmp_out}/v1")
    second = V.upsert_vectors_into(spark, _df(spark, _rows()[5:]), f"{tmp_out}/v2", state_dir=first["state"])
    again = V.upsert_vectors_into(spark, _df(spark, _rows()), f"{tmp_out}/v3", state_dir=second["state"])
    cur = sorted(r.vec_id for r in spark.read.parquet(second["current"]).collect())
    cur_again = sorted(r.vec_id for r in spark.read.parquet(again["current"]).collect())
    quarantined = {r.vec_id: r.reason for r in spark.read.parquet(second["quarantine"]).collect()}
    assert cur == cur_again == [1]
    assert quarantined[2] == "wrong_length" and quarantined[5] == "malformed"


def test_shape_profile_counts_every_stored_row(spark):
    r = V.shape_profile(_df(spark)).first()
    assert (r.rows, r.distinct_ids, r.null_arrays, r.min_len, r.max_len) == (10, 7, 1, 63, 64)
    assert (r.ragged, r.null_elements, r.nonfinite, r.element_type) == (1, 1, 2, "float")
    assert r.elements == 64 * 7 + 63


def test_widening_keeps_float32_values(spark):
    df = _df(spark, [(9, None, _vec(["0.149414316"] * 64), 1, T0)])
    v = V.valid_current_vectors(df).select(F.col("v")[0]).first()[0]
    import numpy as np

    assert v == float(np.float32(0.149414316))
