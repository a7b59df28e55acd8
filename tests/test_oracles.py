"""Every job with reference SQL agrees with that SQL (run by DuckDB) at sf0.01
and on the small table copy with nulls, repeats and repeated keys."""

import os

import pytest

from tessella.plans import matrix_jobs as MJ
from tessella.plans import scoring as SC
from tessella.plans import signal_jobs as SJ
from tessella.plans import training as TR
from tessella.plans import vector_jobs as VJ
from tessella.plans.oracles import ORACLE_SQL

from rowcompare import compare_rows, duck

TABLES = ["vectors", "vector_pairs", "matrix_catalog", "matrix_cells", "cell_patches", "signals",
          "index_lists", "model_layers", "model_weights", "embeddings"]

JOBS = {
    "add_scalar": (SJ.add_scalar, 2), "sqrt": (SJ.sqrt, 2), "abs": (SJ.abs_values, 2),
    "remainder": (SJ.remainder, 2), "sin_cos": (SJ.sin_cos, 2), "unsqueeze": (SJ.unsqueeze, 3),
    "max_with_index": (SJ.max_with_index, 1), "min_with_index": (SJ.min_with_index, 1),
    "unique_values": (SJ.unique_values, 2), "sort_with_index": (SJ.sort_with_index, 2),
    "mask_filter": (SJ.mask_filter, 2), "take": (SJ.take, 2),
    "load_tensor": (VJ.load_tensor, 1), "upsert_vectors": (VJ.upsert_vectors, 1),
    "shape_profile": (VJ.shape_profile, 1), "exp": (VJ.exp, 1), "clamp": (VJ.clamp, 1),
    "sigmoid": (VJ.sigmoid, 1), "apply_model_add_one": (VJ.apply_model_add_one, 1),
    "where_select": (VJ.where_select, 1), "mask_and": (VJ.mask_and, 1), "any_true": (VJ.any_true, 1),
    "all_true": (VJ.all_true, 1), "argmax": (VJ.argmax, 1), "argmin": (VJ.argmin, 1),
    "pick_per_row": (VJ.pick_per_row, 1), "convert_layout_rows_to_cells": (VJ.convert_layout_rows_to_cells, 2),
    "diag_matrix": (VJ.diag_matrix, 3), "element": (VJ.element, 1), "slice": (VJ.slice_block, 1),
    "axis_mean": (VJ.axis_mean, 2), "mean_vector_by_label": (VJ.mean_vector_by_label, 1),
    "broadcast_subtract": (VJ.broadcast_subtract, 1), "gram_matrix": (VJ.gram_matrix, 2),
    "elementwise_add": (VJ.elementwise_add, 1), "elementwise_subtract": (VJ.elementwise_subtract, 1),
    "elementwise_multiply": (VJ.elementwise_multiply, 1), "elementwise_divide": (VJ.elementwise_divide, 1),
    "power": (VJ.power, 1), "compare": (VJ.compare, 1), "dot": (VJ.dot, 1),
    "concat_columns": (VJ.concat_columns, 1),
    "validate_matrix_cells": (MJ.validate_matrix_cells, 4), "transpose": (MJ.transpose, 3),
    "flatten_all": (MJ.flatten_all, 2), "permute": (MJ.permute, 4), "reshape": (MJ.reshape, 3),
    "squeeze": (MJ.squeeze, 1), "select_axis": (MJ.select_axis, 2), "matmul": (MJ.matmul, 3),
    "batched_matmul": (MJ.batched_matmul, 4), "matrix_power": (MJ.matrix_power, 3),
    "concat_rows": (MJ.concat_rows, 3), "shared_matrix_gram": (MJ.shared_matrix_gram, 2),
    "axis_sum": (MJ.axis_sum, 3), "gather_pairs": (MJ.gather_pairs, 2),
    "score_embeddings_mlp": (SC.score_embeddings_mlp, 1),
    "validate_model_weights": (TR.validate_model_weights, 2),
}


def test_every_oracle_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


def _check(spark, data_dir, name):
    fn, n_keys = JOBS[name]
    got = fn(spark, data_dir)
    con = duck(data_dir, TABLES)
    want = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in want.description]
    assert cols == got.columns, f"{name}: columns {got.columns} != {cols}"
    diffs = compare_rows(got.collect(), want.fetchall(), list(range(n_keys)))
    assert not diffs, f"{name}: " + "; ".join(diffs)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table copy")
    _check(spark, odd, name)
