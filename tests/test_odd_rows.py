"""Jobs without reference SQL run on the small table copy with nulls, repeated
rows and repeated keys, and keep their key unique."""

import os

import pytest

from tessella.plans import image_jobs as IJ
from tessella.plans import matrix_jobs as MJ
from tessella.plans import scoring as SC
from tessella.plans import training as TR
from tessella.plans import vector_jobs as VJ

JOBS = {
    "ingest_images": (IJ.ingest_images, ["image_id"]),
    "image_quarantine": (IJ.image_quarantine, ["image_id"]),
    "labeled_dataset": (IJ.labeled_dataset, ["image_id"]),
    "class_balance": (IJ.class_balance, ["split", "label"]),
    "minibatches": (IJ.minibatches, ["image_id"]),
    "max_pool2d": (IJ.max_pool2d, ["image_id"]),
    "conv2d": (IJ.conv2d, ["image_id"]),
    "vector_quarantine": (VJ.vector_quarantine, ["vec_id"]),
    "cast": (VJ.cast, ["id"]),
    "cast_errors": (VJ.cast_errors, ["id"]),
    "apply_cell_patches": (MJ.apply_cell_patches, ["matrix_id", "b", "i", "j"]),
    "patched_matrix_cells": (MJ.patched_matrix_cells, ["matrix_id", "b", "i", "j"]),
    "matrix_cell_quarantine": (MJ.matrix_cell_quarantine, ["matrix_id", "b", "i", "j", "written_at"]),
    "patch_quarantine": (MJ.patch_quarantine, ["patch_id"]),
    "convert_layout_cells_to_rows": (MJ.convert_layout_cells_to_rows, ["matrix_id", "b", "i"]),
    "flatten_items": (MJ.flatten_items, ["matrix_id", "b"]),
    "model_summary": (TR.model_summary, ["model_id", "version", "seq"]),
    "linear_layer": (TR.linear_layer, ["id"]),
    "cross_entropy_loss": (TR.cross_entropy_loss, []),
    "gradients_softmax": (TR.gradients_softmax, ["layer", "kind", "idx"]),
    "sgd_step": (TR.sgd_step, ["layer", "kind", "idx"]),
    "cnn_gradients": (TR.cnn_gradients, ["layer", "kind", "idx"]),
    "init_model_weights": (TR.init_model_weights, ["layer", "kind", "idx"]),
    "score_vectors_mlp": (SC.score_vectors_mlp, ["vec_id"]),
    "predicted_class_counts": (SC.predicted_class_counts, ["pred"]),
    "score_images_cnn": (SC.score_images_cnn, ["image_id"]),
    "evaluate_image_classifier": (SC.evaluate_image_classifier, ["model_id", "version"]),
    "evaluate_vector_classifier": (SC.evaluate_vector_classifier, ["model_id", "version"]),
    "confusion_matrix": (SC.confusion_matrix, ["label", "pred"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table copy")
    fn, key = JOBS[name]
    rows = fn(spark, odd).collect()
    if key:
        keys = [tuple(str(r[k]) for k in key) for r in rows]
        assert len(keys) == len(set(keys)), name
