"""Declared schemas of the stored tables. Reading with a schema keeps scans stable
when files evolve and lets Spark skip schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    ArrayType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


IMAGES = _s(
    ("image_id", LongType()), ("dataset", StringType()), ("split", StringType()),
    ("fine_label", IntegerType()), ("coarse_label", IntegerType()), ("channels", IntegerType()),
    ("height", IntegerType()), ("width", IntegerType()), ("pixel_order", StringType()),
    ("pixels", BinaryType()), ("source_uri", StringType()), ("captured_at", TimestampType()),
    ("ingested_at", TimestampType()),
)
VECTORS = _s(
    ("vec_id", LongType()), ("image_id", LongType()), ("v", StringType()),
    ("label", IntegerType()), ("updated_at", TimestampType()),
)
VECTOR_PAIRS = _s(
    ("pair_id", LongType()), ("left_id", LongType()), ("right_id", LongType()),
    ("created_at", TimestampType()),
)
MATRIX_CATALOG = _s(
    ("matrix_id", LongType()), ("set_id", LongType()), ("role", StringType()),
    ("dtype", StringType()), ("storage", StringType()), ("n_batch", IntegerType()),
    ("n_rows", LongType()), ("n_cols", LongType()), ("owner", StringType()),
    ("created_at", TimestampType()),
)
MATRIX_CELLS = _s(
    ("matrix_id", LongType()), ("b", IntegerType()), ("i", LongType()), ("j", LongType()),
    ("v", DoubleType()), ("written_at", TimestampType()),
)
CELL_PATCHES = _s(
    ("patch_id", LongType()), ("matrix_id", LongType()), ("b", IntegerType()),
    ("i", LongType()), ("j", LongType()), ("v", DoubleType()), ("patched_at", TimestampType()),
)
SIGNALS = _s(
    ("signal_id", LongType()), ("t", LongType()), ("value", DoubleType()),
    ("recorded_at", TimestampType()),
)
INDEX_LISTS = _s(
    ("list_id", LongType()), ("kind", StringType()), ("signal_id", LongType()),
    ("matrix_id", LongType()), ("pos", IntegerType()), ("i", LongType()), ("j", LongType()),
)
SCORE_REQUESTS = _s(
    ("request_id", LongType()), ("model_id", LongType()), ("model_version", IntegerType()),
    ("image_id", LongType()), ("vec_id", LongType()), ("client", StringType()),
    ("sent_at", TimestampType()), ("received_at", TimestampType()),
)
MODEL_LAYERS = _s(
    ("model_id", LongType()), ("model_name", StringType()), ("version", IntegerType()),
    ("seq", IntegerType()), ("op", StringType()), ("in_size", IntegerType()),
    ("out_size", IntegerType()), ("kernel", IntegerType()), ("padding", IntegerType()),
    ("stride", IntegerType()), ("input_shape", StringType()), ("created_at", TimestampType()),
)
MODEL_WEIGHTS = _s(
    ("model_id", LongType()), ("version", IntegerType()), ("layer", IntegerType()),
    ("kind", StringType()), ("idx", StringType()), ("v", DoubleType()),
)
CLASS_NAMES = _s(
    ("label", IntegerType()), ("name", StringType()), ("coarse_label", IntegerType()),
    ("coarse_name", StringType()),
)
EMBEDDINGS = _s(
    ("vec_id", LongType()), ("embedding", ArrayType(FloatType())), ("label", IntegerType()),
)

SCHEMAS = {
    "images": IMAGES,
    "vectors": VECTORS,
    "vector_pairs": VECTOR_PAIRS,
    "matrix_catalog": MATRIX_CATALOG,
    "matrix_cells": MATRIX_CELLS,
    "cell_patches": CELL_PATCHES,
    "signals": SIGNALS,
    "index_lists": INDEX_LISTS,
    "score_requests": SCORE_REQUESTS,
    "model_layers": MODEL_LAYERS,
    "model_weights": MODEL_WEIGHTS,
    "class_names": CLASS_NAMES,
    "embeddings": EMBEDDINGS,
}
