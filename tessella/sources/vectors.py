"""Stored feature vectors: current versions, validation, profile and the row-layout tensor X.

Vectors arrive as array text (float32 values). Each ``vec_id`` may have several
versions; the current one is the row with the greatest ``updated_at``. It is
chosen with ``max_by`` so that each map task collapses the versions it holds
before the shuffle, which keeps a vector id with very many versions cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.arrays import is_finite, parse_float_array, to_double_array
from tessella.operators.positions import ordinal

WIDTH = 64


def parsed_once(text):
    """The parsed float array, computed once per row.

    A one-element ``explode`` is a plan boundary: Catalyst cannot inline the
    parse into every expression that reads it (filters, CASE branches,
    aggregate inputs), which would otherwise repeat the JSON parse per use.
    """
    return F.explode(F.array(parse_float_array(text)))


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (identical copies count once).

    Every column is an aggregate of its own, so columns that a job does not use
    are neither read nor shuffled.
    """
    return df.groupBy(key).agg(*(F.max_by(c, order).alias(c) for c in df.columns if c != key))


def current_vectors(vectors: DataFrame, extra=("image_id", "label")) -> DataFrame:
    """Current version per ``vec_id`` with the parsed float array ``a`` and a ``reason``
    that is null for a valid row (64 non-null, finite elements). Only the
    ``extra`` columns are carried, so the scan reads nothing else."""
    cur = latest_rows(vectors.select("vec_id", *extra, "v", "updated_at"), "vec_id", "updated_at")
    cur = cur.select("*", parsed_once(F.col("v")).alias("a"))
    reason = (
        F.when(F.col("v").isNull(), F.lit("null_vector"))
        .when(F.col("a").isNull(), F.lit("malformed"))
        .when(F.size("a") != WIDTH, F.lit("wrong_length"))
        .when(F.exists("a", lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists("a", lambda x: ~is_finite(x)), F.lit("non_finite"))
    )
    return cur.withColumn("reason", reason)


def valid_current_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vec_id whose current version is valid, widened to double."""
    return current_vectors(vectors).where(F.col("reason").isNull()).select(
        "vec_id", "image_id", to_double_array(F.col("a")).alias("v"), "label", "updated_at"
    )


def vector_quarantine(vectors: DataFrame) -> DataFrame:
    """Invalid current versions with their reason."""
    return current_vectors(vectors).where(F.col("reason").isNotNull()).select(
        "vec_id", "image_id", "v", "label", "updated_at", "reason"
    )


def merge_vector_versions(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw vector rows into the stored latest-version state.

    The state keeps the newest raw row per vec_id, valid or not, so an invalid
    newer version hides an older valid one in every merge order. Taking the
    maximum is associative, commutative and idempotent: re-merging a batch or
    merging batches in another order gives the same state.
    """
    cols = ["vec_id", "image_id", "v", "label", "updated_at"]
    rows = batch.select(*cols) if state is None else state.select(*cols).unionByName(batch.select(*cols))
    return latest_rows(rows, "vec_id", "updated_at")


def upsert_vectors_into(spark, batch: DataFrame, out_dir: str, state_dir: str | None = None) -> dict:
    """Merge ``batch`` into the state stored at ``state_dir`` (if any) and write
    ``<out_dir>/state``, ``<out_dir>/current`` and ``<out_dir>/quarantine``.

    Returns the written paths. Writing to a new folder keeps the old state
    readable until the new one is complete.
    """
    state = spark.read.parquet(state_dir) if state_dir else None
    merged = merge_vector_versions(state, batch)
    paths = {k: f"{out_dir}/{k}" for k in ("state", "current", "quarantine")}
    merged.write.mode("overwrite").parquet(paths["state"])
    stored = spark.read.parquet(paths["state"])
    valid_current_vectors(stored).write.mode("overwrite").parquet(paths["current"])
    vector_quarantine(stored).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def _is_row(a):
    return a.isNotNull() & (F.size(a) == WIDTH) & ~F.exists(a, lambda x: x.isNull())


def finite_rows(vectors: DataFrame) -> DataFrame:
    """All stored versions with 64 finite elements, ``v`` parsed to doubles."""
    a = F.col("a")
    parsed = vectors.select("*", parsed_once(F.col("v")).alias("a"))
    return parsed.where(_is_row(a) & F.forall(a, is_finite)).withColumn("v", to_double_array(a)).drop("a")


def tensor_rows(vectors: DataFrame) -> DataFrame:
    """Rows of X without positions: current vectors with 64 non-null elements
    (NaN and infinities kept) as ``(vec_id, v array<double>, label)``."""
    cur = current_vectors(vectors, extra=("label",))
    return cur.where(_is_row(F.col("a"))).select("vec_id", to_double_array(F.col("a")).alias("v"), "label")


def tensor_keys(vectors: DataFrame) -> DataFrame:
    """The vec_ids of ``tensor_rows``. Vectors are checked before versions meet, so none is shuffled."""
    rows = vectors.select("vec_id", "updated_at", parsed_once(F.col("v")).alias("a"))
    checked = rows.select("vec_id", "updated_at", _is_row(F.col("a")).alias("is_row"))
    return latest_rows(checked, "vec_id", "updated_at").where("is_row").select("vec_id")


def load_tensor(vectors: DataFrame) -> DataFrame:
    """X: ``tensor_rows`` with ``id``, the 0-based rank of vec_id (gap-free)."""
    ids = ordinal(tensor_keys(vectors), ["vec_id"])
    return tensor_rows(vectors).join(ids, "vec_id").select("id", "vec_id", "v", "label")


def shape_profile(vectors: DataFrame) -> DataFrame:
    """One-row profile of every stored vector row (copies counted each time)."""
    rows = vectors.select("vec_id", F.col("v").isNull().alias("is_null"), parsed_once(F.col("v")).alias("a"))
    n = F.when(F.col("a").isNotNull(), F.size("a"))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("vec_id").alias("distinct_ids"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_arrays"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("elements"),
        F.count(F.when(F.col("a").isNotNull() & (F.size("a") != WIDTH), 1)).alias("ragged"),
        F.count(F.when(F.exists("a", lambda x: x.isNull()), 1)).alias("null_elements"),
        F.count(F.when(F.exists("a", lambda x: x.isNotNull() & ~is_finite(x)), 1)).alias("nonfinite"),
    ).withColumn("element_type", F.lit("float"))
