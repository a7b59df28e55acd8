"""Stored matrices in cell layout: validation against the catalog and patch merging.

A cell is ``(matrix_id, b, i, j)``. The catalog gives each matrix its shape
``n_batch × n_rows × n_cols``. The catalog grows with the data, so joins to it
are left to Spark's planner: it broadcasts the catalog while its size is under
the broadcast threshold and otherwise uses a shuffle join, with adaptive
execution splitting the partitions of a hot matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.arrays import positions

CELL = ["matrix_id", "b", "i", "j"]
SHAPE = ["matrix_id", "set_id", "role", "n_batch", "n_rows", "n_cols"]


def _shape_reason(prefix_unknown: str = "unknown") -> F.Column:
    inside = (
        F.col("b").between(0, F.col("n_batch") - 1)
        & F.col("i").between(0, F.col("n_rows") - 1)
        & F.col("j").between(0, F.col("n_cols") - 1)
    )
    return F.when(F.col("n_batch").isNull(), F.lit(prefix_unknown)).when(~inside, F.lit("out_of_shape"))


def classify_cells(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Every distinct cell row with ``reason``: null when accepted, else
    unknown, out_of_shape, null_value or superseded (first that applies)."""
    distinct = cells.select(*CELL, "v", "written_at").dropDuplicates([*CELL, "written_at"])
    shaped = distinct.join(catalog.select(*SHAPE), "matrix_id", "left")
    first = _shape_reason().otherwise(F.when(F.col("v").isNull(), F.lit("null_value")))
    shaped = shaped.withColumn("reason", first)
    # newest remaining row per cell; a cell's versions are few, so this window
    # partitions by the full cell key and a hot matrix spreads over its cells
    newest = F.max(F.when(F.col("reason").isNull(), F.col("written_at"))).over(Window.partitionBy(*CELL))
    return shaped.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("written_at") < newest), F.lit("superseded")).otherwise(
            F.col("reason")
        ),
    )


def accepted_cells(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """The clean cell table with each matrix's shape columns attached.

    All columns but ``v`` are grouping keys, so a later filter on a matrix, role or
    position reaches the scans, and versions of a cell meet in the map tasks.
    """
    shaped = cells.select(*CELL, "v", "written_at").join(catalog.select(*SHAPE), "matrix_id")
    return (
        shaped.where(_shape_reason().isNull() & F.col("v").isNotNull())
        .groupBy(*CELL, *SHAPE[1:]).agg(F.max_by("v", "written_at").alias("v"))
        .select(*CELL, "v", *SHAPE[1:])
    )


def validate_matrix_cells(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """The clean cell table ``(matrix_id, b, i, j, v)``."""
    return accepted_cells(catalog, cells).select(*CELL, "v")


def cell_quarantine(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Every distinct rejected cell row with its reason."""
    return classify_cells(catalog, cells).where(F.col("reason").isNotNull()).select(
        *CELL, "v", "written_at", "reason"
    )


def write_validated_cells(catalog: DataFrame, cells: DataFrame, out_dir: str) -> dict:
    """Write ``<out_dir>/cells`` and ``<out_dir>/quarantine``; returns the paths."""
    paths = {"cells": f"{out_dir}/cells", "quarantine": f"{out_dir}/quarantine"}
    validate_matrix_cells(catalog, cells).write.mode("overwrite").parquet(paths["cells"])
    cell_quarantine(catalog, cells).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def classify_patches(catalog: DataFrame, patches: DataFrame) -> DataFrame:
    """Every patch with ``status``: winner, superseded, or a rejection reason
    (unknown_matrix, out_of_shape, null_value, ambiguous)."""
    shaped = patches.join(catalog.select("matrix_id", "n_batch", "n_rows", "n_cols"), "matrix_id", "left")
    reason = _shape_reason("unknown_matrix").otherwise(F.when(F.col("v").isNull(), F.lit("null_value")))
    shaped = shaped.withColumn("reason", reason)
    w = Window.partitionBy(*CELL)
    ok = F.col("reason").isNull()
    top = F.max(F.when(ok, F.col("patched_at"))).over(w)
    shaped = shaped.withColumn("_top", top)
    n_top = F.sum(F.when(ok & (F.col("patched_at") == F.col("_top")), 1).otherwise(0)).over(w)
    shaped = shaped.withColumn("_n_top", n_top)
    status = (
        F.when(~ok, F.col("reason"))
        .when(F.col("_n_top") > 1, F.lit("ambiguous"))
        .when(F.col("patched_at") == F.col("_top"), F.lit("winner"))
        .otherwise(F.lit("superseded"))
    )
    return shaped.withColumn("status", status).drop("_top", "_n_top", "reason")


def patch_quarantine(catalog: DataFrame, patches: DataFrame) -> DataFrame:
    """Rejected patches with their reason."""
    return classify_patches(catalog, patches).where(
        ~F.col("status").isin("winner", "superseded")
    ).select("patch_id", *CELL, "v", "patched_at", F.col("status").alias("reason"))


def cell_changes(catalog: DataFrame, cells: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per cell with a winning patch: old value (0 when absent), new value, patch."""
    winners = classify_patches(catalog, patches).where(F.col("status") == "winner").select(
        *CELL, F.col("v").alias("new_v"), "patch_id"
    )
    patched = cells.join(winners.select(*CELL), CELL, "left_semi")  # versions of other cells are not looked at
    current = validate_matrix_cells(catalog, patched).withColumnRenamed("v", "old_v")
    return winners.join(current, CELL, "left").select(
        *CELL, F.coalesce(F.col("old_v"), F.lit(0.0)).alias("old_v"), "new_v", "patch_id"
    )


def patched_cells(catalog: DataFrame, cells: DataFrame, patches: DataFrame) -> DataFrame:
    """The stored matrices with every winning patch applied, as a cell table."""
    changes = cell_changes(catalog, cells, patches).select(*CELL, "new_v")
    current = validate_matrix_cells(catalog, cells)
    return current.join(changes, CELL, "full_outer").select(
        *CELL, F.coalesce(F.col("new_v"), F.col("v")).alias("v")
    )


def write_patched(catalog: DataFrame, cells: DataFrame, patches: DataFrame, out_dir: str) -> dict:
    """Write the changes, the patched cell table and the patch quarantine; returns the paths."""
    paths = {k: f"{out_dir}/{k}" for k in ("changes", "cells", "quarantine")}
    cell_changes(catalog, cells, patches).write.mode("overwrite").parquet(paths["changes"])
    patched_cells(catalog, cells, patches).write.mode("overwrite").parquet(paths["cells"])
    patch_quarantine(catalog, patches).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def dense_cells(shapes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every cell of the matrices in ``shapes`` (catalog rows), absent cells as 0.

    Only for matrices whose full size is meant to be materialized (dense
    products and reshapes of modest matrices).
    """
    grid = (
        shapes.select(*SHAPE)
        .withColumn("b", F.explode(positions(F.col("n_batch"), "int")))
        .withColumn("i", F.explode(positions(F.col("n_rows"))))
        .withColumn("j", F.explode(positions(F.col("n_cols"))))
    )
    vals = accepted.select(*CELL, "v")
    return grid.join(vals, CELL, "left").withColumn("v", F.coalesce(F.col("v"), F.lit(0.0)))
