"""The nearest rows of a table for every row of another one, by Euclidean distance.

Both tables are dealt into blocks by hash, and every block of queries meets every block
of rows in a task of its own. One matrix product estimates all distances of two blocks;
those that may be among the ``k`` smallest are then worked out exactly. So the result is
that of a full comparison, while only ``k`` rows a query leave each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
QUERIES_AT_ONCE = 256  # bounds the estimates held at a time to 32 MB
EQUAL = 1e-6  # distances closer than this are one; so the order of equal rows does not hang on rounding


def nearest_in_block(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest ``rows``, smaller ids first on ties."""
    k = min(k, len(rows))
    squares = (rows * rows).sum(axis=1)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[start:start + QUERIES_AT_ONCE]
        own = (part * part).sum(axis=1)
        estimate = own[:, None] + squares - 2 * part @ rows.T
        rounding = 1e-15 * rows.shape[1] * (own + squares.max())  # the largest error of an estimate
        last = np.partition(estimate, k - 1, axis=1)[:, k - 1]
        limit = (np.sqrt(np.maximum(last + rounding, 0)) + 2 * EQUAL) ** 2 + rounding
        for query, near in zip(part, estimate <= limit[:, None]):
            near = np.flatnonzero(near)
            distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            distance[distance < EQUAL] = 0
            first = np.lexsort((ids[near], np.round(distance / EQUAL)))[:k]
            yield ids[near[first]], distance[first]


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, rank, neighbor_id, distance)``: the ``k`` rows nearest to each query, from rank 1 on.

    Both tables are ``(id long, v array<double>)`` with unique ids and finite vectors of one
    length; they are read twice, so pass stored ones. With fewer than ``k`` rows, all are listed.
    """
    if k < 1:
        raise ValueError("k must be positive")
    blocks = [max(1, -(-table.count() // block_rows)) for table in (queries, rows)]

    def dealt(table: DataFrame, side: int) -> DataFrame:
        """Every row once for each block of the other table; ``_q`` and ``_r`` name the two blocks."""
        own, other = ("_q", "_r") if side == 0 else ("_r", "_q")
        at = table.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(own), F.lit(side).alias("_side"))
        return at.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[1 - side] - 1).cast("long"))))

    def compare(table: pa.Table) -> pa.Table:
        side, ids = table["_side"].to_numpy(), table["id"].to_numpy()
        found = []
        if 0 < side.sum() < len(side):
            v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            found = list(nearest_in_block(v[side == 0], v[side == 1], ids[side == 1], k))
        neighbors, distances = (np.concatenate(x) for x in zip(*found)) if found else (ids[:0], np.zeros(0))
        return pa.table({"id": np.repeat(ids[side == 0][:len(found)], [len(x) for x, _ in found]), "neighbor_id": neighbors, "distance": distances})

    met = dealt(queries, 0).unionByName(dealt(rows, 1)).groupBy("_q", "_r")
    near = met.applyInArrow(compare, "id long, neighbor_id long, distance double")
    order = Window.partitionBy("id").orderBy(F.rint(F.col("distance") / EQUAL), "neighbor_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "neighbor_id", "distance")
