"""Matrix products and Gram matrices over cell-layout matrices.

Dense products join tiles of the two operands on the inner index, multiply each pair
with BLAS and add the partial products per output cell. All operands are densified (absent cells = 0) so IEEE rules hold: a
NaN in row i of A or column j of B makes C[i][j] NaN even where it meets 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessella.functions.arrays import positions
from tessella.operators.batches import doubles
from tessella.session import checkpoint_root

TILE = 128  # rows and columns of a tile; a pair of tiles takes under 1 MB
_PRODUCT_SCHEMA = StructType([StructField("i", LongType()), StructField("j", LongType()), StructField("v", DoubleType())])


def _tiles(cells: DataFrame, keys: Sequence[str], row: str, column: str, name: str) -> DataFrame:
    """One row per square tile of ``TILE`` cells a side, with its cells in a list."""
    at = {f"_{c}": F.floor(F.col(c) / TILE) for c in (row, column)}
    listed = F.collect_list(F.struct(F.col(row).alias("r"), F.col(column).alias("c"), "v"))
    return cells.groupBy(*keys, *(x.alias(c) for c, x in at.items())).agg(listed.alias(name))


def _dense_tiles(tiles: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, first column and values of each tile; cells it does not list are 0."""
    cells = tiles.flatten()
    r, c = (cells.field(x).to_numpy() for x in "rc")
    v = cells.field("v").to_numpy(zero_copy_only=False)
    ends = np.cumsum(tiles.value_lengths().to_numpy())
    for start, end in zip(np.concatenate([[0], ends]).tolist(), ends.tolist()):
        row, column = r[start:end], c[start:end]
        top, left = int(row[0]) // TILE * TILE, int(column[0]) // TILE * TILE
        out = np.zeros((int(row.max()) - top + 1, int(column.max()) - left + 1))
        out[row - top, column - left] = v[start:end]
        yield top, left, out


def cell_matmul(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``C = A·B`` per group ``keys``: A as ``(keys, i, k, v)``, B as ``(keys, k, j, v)``.

    Both matrices are cut into tiles. Tiles that share their inner range meet in a join, each
    pair is one BLAS product, and the partial products are added per cell. So the shuffles
    carry the cells once per tile of the other matrix, not once per multiplication. Operands
    should list every cell; a missing one counts as 0 if others follow it in its tile.
    """
    pairs = _tiles(a, keys, "i", "k", "_a").join(_tiles(b, keys, "k", "j", "_b"), [*keys, "_k"]).select(*keys, "_a", "_b")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            sizes = []
            for (top, _, x), (_, left, y) in zip(_dense_tiles(batch["_a"]), _dense_tiles(batch["_b"])):
                inner = min(x.shape[1], len(y))
                product = x[:, :inner] @ y[:inner]
                i, j = np.indices(product.shape)
                out.append(((i + top).ravel(), (j + left).ravel(), product.ravel()))
                sizes.append(product.size)
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            cells = [pa.array(np.concatenate(x)) for x in zip(*out)]
            yield pa.RecordBatch.from_arrays([*(batch[k].take(row) for k in keys), *cells], [*keys, "i", "j", "v"])

    schema = StructType([*a.select(*keys).schema, *_PRODUCT_SCHEMA])
    return pairs.mapInArrow(multiply, schema).groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def identity_cells(shapes: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """k×k identity per group, all cells listed."""
    g = shapes.select(*keys, size_col)
    g = g.withColumn("i", F.explode(positions(F.col(size_col))))
    g = g.withColumn("j", F.explode(positions(F.col(size_col))))
    return g.select(*keys, "i", "j", F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0).alias("v"))


def cell_matrix_power(square: DataFrame, e: int, keys: Sequence[str], shapes: DataFrame | None = None,
                      size_col: str = "n_rows") -> DataFrame:
    """``S^e`` per group by repeated squaring; ``S^0`` is the identity (needs ``shapes``).

    Products are formed from the factors in order, never through the identity,
    so a NaN spreads exactly as in a chain of dense products. Long chains are
    checkpointed to bound the lineage.
    """
    if e < 0:
        raise ValueError("matrix power needs a non-negative exponent")
    if e == 0:
        if shapes is None:
            raise ValueError("the identity needs the matrix shapes")
        return identity_cells(shapes, keys, size_col)

    def as_ik(d):
        return d.select(*keys, "i", F.col("j").alias("k"), "v")

    def as_kj(d):
        return d.select(*keys, F.col("i").alias("k"), "j", "v")

    steps = 0
    result = None
    base = square.select(*keys, "i", "j", "v")
    while True:
        if e & 1:
            result = base if result is None else cell_matmul(as_ik(result), as_kj(base), keys)
        e >>= 1
        if not e:
            break
        base = cell_matmul(as_ik(base), as_kj(base), keys)
        steps += 1
        if steps % 4 == 0:
            checkpoint_root(base.sparkSession)
            base = base.checkpoint(eager=True)
    return result


def gram(rows: DataFrame, width: int, scale_by_rows: bool = True) -> DataFrame:
    """``XᵀX`` (times ``width/n`` when scaling) of row-layout vectors ``v``.

    Each partition multiplies its rows with BLAS and emits one partial sum per
    (j, k); a ``groupBy(j, k)`` adds the partials, so only ``width²`` values per
    partition cross the shuffle.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((width, width))
        n = 0
        for pdf in batches:
            if len(pdf):
                X = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["v"]])
                acc += X.T @ X
                n += len(pdf)
        if n:
            jj, kk = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
            yield pd.DataFrame({"j": jj.ravel(), "k": kk.ravel(), "v": doubles(acc.ravel()), "n": n})

    schema = "j long, k long, v double, n long"
    parts = rows.select("v").mapInPandas(partial, schema)
    factor = F.lit(float(width)) / F.sum("n") if scale_by_rows else F.lit(1.0)
    return parts.groupBy("j", "k").agg((F.sum("v") * factor).alias("v"))


_GRAM_SCHEMA = StructType([
    StructField("j", LongType()), StructField("k", LongType()), StructField("v", DoubleType()),
])


def _nonzero_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``aᵀb`` from products of two non-zero cells only, so that an infinite or NaN
    cell does not meet zeros. Finite cells are multiplied at once, others row by row."""
    fine = [np.isfinite(a), np.isfinite(b)]
    rows = np.flatnonzero(~(fine[0].all(axis=1) & fine[1].all(axis=1)))
    if not len(rows):
        return a.T @ b
    out = np.where(fine[0], a, 0.0).T @ np.where(fine[1], b, 0.0)
    with np.errstate(invalid="ignore"):  # infinities of both signs add up to NaN
        for r in rows:
            for x, y, sums in ((a[r], b[r], out), (b[r], a[r], out.T)):
                odd, used = np.flatnonzero(~np.isfinite(x)), np.flatnonzero(y)
                sums[np.ix_(odd, used)] += np.outer(x[odd], y[used])
    return out


def sparse_gram(cells: DataFrame, n_cols: int, block_cells: int = 1 << 22, tile_cols: int = 2048) -> DataFrame:
    """``AᵀA`` of one large sparse matrix ``(i, j, v)``, listing only column pairs
    (j, k) that share a row with non-zero values in both.

    Columns are cut into tiles of ``tile_cols`` and rows into blocks. A task makes
    the cells of one row block and two tiles dense and multiplies them with BLAS, so
    it holds a few arrays of ``block_cells`` or ``tile_cols²`` values, however wide
    the matrix is, and no row's column pairs are emitted as rows. The partial sums
    of the blocks are then added per (j, k).
    """
    width = max(1, min(tile_cols, n_cols))
    tiles = max(1, -(-n_cols // width))
    rows_per_block = max(1, block_cells // width)

    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        p, q = int(pdf["_p"].iloc[0]), int(pdf["_q"].iloc[0])
        rows, ri = np.unique(pdf["i"].to_numpy(), return_inverse=True)
        j, v = pdf["j"].to_numpy(), pdf["v"].to_numpy()

        def dense(tile: int) -> np.ndarray:
            own = j // width == tile
            out = np.zeros((len(rows), width))
            out[ri[own], j[own] - tile * width] = v[own]
            return out

        a = dense(p)
        b = a if p == q else dense(q)
        jj, kk = np.nonzero((a != 0).astype(np.float32).T @ (b != 0).astype(np.float32))  # columns that share a row
        found = _nonzero_product(a, b)[jj, kk]
        jj, kk = jj + p * width, kk + q * width
        if p != q:
            jj, kk, found = np.concatenate([jj, kk]), np.concatenate([kk, jj]), np.concatenate([found, found])
        return pd.DataFrame({"j": jj.astype("int64"), "k": kk.astype("int64"), "v": doubles(found)})

    own = F.floor(F.col("j") / width).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: F.struct(
        F.least(t, own).alias("_p"), F.greatest(t, own).alias("_q")))
    blocks = cells.where(F.col("v") != 0).select(
        F.floor(F.col("i") / rows_per_block).alias("_blk"), "i", "j", "v", F.inline(partners))
    parts = blocks.groupBy("_blk", "_p", "_q").applyInPandas(block, _GRAM_SCHEMA)
    return parts.groupBy("j", "k").agg(F.sum("v").alias("v"))
