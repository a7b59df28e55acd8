"""Generated arrays: ranges, constants, identities and seeded random values.

Random values come from a hash of the seed and the element's coordinates, not
from a per-partition generator, so they do not change with partitioning or
with executor loss and recomputation. The uniform draw
``u = (int(first 13 hex digits of md5("seed:c1:c2:...")) + 0.5) / 2**52`` lies
strictly between 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_hash(seed: int, coords: Sequence[Column], salt: str = "") -> Column:
    """A uniform draw in (0, 1) determined by ``seed``, ``salt`` and the coordinates."""
    parts = [F.lit(str(seed))] + ([F.lit(salt)] if salt else []) + [c.cast("string") for c in coords]
    key = F.concat_ws(":", *parts)
    bits = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 52))


def random_uniform(df: DataFrame, coords: Sequence[str], seed: int = 0, lo: float = 0.0, hi: float = 1.0,
                   name: str = "v") -> DataFrame:
    """Add ``name`` ~ U(lo, hi) to every row, keyed by the ``coords`` columns."""
    u = uniform_hash(seed, [F.col(c) for c in coords])
    return df.withColumn(name, F.lit(float(lo)) + F.lit(float(hi - lo)) * u)


def random_normal(df: DataFrame, coords: Sequence[str], seed: int = 0, mean: float = 0.0, std: float = 1.0,
                  name: str = "v") -> DataFrame:
    """Add ``name`` ~ N(mean, std²) by the Box-Muller transform of two hashed draws."""
    cs = [F.col(c) for c in coords]
    u1, u2 = uniform_hash(seed, cs, "a"), uniform_hash(seed, cs, "b")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return df.withColumn(name, F.lit(float(mean)) + F.lit(float(std)) * z)


def arange(spark: SparkSession, start: float, end: float, step: float = 1.0) -> DataFrame:
    """Half-open range ``start, start+step, ... < end`` as ``(i, v)``."""
    if step == 0:
        raise ValueError("step must be non-zero")
    n = max(0, math.ceil((end - start) / step))
    return spark.range(n).select(F.col("id").alias("i"), (F.lit(float(start)) + F.col("id") * float(step)).alias("v"))


def linspace(spark: SparkSession, start: float, end: float, steps: int) -> DataFrame:
    """``steps`` evenly spaced points from ``start`` to ``end``, both included."""
    if steps <= 0:
        return spark.range(0).select(F.col("id").alias("i"), F.lit(0.0).alias("v"))
    if steps == 1:
        return spark.range(1).select(F.col("id").alias("i"), F.lit(float(start)).alias("v"))
    delta = (end - start) / (steps - 1)
    return spark.range(steps).select(F.col("id").alias("i"), (F.lit(float(start)) + F.col("id") * delta).alias("v"))


def full(spark: SparkSession, n_rows: int, n_cols: int, value: float = 0.0) -> DataFrame:
    """An ``n_rows × n_cols`` constant array in row layout ``(id, v)``."""
    return spark.range(n_rows).select("id", F.array_repeat(F.lit(float(value)), n_cols).alias("v"))


def identity(spark: SparkSession, n: int) -> DataFrame:
    """The n×n identity in cell layout, diagonal only ``(i, j, v)``."""
    return spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("v"))
