"""Gap-free 0-based positions along a sort order, without a single-task window.

A ``row_number()`` over an unpartitioned window (or over one huge group) moves
every row into one task. Instead the rows are sorted with Spark's range
partitioning (sampled bounds, so a hot group spans many partitions),
numbered inside each partition by ``monotonically_increasing_id`` (partition
index in the upper bits, row index in the lower 33 bits), and checkpointed so
the numbering is fixed. A per-partition count table, bounded by the number of
partitions, gives each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal(
    df: DataFrame,
    order: Sequence,
    group: Sequence[str] = (),
    name: str = "id",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``group`` when
    sorted by ``order`` (which should be a total order within a group)."""
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in group] + [_as_col(o) for o in order]
    numbered = (
        df.orderBy(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    # one row per partition of the sorted data: bounded by the partition count
    pos = numbered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        "_pos", F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    if group:
        keys = [f"_g{k}" for k in range(len(group))]
        starts = pos.groupBy(*group).agg(F.min("_pos").alias("_start")).select(
            *[F.col(g).alias(k) for g, k in zip(group, keys)], "_start"
        )
        # null-safe: a null group is a group of its own
        cond = [pos[g].eqNullSafe(starts[k]) for g, k in zip(group, keys)]
        pos = pos.join(starts, cond).withColumn("_pos", F.col("_pos") - F.col("_start")).drop("_start", *keys)
    return pos.withColumnRenamed("_pos", name).drop("_mid", "_part", "_off", "_n")
