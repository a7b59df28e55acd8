"""Sharding: place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.
The shards take turns, each claiming its next free slot, until none is left. So
each shard holds the same number of slots, give or take one, and removing a shard
moves few rows beyond its own. A row's hash names its slot; the table is
broadcast, so placing a row takes one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{k:03}" for k in range(128))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot; ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or size < len(shards):
        raise ValueError("shards must be distinct names, at least one and at most one a slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    # A shard prefers slots offset, offset + skip, ...: all slots, as the size is prime.
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table = [-1] * size
    free = size
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """:func:`fill_table` as ``(slot, shard)`` rows."""
    slots = F.from_json(F.lit(str(fill_table(shards, size))), "array<int>")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(slots).alias("slot", "k")).select("slot", F.get(names, F.col("k")).alias("shard"))


def place_rows(rows: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``(*keys, slot, shard)`` for every row.

    Rows with equal keys share a shard, null keys too; to spread rows that share a
    key, name a further column. Keys may be called ``slot`` or ``shard``, too; the last
    two columns are always the slot and the shard.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    table = lookup_table(rows.sparkSession, shards, size)
    keyed = rows.select(F.struct(*keys).alias("keys"), slot.alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select("keys.*", "slot", "shard")
