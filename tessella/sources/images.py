"""Image records: ingest (validate, decode, newest version), labelled train/test sets,
class balance, standard pixel values and mini-batch assignment."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessella.operators.batches import list_array, matrix, planar
from tessella.operators.nn import SUB_BATCH, spread_for_compute
from tessella.operators.positions import ordinal
from tessella.sources.vectors import latest_rows

SPLITS = ("train", "test")
PIXEL_ORDERS = ("CHW", "HWC")
N_FINE = 100
DECODED_AT_ONCE = 1 << 20  # bytes of stored pixels
STORED = ["pixels", "channels", "height", "width", "pixel_order"]


@F.arrow_udf(ArrayType(DoubleType()))
def decode_pixels(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Unsigned 8-bit pixels as doubles in channel, row, column order, from pixels,
    channels, height, width and pixel order.

    Interleaved (HWC) records are transposed to planar order. The caller has
    already checked that the byte length matches the declared shape. Doubles take eight
    times the space of the stored bytes, so a task decodes a few images at a time.
    """
    for batch in batches:
        at = np.cumsum(pc.binary_length(batch[0]).to_numpy(zero_copy_only=False)) // DECODED_AT_ONCE
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(at)]):
            yield list_array([planar(*image) for image in zip(*(column.slice(start, end - start).to_pylist() for column in batch))])


def decoded(images: DataFrame) -> DataFrame:
    """``images`` with the stored images in ``v`` as doubles."""
    return images.withColumn("v", decode_pixels(*(F.col("v")[name] for name in STORED)))


def _clean_split(col):
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def current_images(images: DataFrame) -> DataFrame:
    """Newest version per image_id with a ``reason`` that is null when it is valid.

    The byte count is taken before versions meet, so jobs that need no pixels
    shuffle none.
    """
    cur = latest_rows(images.withColumn("n_bytes", F.octet_length("pixels")), "image_id", "ingested_at")
    size = F.col("channels") * F.col("height") * F.col("width")
    reason = (
        F.when(F.col("n_bytes").isNull(), F.lit("null_pixels"))
        .when(F.col("n_bytes") != size, F.lit("wrong_length"))
        .when(~F.coalesce(F.col("pixel_order").isin(*PIXEL_ORDERS), F.lit(False)), F.lit("bad_pixel_order"))
        .when(~F.coalesce(_clean_split(F.col("split")).isin(*SPLITS), F.lit(False)), F.lit("bad_split"))
        .when(F.col("fine_label").isNotNull() & ~F.col("fine_label").between(0, N_FINE - 1),
              F.lit("label_out_of_range"))
    )
    return cur.withColumn("reason", reason)


def ingest_images(images: DataFrame, spread: bool = False, stored: bool = False) -> DataFrame:
    """The labelled image table: one row per image_id whose newest version is valid.

    ``stored`` leaves the images in ``v`` as they are stored, in an eighth of the space;
    joins and kernels take them so, and ``decoded`` turns them to doubles. ``spread`` also
    deals them out evenly, for jobs that compute much per image.
    """
    ok = current_images(images).where(F.col("reason").isNull())
    if spread:
        ok = spread_for_compute(ok.select("image_id", "split", "fine_label", *STORED, "ingested_at"), "image_id")
    return ok.select(
        "image_id",
        _clean_split(F.col("split")).alias("split"),
        F.col("fine_label").alias("label"),
        F.floor(F.col("fine_label") / 10).cast("int").alias("coarse"),
        "channels", "height", "width",
        (F.struct(*STORED) if stored or spread else decode_pixels(*STORED)).alias("v"),
        "ingested_at",
    )


def image_quarantine(images: DataFrame) -> DataFrame:
    """Invalid newest versions with their reason (pixels left out)."""
    return current_images(images).where(F.col("reason").isNotNull()).drop("pixels", "n_bytes")


def write_ingested_images(images: DataFrame, out_dir: str) -> dict:
    """Write ``<out_dir>/images`` and ``<out_dir>/quarantine``; returns the paths."""
    paths = {"images": f"{out_dir}/images", "quarantine": f"{out_dir}/quarantine"}
    ingest_images(images).write.mode("overwrite").parquet(paths["images"])
    image_quarantine(images).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def labeled_images(ingested: DataFrame, shape=(3, 32, 32)) -> DataFrame:
    """Images of the given shape with a coarse label: ``(image_id, split, v, label)``."""
    c, h, w = shape
    return ingested.where(
        (F.col("channels") == c) & (F.col("height") == h) & (F.col("width") == w) & F.col("coarse").isNotNull()
    ).select("image_id", "split", "v", F.col("coarse").alias("label"))


def image_positions(ingested: DataFrame, shape=(3, 32, 32)) -> DataFrame:
    """``(id, image_id, split)``: labelled images numbered 0..n-1 per split in
    ascending image_id order. Only keys are sorted and stored."""
    at = ordinal(labeled_images(ingested, shape).select("split", "image_id"), ["split", "image_id"], name="at")
    starts = at.groupBy("split").agg(F.min("at").alias("start")).collect()  # one row for each of the two splits
    start = F.coalesce(*(F.when(F.col("split") == r.split, F.lit(r.start)) for r in starts), F.lit(0))
    return at.select((F.col("at") - start).alias("id"), "image_id", "split")


def labeled_dataset(ingested: DataFrame, shape=(3, 32, 32)) -> DataFrame:
    """The labelled images with their positions: ``(id, image_id, split, v, label)``."""
    ids = image_positions(ingested, shape).select("id", "image_id")
    return labeled_images(ingested, shape).join(ids, "image_id").select("id", "image_id", "split", "v", "label")


def class_balance(ingested: DataFrame, class_names: DataFrame) -> DataFrame:
    """Images per (split, fine label) with the class name and share of the split."""
    counts = ingested.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    names = class_names.select("label", "name").dropDuplicates(["label"])
    total = F.sum("n").over(Window.partitionBy("split"))
    return (
        counts.join(names, "label", "left")
        .select("split", "label", "name", "n", (F.col("n") / total).alias("share"))
    )


def minibatches(train: DataFrame, batch_size: int = 64) -> DataFrame:
    """Fixed, unshuffled mini-batches: ``batch = id div size``, ``offset = id mod size``."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return train.select(
        "image_id", "id",
        F.floor(F.col("id") / batch_size).cast("bigint").alias("batch"),
        (F.col("id") % batch_size).cast("bigint").alias("offset"),
    )


_ROUNDS = 6
_LEAST_HALF = 4  # bits; a permutation of at least 256 places leaves no pattern among few images


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shuffled_places(ids: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """The place of each id 0..n-1 in the order that its key stands for; one to one per key.

    A Feistel cipher permutes the smallest square power of two that holds ``n`` places.
    An id that lands beyond the last place is enciphered again until it lands inside.
    """
    half = np.uint64(max(_LEAST_HALF, math.ceil(max(n - 1, 1).bit_length() / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    place, todo = ids.astype(np.uint64), np.arange(len(ids))
    keys = _scramble(keys.astype(np.uint64))
    while len(todo):
        left, right, key = place[todo] >> half, place[todo] & mask, keys[todo]
        for turn in range(1, _ROUNDS + 1):
            left, right = right, left ^ (_scramble(key + right * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & mask)
        place[todo] = (left << half) | right
        todo = todo[place[todo] >= n]
    return place.astype(np.int64)


def shuffled_minibatches(positions: DataFrame, n: int, epochs: int = 20, batch_size: int = 64, seed: int = 0) -> DataFrame:
    """Mini-batches in another order for every epoch: ``(epoch, image_id, batch, offset)``.

    ``positions`` holds ``n`` images as ``(id, image_id)`` with ids 0..n-1. Places are computed
    from seed, epoch and id alone, so nothing is sorted or shuffled.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")

    @F.pandas_udf("long")
    def place(ids: pd.Series, epoch: pd.Series) -> pd.Series:
        return pd.Series(shuffled_places(ids.to_numpy(), epoch.to_numpy().astype(np.uint64) + np.uint64((seed << 32) % 2**64), n))

    rows = positions.select("id", "image_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")) if epochs > 0 else (
        positions.select("id", "image_id", F.lit(1).alias("epoch")).where("false"))
    placed = rows.select("epoch", "image_id", place("id", "epoch").alias("place"))
    return placed.select("epoch", "image_id", F.floor(F.col("place") / batch_size).cast("bigint").alias("batch"),
                         (F.col("place") % batch_size).alias("offset"))


def channel_moments(images: DataFrame, channels: int = 3) -> dict[int, tuple[float, float]]:
    """Mean and population standard deviation of every channel over all pixels of ``images`` ``(v)``.

    Pixels are whole numbers, so tasks add up exact 64-bit sums and the result does not
    depend on how the images are stored. Empty without images.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((channels, 3), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch["v"].slice(start, 256)
                x = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(part), channels, -1)
                total += np.stack([np.full(channels, x.size // channels), x.sum(axis=(0, 2)), (x * x).sum(axis=(0, 2))], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(channels)), *map(pa.array, total.T)], ["channel", "n", "s", "q"])

    sums = images.select("v").mapInArrow(run, "channel long, n long, s long, q long").groupBy("channel").agg(
        *(F.sum(c).alias(c) for c in ("n", "s", "q"))).collect()  # one row per channel
    return {r.channel: (r.s / r.n, math.sqrt(r.n * r.q - r.s * r.s) / r.n) for r in sums if r.n}


def standardize(images: DataFrame, moments: dict[int, tuple[float, float]]) -> DataFrame:
    """``images`` with every pixel of ``v`` less its channel's mean, divided by the deviation;
    a channel without deviation becomes 0."""
    mean = np.array([moments[c][0] for c in sorted(moments)])[:, None]
    deviation = np.array([moments[c][1] for c in sorted(moments)])[:, None]

    @F.arrow_udf(ArrayType(DoubleType()))
    def scaled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        safe = np.where(deviation > 0, deviation, np.inf)
        for batch in batches:
            for start in range(0, len(batch), SUB_BATCH):
                x = matrix(batch.slice(start, SUB_BATCH))
                yield list_array(((x.reshape(len(x), len(mean), -1) - mean) / safe).reshape(x.shape))

    return images.withColumn("v", scaled("v"))
