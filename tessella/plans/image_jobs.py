"""Jobs over the image records: ingest, labelled sets, class balance, mini-batches,
and single layers (convolution, pooling) applied to whole image tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.nn import conv_layer, max_pool_rows
from tessella.session import work_dir
from tessella.sources import images as I
from tessella.sources.models import load_model
from tessella.sources.tables import read_table

SMALL_IMAGE_MODEL = 201


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid images of ``data_dir`` (see ``sources.images.ingest_images``)."""
    return I.ingest_images(read_table(spark, data_dir, "images"))


def ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid images decoded to doubles in channel, row, column order."""
    return ingested(spark, data_dir)


def labeled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """3×32×32 train and test images with coarse labels and per-split positions."""
    return I.decoded(I.labeled_dataset(I.ingest_images(read_table(spark, data_dir, "images"), stored=True)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested images per split and fine class, with the class name and share of its split."""
    return I.class_balance(ingested(spark, data_dir), read_table(spark, data_dir, "class_names"))


def minibatches(spark: SparkSession, data_dir: str, batch_size: int = 64) -> DataFrame:
    """Fixed mini-batches of the training images: batch and offset of every image position."""
    return I.minibatches(I.image_positions(ingested(spark, data_dir)).where(F.col("split") == "train"), batch_size)


def max_pool2d(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """2×2 max pooling of every ingested image, any shape."""
    return max_pool_rows(ingested(spark, data_dir), k)


def conv2d(spark: SparkSession, data_dir: str, model_id: int = SMALL_IMAGE_MODEL, version: int = 1,
           layer_seq: int = 1) -> DataFrame:
    """One stored convolution layer applied to every image of the labelled dataset."""
    model = load_model(read_table(spark, data_dir, "model_layers"),
                       read_table(spark, data_dir, "model_weights"), model_id, version)
    layer = next(l for l in model.layers if l.seq == layer_seq)
    if layer.op != "conv2d":
        raise ValueError(f"layer {layer_seq} of model {model_id} is {layer.op}, not conv2d")
    images = I.labeled_images(I.ingest_images(read_table(spark, data_dir, "images"), spread=True))
    return conv_layer(images, layer, tuple(model.input_shape))


def image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest image versions that fail validation, with the reason (pixels left out)."""
    return I.image_quarantine(read_table(spark, data_dir, "images")).select(
        "image_id", "split", "fine_label", "channels", "height", "width", "pixel_order", "ingested_at", "reason"
    )


def shuffled_minibatches(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 64, seed: int = 0) -> DataFrame:
    """Mini-batches of the training images in a new order for every epoch, repeatable from a seed."""
    train = I.image_positions(ingested(spark, data_dir)).where(F.col("split") == "train").select("id", "image_id")
    return I.shuffled_minibatches(train, train.count(), epochs, batch_size, seed)


def standardize_images(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The labelled images with every colour channel centered and scaled by its mean and deviation over the train images.

    ``<run_dir>/moments`` keeps both per channel, for images that are scored later. Without
    train images there is nothing to scale by, and no rows come back.
    """
    run = run_dir or work_dir(spark, "standardize")
    I.labeled_images(ingested(spark, data_dir)).write.parquet(f"{run}/images")  # decoded once for both passes
    images = spark.read.parquet(f"{run}/images")
    moments = I.channel_moments(images.where(F.col("split") == "train"))
    spark.createDataFrame([(c, *m) for c, m in sorted(moments.items())], "channel int, mean double, deviation double").write.parquet(f"{run}/moments")
    if not moments:
        return images.select("image_id", "split", "label", "v").where("false")
    return I.standardize(images, moments).select("image_id", "split", "label", "v")
