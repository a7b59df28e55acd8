"""Image kernels hold a few images at a time, however many rows reach a task at once."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tessella.operators import batches, descent, nn
from tessella.sources import images as I
from tessella.sources.models import Layer, Model
from tessella.sources.tables import read_table

ROWS = 1000


def columns(pixels):
    n = len(pixels)
    return tuple(map(pa.array, (pixels, [3] * n, [32] * n, [32] * n, ["CHW", "HWC"] * (n // 2))))


def test_pixels_are_decoded_a_few_images_at_a_time():
    rng = np.random.default_rng(0)
    pixels = [rng.integers(0, 256, 3072, dtype=np.uint8).tobytes() for _ in range(ROWS)]
    parts = list(I.decode_pixels.func(iter([columns(pixels)])))
    assert max(part.flatten().nbytes for part in parts) <= 8 * (I.DECODED_AT_ONCE + 3072)
    got = np.concatenate([batches.matrix(part) for part in parts])
    want = np.stack([np.frombuffer(x, np.uint8) for x in pixels])
    want[1::2] = want[1::2].reshape(-1, 32, 32, 3).transpose(0, 3, 1, 2).reshape(-1, 3072)
    assert len(parts) > 1 and (got == want).all()


class Frame:
    """Stands for a DataFrame and runs a kernel here on one large batch."""

    def __init__(self, batch, schema=None):
        self.batch, self.schema = batch, schema

    def select(self, *names):
        return Frame(self.batch.select(list(names)), self.schema and StructType([self.schema[name] for name in names]))

    def mapInArrow(self, run, schema):
        return list(run(iter([self.batch])))

    def mapInPandas(self, run, schema):
        return list(run(iter([self.batch.to_pandas()])))


def test_pooling_holds_a_few_images_at_a_time():
    v = np.arange(ROWS * 48.0).reshape(ROWS, 48)
    n = lambda x: pa.array(np.full(ROWS, x, np.int32))
    batch = pa.record_batch([pa.array(np.arange(ROWS)), n(3), n(4), n(4), batches.list_array(v)], ["image_id", "channels", "height", "width", "v"])
    parts = nn.max_pool_rows(Frame(batch))
    assert max(map(len, parts)) <= nn.SUB_BATCH
    got = np.concatenate([batches.matrix(part["v"]) for part in parts])
    assert (got == v.reshape(ROWS, 3, 2, 2, 2, 2).max(axis=(3, 5)).reshape(ROWS, 12)).all()


def test_rows_of_other_lengths_are_an_error():
    with pytest.raises(ValueError):
        batches.matrix(pa.array([[1.0, 2.0, 3.0], [4.0]]))


def test_a_matrix_keeps_nan_and_reads_null_as_nan():
    got = batches.matrix(pa.array([[1.0, None], [float("nan"), 2.0]]).slice(0, 2))
    assert np.isnan(got).tolist() == [[False, True], [True, False]] and batches.matrix(pa.array([], pa.list_(pa.float64()))).shape == (0, 0)


def test_a_model_returns_a_few_images_at_a_time(monkeypatch):
    monkeypatch.setattr(nn, "ship", lambda df, obj: obj)
    monkeypatch.setattr(nn, "received", lambda shipped: shipped)
    v = np.arange(ROWS * 4.0).reshape(ROWS, 4)
    batch = pa.record_batch([pa.array(np.arange(ROWS)), batches.list_array(v)], ["image_id", "v"])
    frame = Frame(batch, StructType([StructField("image_id", LongType()), StructField("v", ArrayType(DoubleType()))]))
    parts = nn.apply_model_rows(frame, Model(0, 0, [1, 2, 2], [Layer(1, "flatten")]), "v", "out", ["image_id"], scale=0.5)
    assert max(map(len, parts)) <= nn.SUB_BATCH
    assert (np.array([row for part in parts for row in part["out"]]) == v / 2).all()


def stored_images(n):
    """Made-up pixels, every second image interleaved; and their planar values."""
    rng = np.random.default_rng(1)
    pixels = rng.integers(0, 256, (n, 48), dtype=np.uint8)
    fields = [pa.array([x.tobytes() for x in pixels]), *(pa.array([size] * n, pa.int32()) for size in (3, 4, 4)), pa.array(["CHW", "HWC"] * (n // 2))]
    want = pixels.astype(float)
    want[1::2] = want[1::2].reshape(-1, 4, 4, 3).transpose(0, 3, 1, 2).reshape(-1, 48)
    return pa.StructArray.from_arrays(fields, I.STORED), want


def test_a_model_decodes_stored_images_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(nn, "ship", lambda df, obj: obj)
    monkeypatch.setattr(nn, "received", lambda shipped: shipped)
    images, want = stored_images(ROWS)
    stored = StructType([StructField(name, LongType()) for name in I.STORED])
    frame = Frame(pa.record_batch([pa.array(np.arange(ROWS)), images], ["image_id", "v"]), StructType([StructField("image_id", LongType()), StructField("v", stored)]))
    parts = nn.apply_model_rows(frame, Model(0, 0, [3, 4, 4], [Layer(1, "flatten")]), "v", "out", ["image_id"], scale=0.5)
    assert max(map(len, parts)) <= nn.SUB_BATCH
    assert (np.concatenate([batches.matrix(part["out"]) for part in parts]) == want / 2).all()


def test_training_reads_stored_images_share_by_share():
    images, want = stored_images(20)
    rows = pa.record_batch([pa.array(np.arange(20)), images, pa.array(np.arange(20) % 3)], ["id", "v", "label"])
    shares = list(descent._shares(iter([rows.slice(0, 5), rows.slice(5, 0), rows.slice(5)]), 8))
    assert [(step, len(x)) for step, x, _ in shares] == [(0, 8), (1, 8), (2, 4)]
    assert (np.concatenate([x for _, x, _ in shares]) == want).all()
    assert np.concatenate([label for *_, label in shares]).tolist() == [k % 3 for k in range(20)]


def test_images_reach_kernels_as_they_are_stored(spark, sf001):
    raw = read_table(spark, sf001, "images")
    assert I.ingest_images(raw, spread=True).schema["v"].dataType.names == I.STORED
    few = I.ingest_images(raw).where("image_id % 7 = 0")
    again = I.decoded(I.ingest_images(raw, stored=True).where("image_id % 7 = 0"))
    assert few.count() and few.exceptAll(again).count() == again.exceptAll(few).count() == 0
