"""Neural-network layers over tables.

Models (dense, sigmoid, convolution, pooling, flatten layers) run per Arrow
batch inside the tasks with the NumPy kernels below: scoring is a
projection with no shuffle, and one matrix product per layer and batch
replaces per-element work. The model's parameters are a broadcast variable
(``ship``); it is as large as the stored model. Gradients are summed
per partition, one array per parameter array, and then added up by position in a
Spark aggregation. Pooling over images of
any shape (``max_pool_rows``) reshapes each image in NumPy, also without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tessella.operators.batches import double_lists, in_parts, list_array, matrix
from tessella.sources.models import Model

# ------------------------------------------------------------- NumPy kernels


def conv2d_forward(x: np.ndarray, W: np.ndarray, b: np.ndarray, pad: int, stride: int = 1, columns=None) -> np.ndarray:
    """Cross-correlation (kernel not flipped), zero padding, summed over input channels.

    x: (N, C, H, W), W: (O, C, K, K) -> (N, O, H', W'). ``columns`` are those of ``x``, if at hand.
    """
    o, c, k, _ = W.shape
    cols, ho, wo = columns or _columns(x, k, pad)
    out = np.empty((len(x), o, ho * wo))
    out[...] = b[:, None]
    for ky in range(k):
        out += W[:, :, ky].reshape(o, c * k) @ cols[:, :, ky * wo:(ky + ho) * wo]
    return out.reshape(len(x), o, ho, wo)[:, :, ::stride, ::stride]


def _columns(x: np.ndarray, k: int, pad: int) -> tuple[np.ndarray, int, int]:
    """Every padded pixel row, once for each horizontal position in the kernel: (N, C * K, rows * W'), with H' and W'.

    The kernel's rows are offsets into this array, so it is k times smaller than that of all windows.
    """
    n, c, h, w = x.shape
    xp = np.zeros((n, c, h + 2 * pad, w + 2 * pad))
    xp[:, :, pad:pad + h, pad:pad + w] = x
    ho, wo = h + 2 * pad - k + 1, w + 2 * pad - k + 1
    cols = np.empty((n, c, k, h + 2 * pad, wo))
    for kx in range(k):
        cols[:, :, kx] = xp[:, :, :, kx:kx + wo]
    return cols.reshape(n, c * k, -1), ho, wo


def conv2d_backward(x, W, dout, pad, stride=1, need_input=True, columns=None):
    """Gradients of ``conv2d_forward`` for its input (unless not needed), weight and bias."""
    o, c, k, _ = W.shape
    cols, ho, wo = columns or _columns(x, k, pad)
    if stride > 1:  # outputs that the stride leaves out have no gradient
        every = np.zeros((len(x), o, ho, wo))
        every[:, :, ::stride, ::stride] = dout
        dout = every
    flat = dout.reshape(len(x), o, -1)
    dW = np.empty(W.shape)
    for ky in range(k):
        dW[:, :, ky] = (flat @ cols[:, :, ky * wo:(ky + ho) * wo].transpose(0, 2, 1)).sum(axis=0).reshape(o, c, k)
    db = flat.sum(axis=(0, 2))
    if not need_input:
        return None, dW, db
    # The gradient of the input is the output's, correlated with the turned kernel.
    edge = max(k - 1 - pad, 0)
    cut = pad + edge - (k - 1)
    dxp = conv2d_forward(dout, W[:, :, ::-1, ::-1].transpose(1, 0, 2, 3), np.zeros(c), edge)
    return dxp[:, :, cut:cut + x.shape[2], cut:cut + x.shape[3]], dW, db


def _pool_places(x: np.ndarray, k: int) -> list[np.ndarray]:
    """Views of ``x``: for each place in a k×k block, row by row, its values in all blocks."""
    h, w = x.shape[2] // k * k, x.shape[3] // k * k
    return [x[:, :, ky:h:k, kx:w:k] for ky in range(k) for kx in range(k)]


def max_pool_forward(x: np.ndarray, k: int = 2, stride: int | None = None):
    """Maximum of each k×k block (stride k); a trailing partial block is dropped.

    Returns the output and, per output value, the row-major offset of the first
    maximum inside its block (a NaN counts as the maximum).
    """
    if stride not in (None, k):
        raise ValueError("only non-overlapping pooling (stride = kernel) is supported")
    places = _pool_places(x, k)
    out = places[0].copy()
    for values in places[1:]:
        np.maximum(out, values, out=out)
    arg = np.zeros(out.shape, np.int32)
    for values in reversed(places[:-1]):  # one place further on, unless the maximum is here
        arg += 1
        arg *= (values != out) & (values == values)
    return out, arg


def max_pool_backward(x_shape, arg: np.ndarray, dout: np.ndarray, k: int = 2) -> np.ndarray:
    """Route each output gradient to the first maximum of its block."""
    dx = np.zeros(x_shape)
    for at, values in enumerate(_pool_places(dx, k)):
        values[...] = np.where(arg == at, dout, 0.0)
    return dx


def forward(model: Model, x: np.ndarray, keep: bool = False):
    """Run ``model`` on a batch shaped ``(N, *input_shape)``; optionally keep the
    per-layer inputs needed by ``backward``."""
    cache = []
    h = x
    for layer in model.layers:
        inp = h
        aux = None
        if layer.op == "conv2d":
            pad = int(layer.padding or 0)
            aux = _columns(h, layer.weight.shape[2], pad)
            h = conv2d_forward(h, layer.weight, layer.bias, pad, int(layer.stride or 1), aux)
        elif layer.op == "max_pool2d":
            h, aux = max_pool_forward(h, int(layer.kernel), layer.stride)
        elif layer.op == "flatten":
            h = h.reshape(h.shape[0], -1)
        elif layer.op == "linear":
            h = h @ layer.weight.T + layer.bias
        elif layer.op == "sigmoid":
            h = 1.0 / (1.0 + np.exp(-h))
        else:
            raise ValueError(f"unknown layer op {layer.op!r}")
        if keep:
            cache.append((inp, aux, h))
    return (h, cache) if keep else h


def backward(model: Model, cache, dout: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Parameter gradients (summed over the batch) given ``dL/d(output)``."""
    grads: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    g = dout
    first = model.layers[0]
    for layer, (inp, aux, out) in zip(reversed(model.layers), reversed(cache)):
        if layer.op == "linear":
            grads[layer.seq] = (g.T @ inp, g.sum(axis=0))
            if layer is not first:
                g = g @ layer.weight
        elif layer.op == "sigmoid":
            g = g * out * (1.0 - out)
        elif layer.op == "flatten":
            g = g.reshape(inp.shape)
        elif layer.op == "max_pool2d":
            g = max_pool_backward(inp.shape, aux, g, int(layer.kernel))
        elif layer.op == "conv2d":
            g, dW, db = conv2d_backward(inp, layer.weight, g, int(layer.padding or 0), int(layer.stride or 1),
                                        need_input=layer is not first, columns=aux)
            grads[layer.seq] = (dW, db)
    return grads


def log_softmax_parts(z: np.ndarray):
    """Row-wise log-sum-exp and softmax, shifted by the row maximum."""
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    return (m + np.log(s))[:, 0], e / s


def cross_entropy_grad(model: Model, x: np.ndarray, labels: np.ndarray):
    """Summed loss and summed parameter gradients of a batch (not yet divided by N)."""
    z, cache = forward(model, x, keep=True)
    lse, p = log_softmax_parts(z)
    rows = np.arange(len(labels))
    loss_sum = float((lse - z[rows, labels]).sum())
    dz = p.copy()
    dz[rows, labels] -= 1.0
    return loss_sum, backward(model, cache, dz)


# ------------------------------------------------------------- Spark wrappers

SCORE_SCHEMA = StructType([
    StructField("image_id", LongType()), StructField("label", IntegerType()),
    StructField("pred", IntegerType()), StructField("logits", ArrayType(DoubleType())),
])

SUB_BATCH = 64  # images per NumPy call; bounds the im2col buffers
VECTORS_AT_ONCE = 10_000


def ship(spark_df: DataFrame, obj):
    """Send ``obj`` (a model or layer) to the executors once, as a broadcast
    variable; tasks read it with ``received``. Its size is that of the model.

    The value is serialized with cloudpickle, which carries the library's
    classes along, so executors need no copy of this package to read it.
    """
    return spark_df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(obj))


def received(shipped):
    """The object sent by ``ship``, inside a task."""
    return cloudpickle.loads(shipped.value)


def spread_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows into ``spark.sql.shuffle.partitions`` tasks before a compute-heavy kernel.

    Images are small in bytes but cost millions of multiply-adds each, so adaptive
    execution would otherwise pack a whole table into a few tasks; an explicit
    partition count is kept as is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def score_images(images: DataFrame, model: Model, shipped=None) -> DataFrame:
    """Logits and predicted class of every image ``(image_id, label, v)`` whose
    ``v`` has the model's input shape in channel, row, column order."""
    shape = tuple(model.input_shape)
    shipped = shipped or ship(images, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shipped)
        for part in in_parts(batches, SUB_BATCH):
            z = forward(m, matrix(part["v"]).reshape(-1, *shape))
            yield pa.RecordBatch.from_arrays(
                [part["image_id"], part["label"], pa.array(np.argmax(z, axis=1).astype("int32")), list_array(z)], SCORE_SCHEMA.names)

    return images.select("image_id", "label", "v").mapInArrow(run, SCORE_SCHEMA)


def partial_gradients(rows: DataFrame, model: Model, shipped=None) -> DataFrame:
    """Per partition, the summed cross-entropy gradient of every parameter array:
    ``(layer, kind, g)``. A row of layer 0 holds the partition's summed loss and row count."""
    shape = tuple(model.input_shape)
    shipped = shipped or ship(rows, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shipped)
        total: dict[tuple[int, str], np.ndarray] = {(0, "total"): np.zeros(2)}
        for part in in_parts(batches, SUB_BATCH):
            loss, grads = cross_entropy_grad(m, matrix(part["v"]).reshape(-1, *shape), part["label"].to_numpy())
            total[0, "total"] += (loss, len(part))
            for seq, pair in grads.items():
                for kind, g in zip(("weight", "bias"), pair):
                    total[seq, kind] = total.get((seq, kind), 0.0) + g
        if len(total) > 1:
            layers, kinds = zip(*total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(layers, pa.int32()), pa.array(kinds), list_array([g.ravel() for g in total.values()])], ["layer", "kind", "g"])

    return rows.select("v", "label").mapInArrow(run, "layer int, kind string, g array<double>")


def conv_layer(images: DataFrame, layer, shape) -> DataFrame:
    """One convolution layer over images ``(image_id, v)`` of ``shape`` (C, H, W);
    output ``(image_id, v)`` flattened in channel, row, column order."""

    shipped = ship(images, layer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lay = received(shipped)
        for part in in_parts(batches, SUB_BATCH):
            out = conv2d_forward(matrix(part["v"]).reshape(-1, *shape), lay.weight, lay.bias,
                                 int(lay.padding or 0), int(lay.stride or 1))
            yield pa.RecordBatch.from_arrays([part["image_id"], list_array(out.reshape(len(part), -1))], ["image_id", "v"])

    return images.select("image_id", "v").mapInArrow(run, "image_id long, v array<double>")


def max_pool_rows(images: DataFrame, k: int = 2) -> DataFrame:
    """Per-image ``k×k`` max pooling of ``(image_id, channels, height, width, v)``
    with any shape; a trailing odd row or column is dropped.

    Shapes differ per image, so each row is reshaped and reduced on its own in
    NumPy, per Arrow batch and without a shuffle (interpreted Spark lambdas
    cost about a microsecond per element here).
    """
    columns = ["image_id", "channels", "height", "width", "v"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, SUB_BATCH):
            channels, heights, widths = (part[name].to_numpy() for name in columns[1:4])
            outs = []
            for at, (c, h, w) in enumerate(zip(channels, heights, widths)):
                ho, wo = h // k, w // k
                a = matrix(part["v"].slice(at, 1)).reshape(c, h, w)[:, : ho * k, : wo * k]
                outs.append(a.reshape(c, ho, k, wo, k).max(axis=(2, 4)).ravel())
            yield pa.RecordBatch.from_arrays(
                [part["image_id"], part["channels"], pa.array(heights // k), pa.array(widths // k), list_array(outs)], columns)

    return images.select(*columns).mapInArrow(run, "image_id long, channels int, height int, width int, v array<double>")


def apply_model_rows(df: DataFrame, model, x_col: str, out_col: str, keep, scale: float = 1.0,
                     shipped=None) -> DataFrame:
    """Run ``model`` on the array column ``x_col`` of every row (times ``scale``),
    keeping the ``keep`` columns; one matrix product per layer and Arrow batch.

    Interpreted higher-order Spark functions cost about a microsecond per
    multiply-add, so dense layers over vectors run here in NumPy instead.
    ``x_col`` may also hold stored images, which are decoded a few at a time.
    """
    keep = list(keep)
    schema = StructType(
        [f for f in df.select(*keep).schema.fields] + [StructField(out_col, ArrayType(DoubleType()))]
    )

    shape = tuple(model.input_shape)
    shipped = shipped or ship(df, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = received(shipped)
        step = SUB_BATCH if len(shape) > 1 else VECTORS_AT_ONCE
        for pdf in batches:
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step]
                x = np.stack([np.asarray(v, dtype=np.float64) for v in part[x_col]])
                x = x.reshape(-1, *shape) if shape else x
                out = forward(m, x * scale if scale != 1.0 else x)
                res = part[keep].reset_index(drop=True)
                res[out_col] = double_lists(list(out.reshape(len(part), -1)))
                yield res

    def run_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shipped)
        for part in in_parts(batches, SUB_BATCH):
            out = forward(m, matrix(part[x_col]).reshape(-1, *shape) * scale)
            yield pa.RecordBatch.from_arrays([*(part[name] for name in keep), list_array(out.reshape(len(part), -1))], [*keep, out_col])

    rows = df.select(*keep, x_col)
    if isinstance(rows.schema[x_col].dataType, StructType):
        return rows.mapInArrow(run_images, schema)
    return rows.mapInPandas(run, schema)
