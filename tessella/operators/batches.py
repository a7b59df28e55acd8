"""Columns returned from NumPy code running inside tasks.

PySpark converts plain float pandas columns to Arrow with ``NaN`` read as
null, nested values included. Columns built on pyarrow arrays (created from
NumPy buffers, which keep ``NaN``) pass through unchanged, so every kernel
that can yield a NaN returns its doubles through these helpers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa


def doubles(values) -> pd.Series:
    """A float64 column that keeps NaN."""
    arr = pa.array(np.asarray(values, dtype=np.float64), type=pa.float64())
    return pd.Series(pd.arrays.ArrowExtensionArray(arr))


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One list of doubles per NumPy vector."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate([np.asarray(r).ravel() for r in rows]) if len(rows) else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.float64, copy=False)))


def double_lists(rows: Sequence[np.ndarray]) -> pd.Series:
    """An ``array<double>`` column (one NumPy vector per row) that keeps NaN."""
    return pd.Series(pd.arrays.ArrowExtensionArray(list_array(rows)))


def planar(pixels: bytes, channels: int, height: int, width: int, order: str) -> np.ndarray:
    """Stored pixels in channel, row, column order."""
    a = np.frombuffer(pixels, dtype=np.uint8)
    return a.reshape(height, width, channels).transpose(2, 0, 1).ravel() if order == "HWC" else a


def matrix(lists: pa.ListArray | pa.StructArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles; null elements become NaN.

    Stored images (the fields that ``planar`` takes) of one size are decoded.
    """
    if pa.types.is_struct(lists.type) and len(lists):
        return np.stack([planar(*image) for image in zip(*(field.to_pylist() for field in lists.flatten()))]).astype(np.float64)
    lengths = np.unique(lists.value_lengths().fill_null(-1))
    if len(lengths) > 1 or -1 in lengths:
        raise ValueError("every row needs a list of the same length")
    width = int(lengths[0]) if len(lengths) else 0
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(lists), width)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for kernels that need much memory per row."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
