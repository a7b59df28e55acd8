"""Many linear classifiers over the same rows, evaluated in one pass.

The weights of ``m`` classifiers are stacked to one array, so a job reads each row
once and gives the losses or gradients of all of them. With folds, a row trains only
the classifiers of other folds and tests only those of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.nn import log_softmax_parts, received, ship

CHUNK_ROWS = 2048  # rows per NumPy call; bounds the stacked logits


@dataclass
class Heads:
    """``weight`` (m, classes, inputs), ``bias`` (m, classes) and, with folds, each classifier's ``fold``."""

    weight: np.ndarray
    bias: np.ndarray
    fold: np.ndarray | None = None


@dataclass
class HeadSums:
    """Per classifier: rows, summed loss, rows whose largest logit is at their label, and summed gradients."""

    n: np.ndarray
    loss: np.ndarray
    correct: np.ndarray
    weight: np.ndarray
    bias: np.ndarray


def _batch_sums(heads: Heads, x: np.ndarray, label: np.ndarray, used: np.ndarray, gradients: bool) -> np.ndarray:
    m, classes, _ = heads.weight.shape
    z = np.matmul(x, heads.weight.transpose(0, 2, 1)) + heads.bias[:, None, :]
    lse, p = log_softmax_parts(z.reshape(-1, classes))
    at = np.arange(len(label))
    loss = lse.reshape(m, -1) - z[:, at, label]
    parts = [used.sum(axis=1), np.where(used, loss, 0).sum(axis=1), ((z.argmax(axis=2) == label) & used).sum(axis=1)]
    if gradients:
        p = p.reshape(z.shape)
        p[:, at, label] -= 1
        p[~used] = 0
        parts += [np.matmul(p.transpose(0, 2, 1), x), p.sum(axis=1)]
    return np.concatenate([part.ravel().astype(float) for part in parts])


def head_sums(rows: DataFrame, heads: Heads, gradients: bool = True) -> HeadSums:
    """The sums of all classifiers over ``rows`` ``(v, label)``, in one job.

    With folds, ``rows`` also has a column ``fold``; gradients then come from the rows of other
    folds, plain losses from those of the classifier's own. Each task sends one row per number
    of the result, whatever its share of the rows.
    """
    shipped = ship(rows, heads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h = received(shipped)
        total = None
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                x = part["v"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                used = np.ones((len(h.weight), len(part)), bool)
                if h.fold is not None:
                    used = (h.fold[:, None] == part["fold"].to_numpy()) ^ gradients
                sums = _batch_sums(h, x, part["label"].to_numpy(), used, gradients)
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "x"])

    columns = ["v", "label"] + ["fold"] * (heads.fold is not None)
    sums = rows.select(*columns).mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    shipped.destroy()
    m, size = len(heads.weight), heads.weight.size + heads.bias.size
    flat = np.zeros(3 * m + size)
    flat[sums["at"].to_numpy()] = sums["x"].to_numpy()
    n, loss, correct, weight, bias = np.split(flat, np.cumsum([m, m, m, heads.weight.size]))
    return HeadSums(n.astype(int), loss, correct.astype(int), weight.reshape(heads.weight.shape), bias.reshape(heads.bias.shape))
