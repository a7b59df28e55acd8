"""Mini-batch gradient descent in one Spark stage per epoch.

Steps of mini-batch training follow each other, and a job per step spends most of its
time on scheduling. Here the tasks of a barrier stage start together and go through an
epoch side by side: each one reads its share of every batch in order, and between two
steps all of them exchange their gradient sums, so that all hold the same parameters.
Tasks stream their rows and hold one batch share at a time.

A barrier stage needs all its tasks at once. Their number follows the batch size,
never the table's size. If a task is lost, Spark repeats the epoch.

Spark's own exchange between such tasks, ``allGather``, takes a full second each time. Where
the checkpoint folder is mounted on all machines, the sums therefore pass through small
files there, and ``allGather`` is needed once per epoch.
"""

from __future__ import annotations

import base64
import os
import shutil
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.batches import matrix
from tessella.operators.nn import SUB_BATCH, cross_entropy_grad, received, ship
from tessella.session import checkpoint_root, work_dir
from tessella.sources.models import Model

ROWS_PER_TASK = 8  # of one batch; fewer are not worth the exchange


def task_count(df: DataFrame, batch_size: int) -> int:
    """Tasks that share a batch: at most the cluster's cores."""
    return max(1, min(df.sparkSession.sparkContext.defaultParallelism, batch_size // ROWS_PER_TASK))


def deal_batches(rows: DataFrame, batch_size: int, tasks: int) -> DataFrame:
    """``rows`` ``(id, v, label)`` with ids 0..n-1, stored so that partition ``k`` holds every
    ``tasks``-th row of each batch in id order."""
    checkpoint_root(rows.sparkSession)
    share = (F.col("id") % batch_size % tasks).cast("int")
    return rows.select("id", "v", "label").repartitionById(tasks, share).sortWithinPartitions("id").checkpoint()


def _shares(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, inputs and labels of each batch in turn; a share may reach over two Arrow batches.

    Inputs become doubles share by share.
    """
    step, xs, ys = None, [], []
    for batch in batches:
        steps = batch["id"].to_numpy() // batch_size
        labels = batch["label"].to_numpy()
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(steps)]):
            if steps[start] != step:
                if xs:
                    yield step, np.concatenate(xs), np.concatenate(ys)
                step, xs, ys = int(steps[start]), [], []
            xs.append(matrix(batch["v"].slice(start, end - start)))
            ys.append(labels[start:end])
    if xs:
        yield step, np.concatenate(xs), np.concatenate(ys)


def _sums(model: Model, x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Summed loss, number of rows and summed gradients as one array."""
    out = np.zeros(2 + model.n_params)
    for start in range(0, len(x), SUB_BATCH):
        part = x[start:start + SUB_BATCH]
        loss, grads = cross_entropy_grad(model, part.reshape(len(part), *model.input_shape), label[start:start + SUB_BATCH])
        flat = [grads[seq][kind == "bias"].ravel() for seq, kind in model.parameters]
        out += np.concatenate([[loss, len(part)], *flat])
    return out


class Exchange:
    """Adds up arrays over the tasks of a barrier stage, in the same order everywhere."""

    def __init__(self, folder: str | None):
        self.context = BarrierTaskContext.get()
        self.me, self.tasks = self.context.partitionId(), len(self.context.getTaskInfos())
        self.turn = 0
        self.folder = None
        if folder:  # a repeated stage must not read what the first attempt left
            self.folder = os.path.join(folder, self.context.allGather(uuid.uuid4().hex)[0])
            os.makedirs(self.folder, exist_ok=True)

    def _path(self, turn: int, task: int) -> str:
        return os.path.join(self.folder, f"{turn}-{task}")

    def _read(self, task: int) -> np.ndarray:
        pause = 0.0001
        while True:
            try:
                return np.fromfile(self._path(self.turn, task))
            except FileNotFoundError:
                if not os.path.isdir(self.folder):
                    raise  # the run has ended without this task
                time.sleep(pause)
                pause = min(2 * pause, 0.0005)

    def add_up(self, own: np.ndarray) -> np.ndarray:
        if self.folder is None:
            sent = self.context.allGather(base64.b64encode(own.tobytes()).decode())
            return np.sum([np.frombuffer(base64.b64decode(x)) for x in sent], axis=0)
        self.turn += 1
        own.tofile(self._path(self.turn, self.me) + ".part")
        os.replace(self._path(self.turn, self.me) + ".part", self._path(self.turn, self.me))
        total = np.sum([self._read(task) for task in range(self.tasks)], axis=0)
        if self.turn > 1:  # every task has written this turn, so all have read the one before
            os.remove(self._path(self.turn - 1, self.me))
        return total


def _mounted(folder: str) -> str | None:
    """The folder as a local path, if it is one on every machine."""
    return folder.removeprefix("file:").replace("//", "/") if folder.startswith(("/", "file:")) else None


def run_epoch(dealt: DataFrame, model: Model, n_rows: int, batch_size: int, tasks: int, lr: float, scale: float = 1.0) -> float:
    """One step per batch on inputs times ``scale``; changes ``model`` and returns the epoch's mean loss.

    A batch's losses are taken before its step.
    """
    shipped = ship(dealt, model)
    n_steps = -(-n_rows // batch_size)
    folder = _mounted(work_dir(dealt.sparkSession, "exchange"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shipped)
        shares = _shares(batches, batch_size)
        share = next(shares, None)
        others = Exchange(folder) if tasks > 1 else None
        loss = 0.0
        for step in range(n_steps):
            total = np.zeros(2 + m.n_params)
            if share and share[0] == step:
                total = _sums(m, share[1] * scale, share[2])
                share = next(shares, None)
            if others:
                total = others.add_up(total)
            loss += total[0]
            at = 2
            for values in m.parameters.values():
                values -= lr * total[at:at + values.size].reshape(values.shape) / total[1]
                at += values.size
        if TaskContext.get().partitionId() == 0:
            final = np.concatenate([[loss], *(values.ravel() for values in m.parameters.values())])
            yield pa.RecordBatch.from_arrays([pa.array([final], pa.list_(pa.float64()))], ["final"])

    try:
        final = dealt.mapInArrow(run, "final array<double>", barrier=tasks > 1).toArrow()["final"].combine_chunks().flatten().to_numpy()
    finally:
        shipped.destroy()
        if folder:
            shutil.rmtree(folder, ignore_errors=True)  # made by this epoch's tasks
    at = 1
    for values in model.parameters.values():
        values[...] = final[at:at + values.size].reshape(values.shape)
        at += values.size
    return float(final[0]) / n_rows
