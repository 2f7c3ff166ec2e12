"""Feed-forward networks for several folds at once, trained inside the tasks and averaged after each round.

Rows stay on the executors with one byte for each value. In a round every task goes through its rows in small
batches, from the same weights, for the models of all folds; only the weights that come out reach the driver,
and their size does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.boosting import added_up, bytes_matrix
from featurelab.session import materialize

ROWS_PER_TASK = 10_000
ROWS_AT_ONCE = 20_000
BATCH = 64


@dataclass
class Network:
    """One hidden layer of rectified sums; ``weights`` has its matrix and offsets, then those of the classes, in a row."""

    weights: np.ndarray
    size: int
    classes: int

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of each class for each row of values."""
        return _forward(_layers(self.weights, self.size, self.classes), values)[1]


def _layers(flat: np.ndarray, size: int, classes: int) -> list[np.ndarray]:
    """The parts of the weights, as views."""
    hidden = (len(flat) - classes) // (size + 1 + classes)
    first, offsets, second, last = np.split(flat, np.cumsum([size * hidden, hidden, hidden * classes]))
    return [first.reshape(size, hidden), offsets, second.reshape(hidden, classes), last]


def _forward(layers: Sequence[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(values @ layers[0] + layers[1], 0)
    out = inner @ layers[2] + layers[3]
    out = np.exp(out - out.max(axis=1, keepdims=True))
    return inner, out / out.sum(axis=1, keepdims=True)


class _Learner:
    """Trains a copy of a network by Adam steps; ``loss`` adds up the log loss of the rows, each before its step."""

    def __init__(self, model: Network):
        self.weights = model.weights.copy()
        self._slopes, self._means, self._squares = (np.zeros_like(self.weights) for _ in range(3))
        self._layers, self._parts = (_layers(flat, model.size, model.classes) for flat in (self.weights, self._slopes))
        self._steps, self.rows, self.loss = 0, 0, 0.0

    def step(self, values: np.ndarray, labels: np.ndarray, rate: float) -> None:
        inner, out = _forward(self._layers, values)
        at = np.arange(len(labels)), labels
        self.loss -= float(np.log(np.maximum(out[at], 1e-12)).sum())
        self.rows += len(labels)
        self._steps += 1
        out[at] -= 1
        out /= len(labels)
        back = (out @ self._layers[2].T) * (inner > 0)
        np.matmul(values.T, back, out=self._parts[0])
        np.matmul(inner.T, out, out=self._parts[2])
        self._parts[1][:], self._parts[3][:] = back.sum(axis=0), out.sum(axis=0)
        slopes, means, squares = self._slopes, self._means, self._squares
        means *= 0.9
        means += 0.1 * slopes
        slopes *= slopes
        slopes *= 0.001
        squares *= 0.999
        squares += slopes
        np.sqrt(squares, out=slopes)
        slopes += 1e-8
        np.divide(means, slopes, out=slopes)
        slopes *= rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.weights -= slopes


def with_packed(df: DataFrame, column: str = "cells") -> DataFrame:
    """Replace an array of values from 0 to 1 by one byte for each, in steps of 1/255."""
    rest = [f for f in df.schema if f.name != column]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.rint(batch.column(0).flatten().to_numpy() * 255).astype(np.uint8)
            packed = [v.tobytes() for v in values.reshape(batch.num_rows, -1)] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *batch.columns[1:]], [column, *[f.name for f in rest]])

    schema = ", ".join([f"`{column}` binary", *[f"`{f.name}` {f.dataType.simpleString()}" for f in rest]])
    return df.select(column, *[f.name for f in rest]).mapInArrow(compute, schema)


def _round(models: dict[int, Network], rate: float, seed: list[int]) -> Callable:
    """For each model its weights after the rows of a task, times the rows it learned from, then their loss and number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        learners = {k: _Learner(model) for k, model in models.items()}

        def learn(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held)
            values = bytes_matrix(rows["cells"], rows.num_rows, np.uint8)
            labels, fold = rows["label"].to_numpy(), rows["fold"].to_numpy()
            for k, learner in learners.items():
                use = random.permutation(np.flatnonzero(fold != k))
                for first in range(0, len(use), BATCH):
                    some = use[first: first + BATCH]
                    learner.step(values[some].astype(np.float32) / 255, labels[some], rate)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
                learn(held)
                held = []
        if sum(b.num_rows for b in held):
            learn(held)
        sums = [np.append(n.weights.astype(float) * n.rows, [n.loss, n.rows]) for n in learners.values()]
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(sums).tobytes()], pa.binary())], ["sums"])
    return compute


def fit_folds(rows: DataFrame, models: int, size: int, classes: int, hidden: int = 128, rounds: int = 30,
              rate: float = 0.002, enough: float = 0.01, seed: int = 42) -> list[Network]:
    """Networks 0 to ``models`` - 1, each fitted on the rows of all folds but its own.

    ``rows`` has ``cells`` (``size`` bytes), ``label`` (0 to ``classes`` - 1) and ``fold``; a model whose number is
    no fold learns from all rows. The rate falls evenly to nothing over the rounds. A model is done before the last
    round if its mean log loss over a whole round is below ``enough``.
    """
    random = np.random.default_rng(seed)
    start = np.concatenate([random.normal(0, np.sqrt(2 / size), size * hidden), np.zeros(hidden),
                            random.normal(0, np.sqrt(1 / hidden), hidden * classes), np.zeros(classes)])
    fitted = [Network(start.astype(np.float32), size, classes) for _ in range(models)]
    tasks = rows.count() // ROWS_PER_TASK + 1
    state = rows.select("cells", F.col("label").cast("int").alias("label"), F.col("fold").cast("int").alias("fold"))
    state = materialize(state.repartition(tasks), "network_rows").coalesce(tasks).persist()
    going = list(range(models))
    for round_ in range(rounds):
        step = _round({k: fitted[k] for k in going}, rate * (1 - round_ / rounds), [seed, round_])
        total = added_up(state.mapInArrow(step, "sums binary"), tasks)
        for k, sums in zip(list(going), np.reshape(total, (len(going), -1)) if total is not None else [], strict=False):
            *_, loss, seen = sums
            if seen:
                fitted[k] = Network((sums[:-2] / seen).astype(np.float32), size, classes)
            if loss <= enough * seen:
                going.remove(k)
        if not going or total is None:
            break
    state.unpersist()
    return fitted


def read_classes(rows: DataFrame, model: Network) -> DataFrame:
    """Replace ``cells`` (packed) by ``predicted``, the class with the highest score (the smallest on ties), and ``score``."""
    rest = [f for f in rows.schema if f.name not in ("cells", "predicted", "score")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((0, 1))
            if batch.num_rows:
                scores = model.scores(bytes_matrix(batch.column(0), batch.num_rows, np.uint8).astype(np.float32) / 255)
            best = scores.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(best.astype(np.int32)), pa.array(scores.max(axis=1).astype(float))],
                [*[f.name for f in rest], "predicted", "score"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rest], "predicted int", "score double"])
    return rows.select("cells", *[f.name for f in rest]).mapInArrow(compute, schema)
