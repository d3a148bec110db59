"""Logistic regression on a bounded sample with very many features, learned inside one task.

Spark's own fit exchanges a number for every feature between its driver and the tasks at every step, and
keeps the vectors of the last steps in the driver. Here the driver only receives the finished weights. The
loss, the scaling of the features and the L-BFGS search are those of Spark's fit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

#: Earlier steps that the next one is derived from.
HISTORY = 10
#: Tries for the length of a step; steps over which the loss must fall.
TRIES, PATIENCE = 20, 20
#: Documents whose features are worked on at once.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class LinearModel:
    """One weight for each feature, and an intercept."""

    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class _Point:
    """A place on the line of a step: how far along, the loss, its slope along the line and its gradient."""

    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _on_disk(values: np.ndarray) -> np.ndarray:
    """``values`` in a file without a name, so that long texts don't fill the memory."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.asarray(np.memmap(file, values.dtype, "r"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Labels of some documents; document, number and value of each of their features."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            labels, features = batch.slice(start, BLOCK_ROWS).columns
            at, values = features.flatten()[2:]  # a sparse vector: type, size, indices, values
            row = np.repeat(np.arange(len(labels)), at.value_lengths().to_numpy(zero_copy_only=False))
            yield labels.to_numpy(), *map(_on_disk, (row, at.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy()))


def _loss(blocks: list[tuple[np.ndarray, ...]], n_features: int, penalty: float) -> tuple[Callable, np.ndarray, np.ndarray]:
    """The mean loss and its gradient as a function of scaled weights and the intercept; the features' scales and shifts.

    Features are scaled to a standard deviation of 1 and shifted to a mean of 0, which speeds the search up.
    The penalty is on the weights of the features as they are. Constant features get no weight.
    """
    n = sum(len(labels) for labels, *_ in blocks)
    count = sum(np.bincount(at, minlength=n_features) for _, _, at, _ in blocks)
    mean = sum(np.bincount(at, value, n_features) for _, _, at, value in blocks) / n
    spread = (n - count) * mean**2 + sum(np.bincount(at, (value - mean[at]) ** 2, n_features) for _, _, at, value in blocks)
    deviation = np.sqrt(spread / (n - 1))
    scale = np.divide(1, deviation, out=np.zeros(n_features), where=deviation > 1e-12 * np.abs(mean))
    shift, penalties = mean * scale, np.append(penalty * scale**2, 0)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = x[:-1] * scale, x[-1] - x[:-1] @ shift
        total, errors, gradient = 0.0, 0.0, np.zeros(n_features)
        for labels, row, at, value in blocks:
            score = np.bincount(row, value * weights[at], len(labels)) + intercept
            total += (np.logaddexp(0, score) - labels * score).sum()
            error = np.exp(-np.logaddexp(0, -score)) - labels
            gradient += np.bincount(at, value * error[row], n_features)
            errors += error.sum()
        gradient = np.append(gradient * scale - errors * shift, errors) / n + penalties * x
        return total / n + penalties @ x**2 / 2, gradient

    return loss, scale, shift


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The two loops of L-BFGS over the last steps and the gradient's changes."""
    direction, back = -gradient, []
    for step, change in reversed(steps):
        back.append(step @ direction / (step @ change))
        direction -= back[-1] * change
    if steps:
        step, change = steps[-1]
        direction *= step @ change / (change @ change)
    for (step, change), b in zip(steps, reversed(back)):
        direction += (b - change @ direction / (step @ change)) * step
    return direction


def _between(a: _Point, b: _Point) -> float:
    """The lowest point of the cubic through two points, not too close to either."""
    a, b = sorted((a, b), key=lambda p: p.length)
    width = b.length - a.length
    bend = a.slope + b.slope - 3 * (b.loss - a.loss) / width
    root = np.sqrt(max(bend**2 - a.slope * b.slope, 0))
    below = b.slope - a.slope + 2 * root
    share = 1 - (b.slope + root - bend) / below if below else 0.5
    return a.length + width * min(max(share, 0.1), 0.9)


def _step(along: Callable[[float], _Point], start: _Point, length: float) -> _Point:
    """A place with a clearly lower loss and a flatter slope (the strong Wolfe conditions), or the best one tried."""
    low, high = start, None
    for _ in range(TRIES):
        now = along(length)
        if now.loss > start.loss + 1e-4 * length * start.slope or now.loss >= low.loss:
            high = now
        elif abs(now.slope) <= 0.9 * abs(start.slope):
            return now
        else:
            if now.slope * (high.length - low.length if high else 1) >= 0:
                high = low
            low = now
        length = _between(low, high) if high else 1.5 * length
    return low


def learn(blocks: list[tuple[np.ndarray, ...]], n_features: int, max_steps: int, penalty: float, tolerance: float) -> LinearModel:
    """The weights after ``max_steps`` steps, or when the loss hardly falls any more."""
    loss, scale, shift = _loss(blocks, n_features, penalty)
    share = np.concatenate([labels for labels, *_ in blocks]).mean()
    x = np.append(np.zeros(n_features), np.log(share / (1 - share)))
    value, gradient = loss(x)
    losses, steps = [value], []
    while len(losses) <= max_steps and np.linalg.norm(gradient) > max(tolerance * losses[-1], 1e-8):
        direction = _direction(gradient, steps)

        def along(length: float) -> _Point:
            value, slopes = loss(x + length * direction)
            return _Point(length, value, slopes @ direction, slopes)

        start = _Point(0.0, losses[-1], gradient @ direction, gradient)
        end = _step(along, start, 1.0 if steps else 1 / np.linalg.norm(direction))
        if not end.length:
            break
        x = x + end.length * direction
        steps = [*steps, (end.length * direction, end.gradient - gradient)][-HISTORY:]
        gradient = end.gradient
        losses.append(end.loss)
        if len(losses) > PATIENCE and max(losses[-PATIENCE:]) - end.loss <= tolerance * losses[0]:
            break
    return LinearModel(x[:-1] * scale, float(x[-1] - x[:-1] @ shift))


class SampleLogisticRegression(LogisticRegression):
    """Binary logistic regression on sparse vectors; takes ``maxIter``, ``regParam`` and ``tol`` as Spark's does.

    Rows go to one task, so they must be a bounded sample. Both labels, 0 and 1, must occur.
    """

    def _fit(self, dataset: DataFrame) -> LinearModel:
        n_features = dataset.select(self.getFeaturesCol()).first()[0].size
        options = self.getMaxIter(), self.getRegParam(), self.getTol()

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = list(_blocks(batches))
            if blocks:
                model = learn(blocks, n_features, *options)
                yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})

        rows = dataset.select(self.getLabelCol(), self.getFeaturesCol()).coalesce(1)
        found = rows.mapInArrow(fit, "weights binary, intercept double").first()
        return LinearModel(np.frombuffer(found["weights"]), found["intercept"])
