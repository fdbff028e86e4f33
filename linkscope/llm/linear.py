"""Hashed-feature logistic regression with calibrated probabilities, and its training rows.

Models are fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``, a
parameter everywhere); everything that is scored is scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows a model is fitted and calibrated on, at most.
SAMPLE_ROWS = 4000

FOLDS = 5
HELD_OUT_FOLD = 0
CALIBRATION_FOLD = 1


def fold(doc_id: Column | str = "doc_id") -> Column:
    """Fold 0 to 4 of a document; fold 0 is never learned from. A null id is in fold 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT_FOLD)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out fold, with text, label (0 or 1) and fold.

    The ids with the smallest hashes are taken, so reruns agree.  Ids labelled
    both 0 and 1, and null ids or labels, are left out.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold() != HELD_OUT_FOLD))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .filter(F.col("label") == F.col("_other"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    # ``rows`` bounds the broadcast side.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("fold", fold())


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


@dataclass
class Rows:
    """Sparse rows: row i has values[bounds[i]:bounds[i+1]] at the features of the same places."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, features: list[np.ndarray], values: list[np.ndarray]) -> Rows:
        return cls(
            np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64),
            np.concatenate([*values, np.zeros(0)]).astype(np.float64),
            np.concatenate([[0], np.cumsum([len(x) for x in features])]).astype(np.int64),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features] * self.values)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def back(self, gradient: np.ndarray, size: int) -> np.ndarray:
        spread = np.repeat(gradient, np.diff(self.bounds)) * self.values
        return np.bincount(self.features, spread, minlength=size)


class Adam:
    """Adaptive gradient steps for one vector."""

    def __init__(self, size: int, rate: float):
        self.rate, self.t = rate, 0
        self.mean, self.square = np.zeros(size), np.zeros(size)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.t), self.square / (1 - 0.99**self.t)
        return -self.rate * mean / (np.sqrt(square) + 1e-9)


def fit_logistic(rows: Rows, labels: np.ndarray, size: int, steps: int = 80, rate: float = 0.5,
                 decay: float = 1e-6) -> np.ndarray:
    """Weights, the last one the intercept; log loss with a small quadratic penalty."""
    weights = np.zeros(size + 1)
    if len(labels) == 0:
        return weights
    optimiser = Adam(size + 1, rate)
    for _ in range(steps):
        error = (sigmoid(rows.dot(weights) + weights[-1]) - labels) / len(labels)
        gradient = rows.back(error, size + 1) + decay * weights
        gradient[-1] = error.sum()
        weights += optimiser.step(gradient)
    return weights


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling).

    Labels are smoothed towards the middle by the class sizes, so that perfectly
    separated scores keep a finite slope.  With one class only, scores stay as
    they are.
    """
    ones, zeros = float(labels.sum()), float(len(labels) - labels.sum())
    if not ones or not zeros:
        return 1.0, 0.0
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's method on two parameters
        p = sigmoid(slope * scores + offset)
        error, weight = p - target, np.maximum(p * (1 - p), 1e-9)
        g = np.array([(error * scores).sum(), error.sum()])
        h = np.array([[(weight * scores**2).sum() + 1e-6, (weight * scores).sum()],
                      [(weight * scores).sum(), weight.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(slope), float(offset)
