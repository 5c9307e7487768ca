"""Labelled samples for training, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str, folds: int = FOLDS) -> Column:
    """Which of ``folds`` parts a document lies in, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def held_out(doc_id: str, folds: int = FOLDS) -> Column:
    """Whether a document is kept out of training: part 0. A document without an id isn't."""
    return F.coalesce(fold(doc_id, folds) == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, float]:
    """``(doc_id, text, label)`` of at most ``most`` training documents of each label 0 and 1, and the log odds of 1.

    Held-out documents and documents whose labels disagree are left out. Documents are picked by a hash of their id,
    so the sample doesn't depend on the order of rows. The log odds are those of all training labels.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("doc_id", "label"))
    counts = {int(r[0]): r[1] for r in known.groupBy("label").count().collect()}
    odds = float(np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)))
    order = F.xxhash64("doc_id")
    picked = (known.where("label = 0").orderBy(order, "doc_id").limit(most)
              .unionByName(known.where("label = 1").orderBy(order, "doc_id").limit(most)))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), odds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def adam(gradient, start: np.ndarray, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Follow ``gradient(weights)`` downhill with the Adam rule."""
    w = start.astype(np.float64).copy()
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        g = gradient(w)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, odds: float) -> np.ndarray:
    """Weights and, last, the intercept; both labels weigh the same, then the intercept is moved to ``odds``."""
    x = np.asarray(x, dtype=np.float32)
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))

    def gradient(w: np.ndarray) -> np.ndarray:
        off = weight * (sigmoid(x @ w[:-1].astype(np.float32) + w[-1]) - y)
        return np.append(off.astype(np.float32) @ x + penalty * w[:-1], off.sum())

    w = adam(gradient, np.zeros(x.shape[1] + 1))
    w[-1] += odds
    return w
