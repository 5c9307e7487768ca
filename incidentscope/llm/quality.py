"""Document quality: a linear-chain conditional random field over the lines of a text.

Every line is labelled good or bad. What speaks for a label are the line's own features (length, shares of capitals,
digits and symbols, word length, repetition) and those of its two neighbours; how often labels
follow each other is learnt too. Forward-backward gives each line's probability of being good, and the
mean over lines, weighted by length, is the document's raw quality. A logistic curve turns it into a probability.

Training takes a bounded sample of labelled documents, whose lines inherit the document's label. Scoring reads every
text whole. Null and empty texts have one empty line. Without training documents of both labels every score is
the share of good labels, or 0.5 without labels. Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.learning import adam, fit_logistic, held_out, labelled_sample, sigmoid
from incidentscope.llm.text import SPACED, chunks, find_spans, hash_spans, text_bytes
from incidentscope.sources.tables import read_table

#: Training documents of each label at most.
SAMPLE = 2000
#: Documents with more lines than this are left out of the sample, which the driver holds; all others are used whole.
SAMPLE_LINES = 20_000
THRESHOLD = 0.3

_OWN = 11
FEATURES = 3 * _OWN + 1

_UPPER, _DIGIT, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = True
_SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = True


class Model(NamedTuple):
    """Weights of a good line's features, scores of [before, after] labels, and the final curve."""

    weights: np.ndarray
    follow: np.ndarray
    curve: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and each text's first line."""
    data, starts = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(starts, breaks, side="right") - 1
    first = np.searchsorted(owner, np.arange(len(starts))) + np.arange(len(starts))
    a = np.empty(first[-1], dtype=np.int64)
    b = np.empty(first[-1], dtype=np.int64)
    place = np.arange(len(breaks)) + owner
    a[first[:-1]] = starts[:-1]
    a[place + 1] = breaks + 1
    b[first[1:] - 1] = starts[1:]
    b[place] = breaks
    length = (b - a).astype(np.float64)
    share = np.maximum(length, 1)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[b] - sums[a]).astype(np.float64)

    word_a, word_b, _ = find_spans(SPACED[data], starts)
    begins, ends = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    begins[word_a] = ends[word_b - 1] = True
    words = np.maximum(total(begins), 1)
    odd_end = total(ends & (_SYMBOL[data] | (data == 33)))
    word_hashes = hash_spans(data, word_a, word_b)
    again = np.zeros(len(data), dtype=bool)
    again[word_a[1:][word_hashes[1:] == word_hashes[:-1]]] = True
    hashes = hash_spans(data, a, b)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keyed = hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, inverse, count = np.unique(keyed, return_inverse=True, return_counts=True)
    own = np.stack([
        np.log1p(length) / 8, total(_UPPER[data]) / share, total(_DIGIT[data]) / share, 4 * total(_SYMBOL[data]) / share,
        odd_end / words, np.minimum(length / words / 10, 3), (length == 0).astype(float),
        (count[inverse] > 1) & (length > 0), 4 * total(data == 33) / share, np.minimum(words / 5, 1),
        total(again) / words], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), length, first


def _steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each line number: the texts that have it, and the line."""
    texts, k = np.arange(len(first) - 1), 0
    while len(texts := texts[first[texts] + k < first[texts + 1]]):
        yield texts, first[texts] + k
        k += 1


def good_lines(emit: np.ndarray, follow: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each line's probability of being good, and expected label pairs."""
    local = np.stack([np.ones_like(emit), np.exp(np.clip(emit, -30, 30))], axis=1)
    local /= local.sum(axis=1, keepdims=True)
    move = np.exp(follow)
    ahead, back = np.empty_like(local), np.ones_like(local)
    steps = list(_steps(first))
    for k, (_, line) in enumerate(steps):
        now = local[line] if k == 0 else local[line] * (ahead[line - 1] @ move)
        ahead[line] = now / now.sum(axis=1, keepdims=True)
    for texts, line in reversed(steps):
        line = line[line + 1 < first[texts + 1]]
        now = (local[line + 1] * back[line + 1]) @ move.T
        back[line] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    line = np.flatnonzero(inner)
    pairs = ahead[line, :, None] * move * (local[line + 1] * back[line + 1])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs


def _raw(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log odds of the mean over lines, weighted by length."""
    weight = length + 1
    mean = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def _line_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch):
            x, length, first = line_features(rows["text"])
            spans = list(zip(first[:-1], first[1:], strict=True))
            table = pa.RecordBatch.from_arrays(
                [rows["doc_id"].cast(pa.int64()), rows["label"].cast(pa.int32()), pa.array([x[a:b].tobytes() for a, b in spans]),
                 pa.array([length[a:b].tobytes() for a, b in spans])], ["doc_id", "label", "features", "lengths"])
            yield table.filter(pa.array(np.diff(first) <= SAMPLE_LINES))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded sample of the labelled documents that aren't held out."""
    sample, odds = labelled_sample(documents, labels, "quality", SAMPLE)
    table = (sample.mapInArrow(_line_table, "doc_id long, label int, features binary, lengths binary")
             .toPandas().sort_values("doc_id"))
    y = table["label"].to_numpy()
    if len(set(y)) < 2:
        return Model(np.zeros(FEATURES), np.zeros((2, 2)), np.array([0.0, odds]))
    x = np.frombuffer(b"".join(table["features"])).reshape(-1, FEATURES)
    length = np.frombuffer(b"".join(table["lengths"]))
    first = np.concatenate([[0], np.cumsum([len(b) // 8 for b in table["lengths"]])]).astype(np.int64)
    lines = np.diff(first)
    label = np.repeat(y, lines)
    weight = np.repeat(np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()) / lines, lines)
    inner = np.ones(len(label), dtype=bool)
    inner[first[1:] - 1] = False
    line = np.flatnonzero(inner)
    seen = np.zeros((len(line), 2, 2))
    seen[np.arange(len(line)), label[line], label[line + 1]] = 1

    def gradient(w: np.ndarray) -> np.ndarray:
        good, pairs = good_lines(x @ w[:-4], w[-4:].reshape(2, 2), first)
        slope = x.T @ (weight * (good - label)) + 1e-4 * w[:-4]
        return np.append(slope, ((pairs - seen) * weight[line, None, None]).sum(axis=0).ravel() + 1e-2 * w[-4:])

    w = adam(gradient, np.zeros(FEATURES + 4), steps=150, rate=0.1)
    good, _ = good_lines(x @ w[:-4], w[-4:].reshape(2, 2), first)
    curve = fit_logistic(_raw(good, length, first)[:, None], y, 1e-4, odds)
    return Model(w[:-4], w[-4:].reshape(2, 2), curve)


def quality_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """How likely each text is good, from 0 to 1."""
    x, length, first = line_features(texts)
    good, _ = good_lines(x @ model.weights, model.follow, first)
    return sigmoid(_raw(good, length, first) * model.curve[0] + model.curve[1])


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: how likely each document is good, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(quality_scores(rows["text"], model))],
                                                 ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels``."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected, learnt from labelled ``training`` documents; rows are kept as they are."""
    model = train(training, labels)
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                yield rows.filter(pa.array(quality_scores(rows["text"], model) >= THRESHOLD)).select(names)

    return documents.mapInArrow(run, documents.schema)
