"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A document's features are the distinct n-grams of 4 to 6 bytes of its lower-cased text (A-Z), hashed to 22 bits. Each
is scaled by how much more frequent it is in toxic documents than in others (the log ratio of smoothed shares), and
a logistic regression weighs the scaled features. Training takes a bounded sample of labelled documents
and keeps the n-grams that tell the labels apart best; scoring reads every text whole.

Null and empty texts have no features and get the base rate. Without training documents of both
labels every score is the share of toxic labels, or 0.5 without labels. Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.learning import fit_logistic, held_out, labelled_sample, sigmoid
from incidentscope.llm.text import _LOWER, chunks, text_bytes
from incidentscope.sources.tables import read_table

#: Training documents of each label at most.
SAMPLE = 4000
#: Features kept at most.
FEATURES = 2000
THRESHOLD = 0.5
SIZES = (4, 5, 6)
BITS = 22


class Model(NamedTuple):
    """Weights by hashed n-gram (0 for those not kept), and the intercept."""

    weights: np.ndarray
    intercept: float


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the hashed n-gram that begins at each byte, and whether it lies in one text."""
    data, starts = text_bytes(texts)
    value = _LOWER[data].astype(np.uint32)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    rolled = value.copy()
    for size in range(2, SIZES[-1] + 1):
        if len(value) < size:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + value[size - 1:]
        if size in SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(size)
            yield (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS), text[:-size + 1] == text[size - 1:]


def _present(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and wanted n-gram."""
    data, starts = text_bytes(texts)
    pairs = [np.zeros(0, dtype=np.int64)]
    for grams, whole in _ngrams(texts):
        at = np.flatnonzero(wanted[grams] & whole)
        pairs.append(((np.searchsorted(starts, at, side="right") - 1) << BITS) | grams[at])
    found = np.unique(np.concatenate(pairs))
    return found >> BITS, found & ((1 << BITS) - 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label each n-gram occurs."""
    every = np.ones(1 << BITS, dtype=bool)
    for batch in batches:
        for rows in chunks(batch):
            text, gram = _present(rows["text"], every)
            toxic = rows["label"].to_numpy(zero_copy_only=False)[text] == 1
            grams, place = np.unique(gram, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(np.bincount(place, toxic, len(grams)).astype(np.int64)),
                 pa.array(np.bincount(place, ~toxic, len(grams)).astype(np.int64))], ["gram", "toxic", "clean"])


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded sample of the labelled documents that aren't held out."""
    sample, odds = labelled_sample(documents, labels, "toxic", SAMPLE)
    sizes = {int(r[0]): r[1] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(1 << BITS, dtype=np.float32), odds)
    ratio = (F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2)))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = (sample.mapInArrow(_counts, "gram long, toxic long, clean long").groupBy("gram")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .select("gram", ratio.alias("ratio"), F.abs(ratio / spread).alias("strength"))
            .orderBy(F.desc("strength"), "gram").limit(FEATURES).toPandas())
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[best["gram"]] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                text, gram = _present(rows["text"], wanted)
                own = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["label"].cast(pa.int32()), pa.ListArray.from_arrays(pa.array(own), pa.array(gram))],
                    ["label", "grams"])

    found = sample.mapInArrow(features, "label int, grams array<long>").toArrow()
    grams = found["grams"].combine_chunks()
    row = np.repeat(np.arange(len(grams)), np.diff(grams.offsets.to_numpy()))
    column = np.zeros(1 << BITS, dtype=np.int64)
    column[best["gram"]] = np.arange(len(best))
    x = np.zeros((len(grams), len(best)), dtype=np.float32)
    x[row, column[grams.flatten().to_numpy()]] = best["ratio"].to_numpy()[column[grams.flatten().to_numpy()]]
    fitted = fit_logistic(x, found["label"].to_numpy(), 1e-4, odds)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[best["gram"]] = fitted[:-1] * best["ratio"]
    return Model(weights, float(fitted[-1]))


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: how likely each document is toxic, from 0 to 1."""
    kept = np.flatnonzero(model.weights)
    values, intercept = model.weights[kept], model.intercept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, dtype=np.float32)
        weights[kept] = values
        wanted = weights != 0
        for batch in batches:
            for rows in chunks(batch):
                text, gram = _present(rows["text"], wanted)
                score = sigmoid(np.bincount(text, weights[gram], rows.num_rows) + intercept)
                yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
