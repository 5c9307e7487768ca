"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Vectors are compared only within their label. Each of 24 tables cuts space by 16 random
hyperplanes; vectors on the same side of all of them meet. At a cosine of 0.98 two vectors differ by
one hyperplane in sixteen, and miss each other in every table about four times in 100,000. What
meets is decided by the exact cosine in double precision, so nothing below the threshold is linked.

Equal vectors of a label are one class with a weight, compared once. A pair counts only in the first
table where it meets, so links are counted, never listed. A cell with very many classes is cut into
blocks, and each pair of blocks is compared on its own.

A vector links with nothing if it is null or empty, is all zeros, holds a null or a value that isn't finite, or
has no label. Vectors of different lengths are never linked. Rows that share a ``vec_id`` count as rows of
their own. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.graph import (
    connected_components,
    in_block_pairs,
    smallest_reachable,
    whole_groups,
    with_blocks,
)
from incidentscope.session import materialize
from incidentscope.sources.tables import read_table

SIMILAR = 0.98
TABLES, PLANES = 24, 16
BLOCK_ROWS = 2000

_ONE = b"\0"


def _cells(vectors: np.ndarray) -> np.ndarray:
    """The cell of each vector in each table."""
    planes = np.random.default_rng([20110102, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * PLANES))
    sides = (vectors @ planes > 0).reshape(len(vectors), TABLES, PLANES)
    return (sides << np.arange(PLANES)).sum(axis=2).astype(np.uint16)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the vector as packed doubles and its cells; both are null for a vector that links with nothing."""
    for rows in batches:
        lists = rows["embedding"].cast(pa.list_(pa.float64()))
        flat, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        values = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        labelled = rows["label"].is_valid().to_numpy(zero_copy_only=False)
        packed: list[bytes | None] = [None] * rows.num_rows
        cells: list[bytes | None] = [None] * rows.num_rows
        for size in np.unique(sizes[labelled & (sizes > 0)]):
            at = np.flatnonzero(labelled & (sizes == size))
            vectors = values[first[at][:, None] + np.arange(size)] + 0.0
            good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            at, vectors = at[good], vectors[good]
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
            for i, vector, cell in zip(at, vectors, _cells(unit), strict=True):
                packed[i], cells[i] = vector.tobytes(), cell.tobytes()
        yield pa.RecordBatch.from_arrays(
            [rows["vec_id"].cast(pa.int64()), rows["label"].cast(pa.string()), pa.array(packed, pa.binary()),
             pa.array(cells, pa.binary())], ["vec_id", "label", "vector", "cells"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class of a group: how many vectors it links with here first, and one class it connects to."""
    for rows, first, _ in whole_groups(batches, ["cell", "low", "high"]):
        nodes, weights, block = (rows[c].to_numpy() for c in ("class", "weight", "block"))
        table = rows["table"].to_numpy()
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a < 2:
                continue
            packed = rows["vector"].slice(a, b - a).to_pylist()
            lengths = np.array([len(x) for x in packed])
            if (lengths != lengths[0]).any():
                raise ValueError("one cell holds vectors of different lengths")
            vectors = np.frombuffer(b"".join(packed)).reshape(b - a, -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            near = np.triu(vectors @ vectors.T >= SIMILAR, 1)
            here = block[a:b]
            if rows["low"][a].as_py() != rows["high"][a].as_py():
                near &= here[:, None] != here
            i, j = np.nonzero(near)
            cells = np.frombuffer(b"".join(rows["cells"].slice(a, b - a).to_pylist()), np.uint16).reshape(b - a, -1)
            before = table[a]
            new = np.ones(len(i), dtype=bool)
            for t in range(before):
                new &= cells[i, t] != cells[j, t]
            i, j = i[new], j[new]
            if not len(i):
                continue
            w = weights[a:b].astype(np.float64)
            links = np.bincount(i, w[j], b - a) + np.bincount(j, w[i], b - a)
            root = smallest_reachable(b - a, i, j)
            out = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[a + out]), pa.array(nodes[a + root[out]]), pa.array(links[out].astype(np.int64))],
                ["a", "b", "links"])


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks that vector.
    """
    hashed = (embeddings.select("vec_id", "label", "embedding")
              .mapInArrow(_hashed, "vec_id long, label string, vector binary, cells binary")
              .withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))))
    hashed = materialize(hashed)
    classes = (hashed.where("class is not null").groupBy("class")
               .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.any_value("label").alias("label"),
                    F.any_value("vector").alias("vector"), F.any_value("cells").alias("cells")))
    classes = materialize(classes)
    met = (classes.drop("first_id").withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))))
           .withColumn("cell", F.xxhash64("label", F.length("vector"), "table",
                                          F.expr("substring(cells, 2 * table + 1, 2)"))).drop("label"))
    met = in_block_pairs(with_blocks(met, "cell", "class", BLOCK_ROWS))
    links = materialize(met.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                        .mapInArrow(_linked, "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b"))
    named = (classes.select("class", "weight", "first_id")
             .join(roots, F.col("class") == F.col("node"), "left").drop("node"))
    smallest = named.where("root is not null").groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = (named.join(smallest, "root", "left").join(counts, "class", "left")
             .select("class", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("least_id", "first_id").alias("component_id")))
    return (hashed.select("vec_id", "class").join(named, "class", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``embeddings``."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
