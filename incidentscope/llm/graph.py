"""Groups of linked items: connected components, and groups of rows worked on together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the smallest node reachable.

    Each round points every node's neighbours at the smallest node it knows, first
    the larger neighbours, then the smaller ones, until nothing changes. Rounds grow with the
    logarithm of a group's width. All steps are joins and minima, so a node with very
    many links is pre-aggregated and its join can be split.
    """
    edges = materialize(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())


def with_blocks(rows: DataFrame, key: str, unit: str, most: int, weight: str = "1") -> DataFrame:
    """Add ``blocks``, how many blocks the rows of a key need, and ``block``, where a row lies.

    A block weighs about ``most`` (the sum of ``weight``). Rows of a key that weigh less are one block.
    """
    heavy = (rows.groupBy(key).agg(F.sum(F.expr(weight)).alias("weight")).where(F.col("weight") > most)
             .select(F.col(key).alias("heavy"), F.ceil(F.col("weight") / most).cast("int").alias("blocks")))
    return (rows.join(heavy, F.col(key) == F.col("heavy"), "left").drop("heavy")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(unit), "blocks").cast("int")))


def in_block_pairs(rows: DataFrame) -> DataFrame:
    """Deal rows so that any two rows of a key meet in the group of their blocks, ``low`` and ``high``."""
    return (rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("low", F.least("block", "other").cast("int"))
            .withColumn("high", F.greatest("block", "other").cast("int"))
            .drop("blocks", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str],
                 most: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Tables that hold whole groups of equal ``keys``, and where each group starts (one more: the end).

    The rows come sorted by ``keys``, so only the last group of a batch waits for the next one.
    A group that goes on past ``most`` rows comes in pieces, marked true, that all begin with its first row.
    """
    kept: list[pa.RecordBatch] = []
    piece = False
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = _changes(batch, keys)
        if kept and _same(kept[-1], batch, keys):
            if not len(changes):
                kept.append(batch)
                if most and sum(x.num_rows for x in kept) > most:
                    whole, piece = pa.Table.from_batches(kept), True
                    yield whole, np.array([0, whole.num_rows]), True
                    kept = [kept[0].slice(0, 1)]
                continue
            cut = int(changes[0])
        else:
            cut = 0
        if kept:
            whole = pa.Table.from_batches([*kept, batch.slice(0, cut)])
            yield whole, _bounds(whole, keys), piece
            piece = False
        last = int(changes[-1]) if len(changes) else 0
        if last > cut:
            whole = pa.Table.from_batches([batch.slice(cut, last - cut)])
            yield whole, _bounds(whole, keys), False
        kept = [batch.slice(last)]
    if kept:
        whole = pa.Table.from_batches(kept)
        yield whole, _bounds(whole, keys), piece


def _changes(rows: pa.RecordBatch | pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = rows[key].to_numpy() if isinstance(rows, pa.Table) else rows[key].to_numpy(zero_copy_only=False)
        new |= values[1:] != values[:-1]
    return np.flatnonzero(new) + 1


def _bounds(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    return np.concatenate([[0], _changes(rows, keys), [rows.num_rows]]).astype(np.int64)


def _same(before: pa.RecordBatch, after: pa.RecordBatch, keys: Sequence[str]) -> bool:
    return all(before[k][before.num_rows - 1].as_py() == after[k][0].as_py() for k in keys)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n - 1 with links a[i] - b[i]: the smallest item that each can reach."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            break
        root = new
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
