"""Near-duplicate documents: MinHash signatures joined within a Hamming distance.

Two documents are linked when their sets of five-word shingles overlap by at
least 75 % (Jaccard). The work goes from cheap to exact:

1. Every text becomes a set of hashed shingles and a signature of MinHash
   symbols. Documents with equal sets are one class from here on, so a text
   copied a million times is compared once.
2. Multi-index Hamming join: 36 symbols of 16 bits are split into 9 chunks of 4. Two
   signatures that differ in at most 17 symbols must, by the pigeonhole principle, have
   a chunk with at most one error. Leaving out each symbol of a chunk in turn
   enumerates these errors, so such pairs meet under one of 36 exact keys.
   At a similarity of just 0.75 a pair misses all keys about six times in a million.
3. Pairs that meet are compared by 128 further two-bit symbols. Those within reach
   form candidate groups.
4. Within candidate groups the full shingle sets decide. A heavy group is cut into
   blocks, and all its sets are first compared with a few pivots. Sets similar to one pivot are connected already,
   and by the triangle inequality a set far from the pivot is similar to none of them, so only
   what lies between is compared further. The work for many versions of one text grows with their number, not its square.

Texts are lower-cased (A-Z); words are separated by space, \\t, \\n, \\v, \\f and \\r. A text of
one to four words is one shingle. Null, empty or blank texts have no shingles, link with nothing and
stay. Rows that share a ``doc_id`` are handled by their texts; rows without one keep a null component
unless a copy has an id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.llm.graph import (
    connected_components,
    in_block_pairs,
    smallest_reachable,
    whole_groups,
    with_blocks,
)
from incidentscope.llm.text import SPACED, by_chunk, mix, power, split_words
from incidentscope.session import materialize
from incidentscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

CHUNKS, CHUNK_SYMBOLS = 9, 4
SKETCH_SYMBOLS = 128
#: Two-bit symbols differ in 24 of 128 places on average at a similarity of 0.75; 45 is 4.8 deviations more.
SKETCH_DISTANCE = 45
#: A key with more classes than this links them all without comparing sketches.
KEY_ROWS = 2000
#: Weight of a block of a candidate group: shingles, and 2000 for each document.
BLOCK_WEIGHT = 3_000_000
#: How many sets of a heavy candidate group all others are compared with first.
PIVOTS = 16

_JOIN = 0xD6E8FEB86659FD93
_rng = np.random.default_rng(20110101)
_MULTIPLY = _rng.integers(1, 1 << 32, SKETCH_SYMBOLS, dtype=np.uint32) | np.uint32(1)
_ADD = _rng.integers(0, 1 << 32, SKETCH_SYMBOLS, dtype=np.uint32)

_FEATURES = "doc_id long, version long, n_shingles long, shape long, keys array<long>, s0 long, s1 long, s2 long, s3 long"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, sorted within each text, and where each text's begin."""
    words = split_words(texts, SPACED)
    counts = np.diff(words.first)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    length = np.repeat(np.minimum(counts, SHINGLE_WORDS), sizes)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    factors = power(_JOIN, SHINGLE_WORDS + 1)
    shingles = length.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += np.where(k < length, padded[at + k], np.uint64(0)) * factors[k + 1]
    shingles = mix(shingles)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def _set_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set, from the sum of its mixed members."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(_JOIN)))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _signatures(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys and sketches of sets that aren't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((SKETCH_SYMBOLS, len(first) - 1), dtype=np.uint64)
    buffer = np.empty_like(low)
    for i in range(SKETCH_SYMBOLS):
        np.multiply(low, _MULTIPLY[i], out=buffer)
        np.add(buffer, _ADD[i], out=buffer)
        least[i] = np.minimum.reduceat(buffer, first[:-1])
    least = mix(least + np.arange(SKETCH_SYMBOLS, dtype=np.uint64)[:, None] * np.uint64(1 << 40))
    symbols = least & np.uint64(0xFFFF)
    keys = np.empty((len(first) - 1, CHUNKS * CHUNK_SYMBOLS), dtype=np.uint64)
    for i in range(CHUNKS * CHUNK_SYMBOLS):
        chunk = i - i % CHUNK_SYMBOLS
        key = np.full(len(first) - 1, i, dtype=np.uint64)
        for j in range(chunk, chunk + CHUNK_SYMBOLS):
            if j != i:
                key = (key << np.uint64(16)) | symbols[j]
        keys[:, i] = key
    bits = (least >> np.uint64(20)) & np.uint64(3)
    shift = np.arange(32, dtype=np.uint64)[:, None] * np.uint64(2)
    sketch = np.stack([np.bitwise_or.reduce(bits[k:k + 32] << shift, axis=0) for k in range(0, SKETCH_SYMBOLS, 32)])
    return keys, sketch


def _features(rows: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = shingle_sets(rows["text"])
    full = np.flatnonzero(np.diff(first))
    n = rows.num_rows
    empty = np.ones(n, dtype=bool)
    empty[full] = False
    per_key = CHUNKS * CHUNK_SYMBOLS
    keys, sketch = np.empty((0, per_key), dtype=np.uint64), np.zeros((4, n), dtype=np.uint64)
    if len(full):
        keys, sketch[:, full] = _signatures(shingles, np.append(first[full], first[-1]))
    lists = np.concatenate([[0], np.cumsum(np.where(empty, 0, per_key))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].cast(pa.int64()), rows["version"], pa.array(np.diff(first)), pa.array(_set_hashes(shingles, first), mask=empty),
         pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel().view(np.int64))),
         *(pa.array(x.view(np.int64)) for x in sketch)],
        ["doc_id", "version", "n_shingles", "shape", "keys", "s0", "s1", "s2", "s3"])


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect classes whose sketches are within reach under one key."""
    for rows, first, piece in whole_groups(batches, ["key"], KEY_ROWS):
        sizes = np.diff(first)
        if sizes.max() < 2:
            continue
        keep = np.repeat((sizes > 1), sizes)
        end = np.repeat(first[1:], sizes)
        start = np.repeat(first[:-1], sizes)
        shape = rows["shape"].to_numpy()
        sketch = [rows[f"s{k}"].to_numpy().view(np.uint64) for k in range(4)]
        large = np.repeat(piece | (sizes > KEY_ROWS), sizes)
        here = np.flatnonzero(keep & large)
        a, b = [start[here]], [here]
        here, step = np.flatnonzero(keep & ~large), 1
        while len(here := here[here + step < end[here]]):
            apart = np.zeros(len(here), dtype=np.uint8)
            for s in sketch:
                x = s[here] ^ s[here + step]
                apart += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555))
            close = here[apart <= SKETCH_DISTANCE]
            a.append(close)
            b.append(close + step)
            step += 1
        root = smallest_reachable(len(shape), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(shape)))
        yield pa.RecordBatch.from_arrays([pa.array(shape[linked]), pa.array(shape[root[linked]])], ["a", "b"])


def _sets_of_class(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The shingle sets of rows whose text is that of their class."""
    shingles, first = shingle_sets(rows["text"])
    same = pa.array(_set_hashes(shingles, first) == rows["shape"].to_numpy())
    sets = pa.Array.from_buffers(pa.large_binary(), rows.num_rows,
                                 [None, pa.py_buffer(first.astype(np.int64) * 8), pa.py_buffer(shingles)])
    kept = [rows[c] for c in ("root", "shape", "blocks", "block")]
    return pa.RecordBatch.from_arrays([*kept, sets.cast(pa.binary())],
                                      ["root", "shape", "blocks", "block", "shingles"]).filter(same)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        out += member @ member.T
    return out


def _shared_and_union(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many members each two packed sets share, and how many they have together."""
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in blobs]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    both = overlaps(sets).astype(np.float64)
    return both, sizes[:, None] + sizes - both


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each block with one another and with their group's pivots, which come first.

    ``link`` connects similar sets. ``home`` is the first pivot similar to a set, or ``PIVOTS`` if none is; ``near`` are the
    pivots before it to whose sets this one may still be similar. Both are null for the pivots' extra rows.
    """
    for rows, first, _ in whole_groups(batches, ["root", "block"]):
        shape, pivot = rows["shape"].to_numpy(), rows["pivot"].to_numpy()
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            both, union = _shared_and_union(rows["shingles"].slice(start, end - start))
            a, b = np.nonzero(np.triu(100 * both >= SIMILAR_PERCENT * union, 1))
            link = shape[start + smallest_reachable(end - start, a, b)]
            own = pivot[start:end] == PIVOTS
            numbers, column = np.unique(pivot[start:end][~own], return_index=True)
            both, union = both[:, column], union[:, column]
            home = np.full(end - start, PIVOTS, dtype=np.int32)
            for number in numbers[::-1]:
                home[100 * both[:, number] >= SIMILAR_PERCENT * union[:, number]] = number
            within = (100 * both >= (2 * SIMILAR_PERCENT - 100) * union) & (numbers < home[:, None])
            near = [np.flatnonzero(x) if o else None for x, o in zip(within, own, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows["root"].slice(start, end - start).combine_chunks(), pa.array(shape[start:end]), pa.array(link),
                 pa.array(home, mask=~own), pa.array(near, pa.list_(pa.int32()))],
                ["root", "shape", "link", "home", "near"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is similar by the full shingle sets."""
    for rows, first, _ in whole_groups(batches, ["root", "home", "low", "high"]):
        shape = rows["shape"].to_numpy()
        links: list[np.ndarray] = []
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start < 2:
                continue
            both, union = _shared_and_union(rows["shingles"].slice(start, end - start))
            root = smallest_reachable(end - start, *np.nonzero(np.triu(100 * both >= SIMILAR_PERCENT * union, 1)))
            linked = np.flatnonzero(root != np.arange(end - start))
            links.append(np.stack([shape[start + linked], shape[start + root[linked]]]))
        if links:
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _place(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of heavy groups after a comparison with their block and the group's pivots."""
    drawn = Window.partitionBy("root").orderBy(F.xxhash64("shape"), "shape")
    pivots = (members.select("root", "shape", "blocks", F.row_number().over(drawn).alias("number"))
              .where(F.col("number") <= PIVOTS)
              .select("shape", (F.col("number") - 1).alias("pivot"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")))
    columns = ["root", "block", "pivot", "shape", "shingles"]
    dealt = (sets.withColumn("pivot", F.lit(PIVOTS)).select(columns)
             .unionByName(sets.drop("block").join(pivots, "shape").select(columns)))
    return (dealt.repartition("root", "block").sortWithinPartitions("root", "block", "pivot")
            .mapInArrow(_placed, "root long, shape long, link long, home int, near array<int>"))


def _still_open(placed: DataFrame, weight: int) -> DataFrame:
    """Deal sets that may have links not found yet to groups of bounded weight: ``root, home, low, high, shape``.

    Sets without a similar pivot meet one another, and the sets near a pivot meet those at home there.
    """
    columns = ["root", "home", "low", "high", "shape"]
    alone = in_block_pairs(with_blocks(placed.where(F.col("home") == PIVOTS), "root", "shape", weight, "weight"))
    guests = placed.select("root", "shape", "weight", F.explode("near").alias("home"))

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("root", "home").agg(F.ceil(F.sum("weight") / weight).cast("int").alias(name))

    met = count_blocks(placed, "rows").join(count_blocks(guests, "columns"), ["root", "home"])
    at_home = (placed.join(met, ["root", "home"]).withColumn("low", F.expr("cast(pmod(xxhash64(shape), rows) as int)"))
               .withColumn("high", F.explode(F.expr("sequence(0, columns - 1)"))))
    guests = (guests.join(met, ["root", "home"]).withColumn("high", F.expr("cast(pmod(xxhash64(shape), columns) as int)"))
              .withColumn("low", F.explode(F.expr("sequence(0, rows - 1)"))))
    return alone.select(columns).unionByName(at_home.select(columns)).unionByName(guests.select(columns))


def _similar(members: DataFrame, texts: DataFrame, weight: int) -> DataFrame:
    """Links ``(a, b)`` that connect the members of candidate groups by their full shingle sets."""
    members = materialize(with_blocks(members, "root", "shape", weight, "n_shingles + 2000"))
    sets = (texts.join(members.select("root", "shape", "blocks", "block", F.col("first_id").alias("doc_id")), "doc_id")
            .mapInArrow(by_chunk(_sets_of_class), "root long, shape long, blocks int, block int, shingles binary"))
    heavy = members.where("blocks > 1")
    some_heavy = not heavy.isEmpty()
    if some_heavy:
        sets = materialize(sets)
    groups = (sets.where("blocks = 1")
              .select("root", F.lit(0).alias("home"), F.lit(0).alias("low"), F.lit(0).alias("high"), "shape", "shingles"))
    if some_heavy:
        placed = materialize(_place(heavy, sets.where("blocks > 1")))
        known = (placed.where("home is not null").drop("link")
                 .join(heavy.select("shape", F.expr("n_shingles + 2000").alias("weight")), "shape"))
        groups = groups.unionByName(_still_open(known, weight).join(sets.select("shape", "shingles"), "shape"))
    keys = ["root", "home", "low", "high"]
    links = groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_confirmed, "a long, b long")
    return links.unionByName(placed.select(F.col("shape").alias("a"), F.col("link").alias("b"))) if some_heavy else links


def _components(documents: DataFrame, block_weight: int) -> DataFrame:
    """The rows of ``near_duplicates`` with ``version``, a hash of the text, and ``root``, which tells components apart."""
    texts = documents.select("doc_id", "text")
    features = materialize(texts.withColumn("version", F.xxhash64("text")).mapInArrow(by_chunk(_features), _FEATURES))
    classes = (features.where("shape is not null").groupBy("shape")
               .agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
                    F.any_value(F.struct("keys", "s0", "s1", "s2", "s3")).alias("signature")))
    keyed = classes.select(F.explode("signature.keys").alias("key"), "shape",
                           *(F.col(f"signature.s{k}") for k in range(4)))
    near = (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_near_signatures, "a long, b long"))
    groups = connected_components(near)
    members = classes.drop("signature").join(groups, F.col("shape") == F.col("node")).drop("node")
    linked = connected_components(_similar(members, texts, block_weight))
    first_ids = features.groupBy("shape").agg(F.min("doc_id").alias("first_id"))
    named = (first_ids.join(linked, F.col("shape") == F.col("node"), "left")
             .select("shape", "first_id", F.coalesce("root", "shape").alias("root")))
    smallest = named.join(linked.select("root").distinct(), "root").groupBy("root").agg(
        F.min("first_id").alias("least_id"))
    named = named.join(smallest, "root", "left").select(
        F.col("shape").alias("class"), "root", F.coalesce("least_id", "first_id").alias("component_id"))
    return (features.select("doc_id", "version", "n_shingles", "shape")
            .join(named.where("class is not null"), F.col("shape") == F.col("class"), "left")
            .select("doc_id", "version", "root", "n_shingles",
                    F.when(F.col("shape").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(documents: DataFrame, block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links; ``kept`` marks that document.
    ``block_weight`` bounds what one comparison of full sets holds in memory, not the result.
    """
    return _components(documents, block_weight).drop("version", "root")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest ``doc_id``, once.

    Unrelated texts that share an id all stay, as do documents without an id.
    """
    kept = (_components(documents, BLOCK_WEIGHT).where("kept and doc_id is not null")
            .groupBy(F.col("doc_id").alias("kept_id"), "root").agg(F.min("version").alias("kept_version")).drop("root"))
    known = (documents.where("doc_id is not null")
             .join(kept, (documents["doc_id"] == kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_version"]), "left_semi")
             .dropDuplicates(["doc_id", "text"]))
    return known.unionByName(documents.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
