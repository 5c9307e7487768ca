"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are all windows of ten consecutive words of the benchmark items; an item of fewer words is
one shorter pattern. The search runs over hashed words, for all documents of a few megabytes at once:

* a shift table says for the two words that end a window how far the window can move on
  without skipping a pattern, so most positions are never looked at;
* where it can't move, the hash of the two words selects the patterns that end with them;
* these are compared with the document word by word.

Every document word inside an occurrence is hit. Texts are lower-cased (A-Z); words are runs of
digits, letters and characters beyond ASCII. Null texts have no words; items without words occur nowhere. An
item without an id marks words but isn't counted. Repeated items count once per id.

The benchmark is cut into parts of bounded size by item. Each part is sent to the executors
and searched in one pass over the documents, so a large benchmark means more passes, not more memory. What the later
passes find is put together by text, as ids may be missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.text import ALPHANUMERIC, chunks, split_words
from incidentscope.session import materialize
from incidentscope.sources.tables import read_table

WINDOW = 10
#: Characters of benchmark text searched for in one pass.
PART_CHARS = 2_000_000
_TABLE_BITS = 20
_PAIR = 0xA0761D6478BD642F


class Patterns(NamedTuple):
    """Patterns of one length: words, ends sorted by hash, items, and the shift table."""

    words: np.ndarray
    ends: np.ndarray
    item_first: np.ndarray
    items: np.ndarray
    shift: np.ndarray


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` (one or two) consecutive words, by the position of the last."""
    if size == 1:
        return words
    out = words.copy()
    out[1:] += words[:-1] * np.uint64(_PAIR)
    return out


def build_patterns(texts: pa.Array, ids: list[str | None]) -> list[Patterns]:
    """The search tables for all windows of the items, one for each length of pattern."""
    words = split_words(texts, ALPHANUMERIC)
    found: dict[int, dict[bytes, set[str]]] = {}
    for i, name in enumerate(ids):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        length = min(len(own), WINDOW)
        for k in range(len(own) - length + 1 if length else 0):
            found.setdefault(length, {}).setdefault(own[k:k + length].tobytes(), set()).update(
                [] if name is None else [name])
    out = []
    for length, windows in sorted(found.items()):
        block = min(2, length)
        table = np.frombuffer(b"".join(windows), dtype=np.uint64).reshape(-1, length)
        hashes = table.copy()
        if block == 2:
            hashes[:, 1:] += table[:, :-1] * np.uint64(_PAIR)
        order = np.argsort(hashes[:, -1], kind="stable")
        shift = np.full(1 << _TABLE_BITS, length - block + 1, dtype=np.int64)
        for k in range(block - 1, length):
            np.minimum.at(shift, (hashes[:, k] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), length - 1 - k)
        names = [sorted(x) for x in windows.values()]
        names = [names[i] for i in order]
        first = np.concatenate([[0], np.cumsum([len(x) for x in names])]).astype(np.int64)
        out.append(Patterns(table[order], hashes[order, -1], first, np.array([y for x in names for y in x], dtype=object),
                            shift))
    return out


def search(words: np.ndarray, first: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences within texts: the position of the first word, and the pattern.

    Every text is walked through by a cursor at the last word of the window, all cursors at once.
    Long texts get a cursor for each stretch of 512 words.
    """
    length = patterns.words.shape[1]
    blocks = _blocks(words, min(2, length))
    starts, ends = first[:-1] + length - 1, first[1:]
    counts = np.maximum(-(-(ends - starts) // 512), 0)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(starts, counts) + 512 * step
    stop = np.minimum(at + 512, np.repeat(ends, counts))
    slot = (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    shifts = patterns.shift
    places, which = [], []
    while len(at):
        move = shifts[slot[at]]
        here = at[move == 0]
        if len(here):
            low = np.searchsorted(patterns.ends, blocks[here], side="left")
            many = np.searchsorted(patterns.ends, blocks[here], side="right") - low
            place = np.repeat(here, many) - length + 1
            pattern = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            for k in range(length):
                same = words[place + k] == patterns.words[pattern, k]
                place, pattern = place[same], pattern[same]
            places.append(place)
            which.append(pattern)
        at = at + np.maximum(move, 1)
        open_ = at < stop
        at, stop = at[open_], stop[open_]
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(which)


def _searcher(build: Callable[[], list[Patterns]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = build()
        for batch in batches:
            for rows in chunks(batch):
                words = split_words(rows["text"], ALPHANUMERIC)
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                items: dict[int, set[str]] = {}
                for patterns in tables:
                    place, which = search(words.hashes, words.first, patterns)
                    np.add.at(change, place, 1)
                    np.add.at(change, place + patterns.words.shape[1], -1)
                    text = np.searchsorted(words.first, place, side="right") - 1
                    for i, p in set(zip(text.tolist(), which.tolist(), strict=True)):
                        items.setdefault(i, set()).update(
                            patterns.items[patterns.item_first[p]:patterns.item_first[p + 1]])
                hit = np.cumsum(change[:-1]) > 0
                spans = [np.flatnonzero(hit[a:b]) if hit[a:b].any() else []
                         for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(c for n, c in zip(rows.schema.names, rows.columns, strict=True) if n != "text"),
                     pa.array(np.diff(words.first)), pa.array([list(x) for x in spans], pa.list_(pa.int32())),
                     pa.array([sorted(items.get(i, ())) for i in range(rows.num_rows)], pa.list_(pa.string()))],
                    [*(n for n in rows.schema.names if n != "text"), "n_words", "hit_words", "items"])
    return run


def _parts(benchmark: DataFrame, part_chars: int) -> Iterator[Broadcast]:
    """The items' texts and ids, sent to the executors one part of about ``part_chars`` characters after the other."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // part_chars))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().toArrow()
        yield items.sparkSession.sparkContext.broadcast((chosen["text"].combine_chunks(), chosen["item_id"].to_pylist()))


def find_contamination(documents: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per document: ``doc_id, n_words, hit_words, items``.

    ``hit_words`` are the positions of words inside an occurrence, ``items`` the ids that occur, sorted as strings.
    """
    sent_parts = list(_parts(benchmark, part_chars))
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, n_words long, hit_words array<int>, items array<string>"
    if len(sent_parts) > 1:
        texts, schema = texts.withColumn("key", F.sha2("text", 256)), schema.replace("n_words", "key string, n_words")
    passes = [texts.mapInArrow(_searcher(lambda sent=sent: build_patterns(*sent.value)), schema) for sent in sent_parts]
    if len(passes) == 1:
        return passes[0]
    later = reduce(DataFrame.unionByName, (x.where(F.size("hit_words") > 0).select("key", "hit_words", "items") for x in passes[1:]))
    later = later.groupBy("key").agg(*(F.flatten(F.collect_set(c)).alias(f"later_{c}") for c in ("hit_words", "items")))
    return passes[0].join(later, "key", "left").select("doc_id", "n_words", *(
        F.when(F.col(f"later_{c}").isNull(), F.col(c)).otherwise(F.array_sort(F.array_union(c, f"later_{c}"))).alias(c)
        for c in ("hit_words", "items")))


def _cleaner(build: Callable[[], list[Patterns]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = build()
        for batch in batches:
            for rows in chunks(batch):
                words = split_words(rows["text"], ALPHANUMERIC)
                clean = np.ones(rows.num_rows, dtype=bool)
                for patterns in tables:
                    place, _ = search(words.hashes, words.first, patterns)
                    clean[np.searchsorted(words.first, place, side="right") - 1] = False
                yield rows.filter(pa.array(clean))
    return run


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """The documents in which no benchmark item occurs, judged row by row by their texts.

    Ids play no part, so they may be missing or repeated. Texts are dropped where they are searched and never shuffled. With several
    benchmark parts, what one part leaves is saved before the next is searched, so that no task holds two parts.
    """
    kept = documents
    for number, sent in enumerate(_parts(benchmark, part_chars)):
        if number:
            kept = materialize(kept)
        kept = kept.mapInArrow(_cleaner(lambda sent=sent: build_patterns(*sent.value)), documents.schema)
    return kept


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, hit words, items that occur and a digest of their ids."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))

