"""Best-fit packing: whole documents put together into as few training sequences as possible.

A document becomes the ids of a vocabulary of lower-case words and one final separator. Only documents
longer than a sequence are cut, into full pieces and a rest. Pieces go, longest first, into the fullest
sequence that still has room for them.

Which sequence a piece gets depends on its length alone, so the plan is made from how often each length occurs:
one number per length, however many documents there are. Sequences with equal room are handled together; a
segment tree over the possible remaining capacities finds the tightest one that is open. The result is the one that placing
piece after piece gives. Pieces of one length are then numbered across all tasks, and the plan says where each number
goes. The plan has no more rows than sequences of a capacity can differ in, so it is broadcast.

A null or empty text is its separator alone. Repeated rows, and rows without an id, are packed one by one. An
empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentscope.llm.text import chunks, hash_spans, text_bytes
from incidentscope.session import new_scratch_folder
from incidentscope.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
KNOWN_PIECES = 1_000_000

_SPACE, _LETTER, _OTHER, _WIDE = range(4)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x61:0x7B] = _LETTER
_KIND[0x80:] = _WIDE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class WordEncoder:
    """Ids of many texts at once, for a vocabulary that lower-cases text and drops white space.

    Text is cut at white space and where ASCII letters meet other ASCII characters, except after an apostrophe: no token spans
    such places. Each distinct piece is encoded once and remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        special = [re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special), re.IGNORECASE) if special else None
        self.known: dict[int, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha() and piece.islower():
            ids = [token.id for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _pieces(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text to encode, and where its pieces start and end."""
        lower = _LOWER[data]
        kind = _KIND[lower]
        for found in self.special.finditer(data.tobytes()) if self.special else ():
            a, b = found.span()
            lower[a:b], kind[a:b] = data[a:b], _WIDE
        inside = kind != _SPACE
        begin = inside.copy()
        before, after = kind[:-1], kind[1:]
        begin[1:] &= ((before == _SPACE) | ((before == _LETTER) & (after == _OTHER))
                      | ((before == _OTHER) & (after == _LETTER) & (lower[:-1] != ord("'"))))
        first = starts[:-1][np.diff(starts) > 0]
        begin[first] = inside[first]
        stop = np.append(begin[1:] | ~inside[1:], True)[:len(data)]
        return lower, np.flatnonzero(begin), np.flatnonzero(inside & stop) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, a separator after each text, and where each text's begin."""
        data, starts = text_bytes(texts)
        text, a, b = self._pieces(data, starts)
        hashes, chosen, piece = np.unique(hash_spans(text, a, b), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        raw, known, coded = text.tobytes(), self.known, []
        for key, i, j in zip(hashes.tolist(), a[chosen].tolist(), b[chosen].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self._ids(raw[i:j].decode())
            coded.append(ids)
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), dtype="<u4")
        owner = np.searchsorted(starts, a, side="right") - 1
        counts = sizes[piece]
        begin = np.concatenate([[0], np.cumsum(np.bincount(owner, counts, len(starts) - 1).astype(np.int64) + 1)])
        total = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        out = np.full(begin[-1], SEPARATOR, dtype="<u4")
        at = np.arange(total[-1])
        out[at + np.repeat(owner, counts)] = flat[at + np.repeat((np.cumsum(sizes) - sizes)[piece] - total[:-1], counts)]
        return out, begin


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary; a worker keeps it, with what it remembers, from task to task."""
    return WordEncoder(vocabulary)


class OpenCapacities:
    """A segment tree over remaining capacities 0 to ``most``: which of them some open sequence has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)

    def change(self, capacity: int, by: int) -> None:
        at = capacity + self.leaves
        while at:
            self.open[at] += by
            at >>= 1

    def tightest(self, size: int) -> int | None:
        """The smallest open capacity of at least ``size``."""
        at = size + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: what lies further right is beyond the parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` (exclusive) of one length: ``each`` per sequence, from ``sequence`` on, at ``fill``."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    fill: int


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Best-fit decreasing for ``lengths`` (length: number of pieces), with equal pieces and equal sequences taken together."""
    tree, runs, made = OpenCapacities(capacity), [], 0
    open_: dict[int, deque[tuple[int, int]]] = {room: deque() for room in range(capacity + 1)}

    def leave(room: int, sequence: int, n: int) -> None:
        if n and room:
            open_[room].append((sequence, n))
            tree.change(room, 1)

    for length in sorted(lengths, reverse=True):
        done, count = 0, lengths[length]
        while done < count:
            room = tree.tightest(length)
            if room is None:
                room, sequence = capacity, made
                n = -(-(count - done) // (capacity // length))
                made += n
            else:
                sequence, n = open_[room].popleft()
                tree.change(room, -1)
            each, fill = room // length, capacity - room
            full = min(n, (count - done) // each)
            if full:
                runs.append(Run(length, done, done + full * each, each, sequence, fill))
                leave(room - each * length, sequence, full)
                done += full * each
            if full < n and done < count:
                runs.append(Run(length, done, count, each, sequence + full, fill))
                leave(room - (count - done) * length, sequence + full, 1)
                done, full = count, full + 1
            leave(room, sequence + full, n - full)
    return runs


def cut_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids``, and ``task`` and ``nth``, its number among the task's pieces of that length."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(sent.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for rows in chunks(batch):
                ids, begin = encoder.encode(rows["text"])
                tokens = np.diff(begin)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, tokens[doc] - start)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(doc), dtype=np.int64)
                nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
                seen += counts
                edges = np.append(begin[doc] + start, begin[-1]) * 4
                raw = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), raw.cast(pa.binary()),
                     pa.array(np.full(len(doc), task, dtype=np.int32)), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, task int, nth long")


def pack_best_fit(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    ``vocabulary`` is the text of a ``tokenizers`` file. ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers
    and ``ids_crc32`` their checksum, ``start`` the document's tokens before it, ``offset`` its place in the sequence.
    Tokens are written once under the shared folder; a result that leaves ``ids`` out never reads or moves them.
    """
    spark = documents.sparkSession
    path = new_scratch_folder(spark, "pieces")
    (cut_pieces(documents, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids"))
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(totals, capacity),
                                 "length long, first long, last long, each long, sequence long, fill long")
    numbered = pieces.join(earlier, ["task", "length"]).withColumn("number", F.col("nth") + F.col("earlier"))
    placed = numbered.join(F.broadcast(runs), "length").where("number >= first and number < last")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32",
        F.expr("sequence + (number - first) div each").alias("sequence_id"),
        F.expr("fill + (number - first) % each * length").alias("offset"))


def read_word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary of lower-case words of a folder, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def run_best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into as few sequences as possible; each piece with a checksum of its ids."""
    return pack_best_fit(read_table(spark, folder, "documents"), read_word_vocabulary()).drop("ids")
