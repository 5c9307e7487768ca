"""Token packing: documents in order, cut into sequences with little padding and few cut sentences.

A document becomes the ids of a byte-level BPE vocabulary and one final separator. The documents of a chunk, in
order, are one stream; sequences are windows of at most 1024 tokens of it. Dynamic programming chooses the cuts that
minimise padding plus a penalty for each cut: none at the end of a document, a small one at the end of a
sentence, a larger one inside a sentence (offered every 16 tokens, where sentences are long). The best
predecessor of a cut lies in a window that only moves forward, so a monotone queue gives it in constant time.

Chunks hold about two megabytes of text and are packed on their own, wherever they run, so
a lost task is simply run again. Their last sequence may be short. A null or empty text is its separator alone; repeated
rows are packed one by one. Special tokens' strings in a text get their own ids, as the vocabulary defines.

Encoding is the costly part. Text is cut before each single space between visible characters, where
no token of this vocabulary spans, and each distinct piece of a chunk is encoded once.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.text import chunks, hash_spans, text_bytes
from incidentscope.sources.tables import read_table

WINDOW = 1024
SEPARATOR = 0
SENTENCE_PENALTY, INSIDE_PENALTY = 2, 12
INSIDE_STEP = 16
KNOWN_PIECES = 500_000

#: How the vocabulary splits text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space too long for the split pattern, which runs out of stack at about a million characters. It is one piece.
LONG_GAP = 1000
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_GAP)

_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
#: Second-last bytes of white space beyond ASCII in UTF-8; the first bytes of such characters.
_SPACE_TAIL = np.zeros(256, dtype=bool)
_SPACE_TAIL[[0xC2, 0x80, 0x81, 0x9A]] = True
_SPACE_HEAD = np.zeros(256, dtype=bool)
_SPACE_HEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin that can be encoded on their own: at texts, and before single spaces."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 3:
        before, after = data[1:-2], data[3:]
        seen_before = _VISIBLE[before] | ((before >= 0x80) & ~_SPACE_TAIL[data[:-3]])
        seen_after = _VISIBLE[after] | ((after >= 0xC3) & ~_SPACE_HEAD[after])
        cut[2:-2] = (data[2:-1] == 0x20) & seen_before & seen_after
    cut[starts] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


class Encoder:
    """Ids of many texts at once; distinct pieces are remembered from chunk to chunk."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("byte_bpe_unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = len(ranks)
        self.known: dict[int, list[int]] = {}
        self.ends_sentence = np.zeros(len(ranks) + 1, dtype=bool)
        self.ends_sentence[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def _ids(self, piece: str) -> list[int]:
        if len(piece) < LONG_GAP and END_OF_TEXT not in piece:
            return self.encoding.encode_ordinary(piece)
        ids: list[int] = []
        for i, part in enumerate(piece.split(END_OF_TEXT)):
            if i:
                ids.append(self.end_of_text)
            at = 0
            for gap in _LONG_GAP.finditer(part):
                stop = gap.end() - (gap.end() < len(part))  # the last white space before a word goes with it
                ids += self.encoding.encode_ordinary(part[at:gap.start()]) + self.unsplit.encode_ordinary(part[gap.start():stop])
                at = stop
            ids += self.encoding.encode_ordinary(part[at:])
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, a separator after each text, and where each text's begin."""
        data, starts = text_bytes(texts)
        a = _piece_starts(data, starts)
        b = np.append(a[1:], len(data)) if len(a) else a
        hashes, chosen, piece = np.unique(hash_spans(data, a, b), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        raw, known, coded = data.tobytes(), self.known, []
        for key, i, j in zip(hashes.tolist(), a[chosen].tolist(), b[chosen].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self._ids(raw[i:j].decode())
            coded.append(ids)
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        flat = np.fromiter(chain.from_iterable(coded), dtype=np.uint32, count=int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        owner = np.searchsorted(starts, a, side="right") - 1
        counts = sizes[piece]
        tokens = np.bincount(owner, counts, len(starts) - 1).astype(np.int64) + 1
        begin = np.concatenate([[0], np.cumsum(tokens)])
        total = np.concatenate([[0], np.cumsum(counts)])
        out = np.full(begin[-1], SEPARATOR, dtype=np.uint32)
        at = np.arange(total[-1])
        source = at + np.repeat(first[piece] - total[:-1], counts)
        out[at + np.repeat(owner, counts)] = flat[source]
        return out, begin


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """The cheapest cuts: indices into ``places`` from the first to the last, at most ``window`` apart.

    Costs are unused tokens of each window plus the penalty of each cut. No two neighbours in ``places`` are more than
    ``window`` apart.
    """
    at, extra = places.tolist(), penalties.tolist()
    cost, best = [0] * len(at), [0] * len(at)
    queue = deque([(0 + at[0], 0)])
    for j in range(1, len(at)):
        low = at[j] - window
        while at[queue[0][1]] < low:
            queue.popleft()
        value, best[j] = queue[0]
        cost[j] = value + window - at[j] + extra[j]
        key = cost[j] + at[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(best[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, begin: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of the stream and their penalties."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[:-1:INSIDE_STEP] = INSIDE_PENALTY
    penalty[1:][ends_sentence[ids]] = SENTENCE_PENALTY
    penalty[begin] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def pack_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``vocabulary`` gives each token's bytes their id, in the order of merging. ``ids`` holds the piece's tokens as little-endian unsigned
    32-bit numbers, ``start`` the document's tokens before it, ``offset`` its place in the sequence.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = Encoder(sent.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in chunks(batch):
                ids, begin = encoder.encode(rows["text"])
                places, penalties = cut_places(ids, begin, encoder.ends_sentence)
                cuts = places[choose_cuts(places, penalties)]
                edges = np.union1d(cuts, begin)
                a, b = edges[:-1], edges[1:]
                doc = np.searchsorted(begin, a, side="right") - 1
                window = np.searchsorted(cuts, a, side="right") - 1
                raw = pa.Array.from_buffers(pa.large_binary(), len(a), [
                    None, pa.py_buffer(edges.astype(np.int64) * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()).take(pa.array(doc)), pa.array(a - begin[doc]), pa.array(b - a),
                     raw.cast(pa.binary()), pa.array(np.diff(begin)[doc]), pa.array(window + sequence),
                     pa.array(a - cuts[window])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts) - 1

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level BPE vocabulary of a folder, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed; each piece with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), read_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
