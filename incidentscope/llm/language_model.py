"""Language-model scores: smoothed word pairs in an Elias-Fano trie.

The model is learnt from all training documents and grows with them, so no machine holds it whole. Documents are dealt
into blocks of a few million words. Every block counts its own words and pairs, the counts of all blocks are added up by
range of their hash, and each block gets back what it lacks: the totals that differ from its own counts. From these it
builds the part of the trie that its documents need:

* level 1: the words, sorted, with their probability and the weight of backing off after them;
* monotone pointers from each word to its successors;
* level 2: the successors of each word, numbered within their context, with their probability.

Levels and pointers are Elias-Fano sequences in one memory-mapped file; probabilities are logarithms rounded to 16 bits.
A pair is looked up by a successor search among the children of its first word.

Smoothing: p(w) = (c(w) + 0.1) / (N + 0.1 (V + 1)), and p(w | h) = (c(h w) + M p(w)) / (c(h) + M). With N
tokens and V distinct ones in training, both add up to 1 over V words and one unknown word.

Texts are lower-cased (A-Z); tokens are words separated by white space, then one end token per text. Null and
empty texts are one end token. Repeated rows are counted and scored one by one. Words and pairs are told apart by
56-bit hashes.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm.elias_fano import EliasFano
from incidentscope.llm.graph import whole_groups
from incidentscope.llm.learning import held_out
from incidentscope.llm.text import SPACED, chunks, mix, split_words
from incidentscope.sources.tables import read_table

FOLDS = 10
ADD = 0.1
#: M: how many observations the single-word probabilities count for after each word.
PRIOR = 2000.0
#: Characters of text in a block, on average.
BLOCK_CHARS = 6_000_000

KEY_BITS = 56
END, START = np.uint64(1), np.uint64(2)
_LOWEST = -16.0
_SCALE = 65535 / -_LOWEST

_COUNTS = "range long, block long, level int, keys binary, counts binary"


class Totals(NamedTuple):
    """Training tokens, distinct ones, and documents."""

    tokens: int
    distinct: int
    texts: int

    @property
    def spread(self) -> float:
        return self.tokens + ADD * (self.distinct + 1)


class Tokens(NamedTuple):
    """Tokens of many texts, the token before each, where texts begin, and which tokens are for training."""

    tokens: np.ndarray
    before: np.ndarray
    first: np.ndarray
    training: np.ndarray


def tokenize(rows: pa.Table | pa.RecordBatch) -> Tokens:
    """Hashed tokens of ``text``; ``held_out`` says which texts aren't for training."""
    batches = rows.to_batches() if isinstance(rows, pa.Table) else [rows]
    words = [split_words(part["text"], SPACED) for batch in batches for part in chunks(batch)]
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(w.first) for w in words)])
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.full(first[-1], END)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *(w.hashes for w in words)])
    tokens[inner] = np.maximum(hashes >> np.uint64(64 - KEY_BITS), np.uint64(3))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    column = rows["held_out"].combine_chunks() if isinstance(rows, pa.Table) else rows["held_out"]
    return Tokens(tokens, before, first, np.repeat(~column.to_numpy(zero_copy_only=False).astype(bool), counts + 1))


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9FB21C651E98DF25) + tokens) >> np.uint64(64 - KEY_BITS)


def _count(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys (below 2**63) in order, and how often each occurs in training."""
    marked = np.sort((keys << np.uint64(1)) | training)
    keys = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if not len(first):
        return keys, first
    return keys[first], np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of the equal ranges of hashes a key lies in."""
    return (keys >> np.uint64(KEY_BITS - 32)).astype(np.int64) * ranges >> 32


def _in_ranges(keys: np.ndarray, counts: np.ndarray, ranges: int, block: int, level: int) -> Iterator[tuple]:
    """Sorted keys and their counts, packed for each range of keys that has some."""
    part = _range_of(keys, ranges)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if a < b:
            yield (int(part[a]), block, level, *_pack(keys[a:b], counts[a:b]))


def _pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    base = keys[:1].astype("<u8").tobytes()
    return base + EliasFano.encode(keys - keys[0]).tobytes(), _pack_counts(counts)


def _pack_counts(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_counts(counts: pa.Scalar) -> np.ndarray:
    rows = np.frombuffer(zlib.decompress(counts.as_buffer()), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(rows.T).view("<u8").ravel().astype(np.int64)


def _unpack_keys(keys: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(keys.as_buffer(), dtype=np.uint8)
    return EliasFano(data[8:]).values() + data[:8].view("<u8")[0]


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["range", "block", "level", "keys", "counts"])


def count_totals(documents: DataFrame, ranges: int) -> Totals:
    """Exact totals over the training texts, distinct tokens told apart range by range."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, size = np.zeros(0, dtype=np.uint64), [], 0
        tokens = texts = 0
        for batch in batches:
            for rows in chunks(batch):
                t = tokenize(rows)
                waiting.append(np.unique(t.tokens[t.training]))
                size += len(waiting[-1])
                tokens += int(t.training.sum())
                texts += int(t.training[t.first[:-1]].sum())
                if size > 4_000_000:
                    yield _as_batch(list(_in_ranges(seen := np.unique(np.concatenate(waiting)), seen[:0], ranges, 0, 1)))
                    waiting, size = [], 0
        seen = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *waiting]))
        yield _as_batch([*_in_ranges(seen, seen[:0], ranges, 0, 1), (-1, tokens, 0, b"", b""), (-2, texts, 0, b"", b"")])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first, _ in whole_groups(batches, ["range"]):
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                which = rows["range"][a].as_py()
                if which < 0:
                    n = sum(rows["block"].slice(a, b - a).to_pylist())
                else:
                    n = len(np.unique(np.concatenate([_unpack_keys(rows["keys"][i]) for i in range(a, b)])))
                yield pa.RecordBatch.from_arrays([pa.array([min(which, 0)]), pa.array([n])], ["what", "n"])

    found = (documents.select("text", "held_out").mapInArrow(words, _COUNTS).repartition("range").sortWithinPartitions("range")
             .mapInArrow(distinct, "what long, n long").groupBy("what").agg(F.sum("n")).collect())
    sums = {r[0]: int(r[1]) for r in found}
    return Totals(sums.get(-1, 0), sums.get(0, 0), sums.get(-2, 0))


def _count_block(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Own training counts of all words and pairs of each block, those without any included."""
    kept: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for batch in batches:
        block = batch["block"].to_numpy()
        for b in np.unique(block).tolist():
            t = tokenize(batch.filter(pa.array(block == b)))
            kept.setdefault(b, []).append((t.tokens, _pair_keys(t.before, t.tokens), t.training))
    for b, parts in kept.items():
        training = np.concatenate([p[2] for p in parts])
        for level in (1, 2):
            keys, counts = _count(np.concatenate([p[level - 1] for p in parts]), training)
            yield _as_batch(list(_in_ranges(keys, counts, ranges, b, level)))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, which of its keys have another total than its own count, a bit each, and these totals."""
    for rows, first, _ in whole_groups(batches, ["range", "level"]):
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            parts = [(_unpack_keys(rows["keys"][i]), _unpack_counts(rows["counts"][i])) for i in range(a, b)]
            _, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            total = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
            out, at = [], 0
            for i, (keys, own) in zip(range(a, b), parts, strict=True):
                now = total[place[at:at + len(keys)]]
                at += len(keys)
                other = now != own
                if other.any():
                    out.append((rows["range"][i].as_py(), rows["block"][i].as_py(), rows["level"][i].as_py(),
                                np.packbits(other).tobytes(), _pack_counts(now[other])))
            yield _as_batch(out)


class Trie:
    """Words and pairs with rounded logarithms of their probabilities, in one memory-mapped file."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, context: np.ndarray, word: np.ndarray, pairs: np.ndarray,
                 totals: Totals):
        """``context`` and ``word`` are places in ``words`` (sorted), one for each pair, sorted; ``pairs`` their counts."""
        single = (counts + ADD) / totals.spread
        seen = np.where(words == START, totals.texts, counts)
        both = (pairs + PRIOR * single[word]) / (seen[context] + PRIOR)
        self.size = np.uint64(len(words))
        parts = [EliasFano.encode(words), EliasFano.encode(np.searchsorted(context, np.arange(len(words) + 1)).astype(np.uint64)),
                 EliasFano.encode(context.astype(np.uint64) * self.size + word.astype(np.uint64)),
                 *(np.round(np.log10(p) * -_SCALE).astype("<u2").view(np.uint8) for p in (single, PRIOR / (seen + PRIOR), both))]
        with tempfile.TemporaryFile() as file:
            for part in parts:
                file.write(part.tobytes())
            file.flush()
            data = np.memmap(file, dtype=np.uint8, mode="r")
        ends = np.cumsum([len(p) for p in parts])
        levels = [data[a:b] for a, b in zip(ends - [len(p) for p in parts], ends, strict=True)]
        self.words, self.pointers, self.successors = map(EliasFano, levels[:3])
        self.single, self.back_off, self.both = (np.frombuffer(x.tobytes(), dtype="<u2") for x in levels[3:])

    def score(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 p(word | context), both given as places among the trie's words."""
        has = np.flatnonzero(np.diff(self.pointers.values().astype(np.int64))[context])
        child = np.full(len(context), -1, dtype=np.int64)
        child[has] = self.successors.find(context[has].astype(np.uint64) * self.size + word[has].astype(np.uint64))
        code = self.back_off[context].astype(np.int64) + self.single[word]
        found = np.flatnonzero(child >= 0)
        code[found] = self.both[child[found]]
        return code / -_SCALE


def _with_updates(keys: np.ndarray, own: np.ndarray, updates: pa.Table, level: int, ranges: int) -> np.ndarray:
    """Total counts of all keys of a block."""
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, own, len(distinct)).astype(np.int64)
    edges = np.searchsorted(_range_of(distinct, ranges), np.arange(ranges + 1))
    for i in np.flatnonzero(updates["level"].to_numpy() == level).tolist():
        part = updates["range"][i].as_py()
        bits = np.unpackbits(np.frombuffer(updates["keys"][i].as_buffer(), dtype=np.uint8))
        total[edges[part] + np.flatnonzero(bits)] = _unpack_counts(updates["counts"][i])
    return total[place]


def score_block(rows: pa.Table, updates: pa.Table, totals: Totals, ranges: int) -> pa.Table:
    """Scores of the texts of one block, given the totals that differ from its own counts."""
    t = tokenize(rows)
    words, place = np.unique(np.append(t.tokens, START), return_inverse=True)
    place, start = place[:-1], place[-1]
    counts = np.bincount(place, t.training, len(words)).astype(np.int64)
    real = np.arange(len(words)) != start
    counts[real] = _with_updates(words[real], counts[real], updates, 1, ranges)
    before = np.empty_like(place)
    before[1:] = place[:-1]
    before[t.first[:-1]] = start
    pairs, own = _count((before * len(words) + place).astype(np.uint64), t.training)
    context, word = np.divmod(pairs.astype(np.int64), len(words))
    pair_counts = _with_updates(_pair_keys(words[context], words[word]), own, updates, 2, ranges)
    seen = np.flatnonzero(pair_counts)
    trie = Trie(words, counts, context[seen], word[seen], pair_counts[seen], totals)
    scores = trie.score(before, place)
    base = (np.log10(counts + ADD) - np.log10(totals.spread))[place]
    starts = t.first[:-1]
    return pa.table({
        "doc_id": rows["doc_id"].cast(pa.int64()), "held_out": rows["held_out"], "n_tokens": np.diff(t.first),
        "n_known": np.add.reduceat((counts > 0)[place].astype(np.int64), starts),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(scores, starts)})


def score_documents(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document of ``(doc_id, text, held_out)``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities of the
    whole text, by single words and by the model.
    """
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    totals = count_totals(documents, blocks)
    dealt = (documents.select("doc_id", "text", "held_out")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
             .repartition(blocks, "block"))
    counted = dealt.mapInArrow(lambda batches: _count_block(batches, blocks), _COUNTS)
    updates = (counted.repartition(blocks, "range").sortWithinPartitions("range", "level").mapInArrow(_add_up, _COUNTS))
    scored = dealt.groupBy("block").cogroup(updates.groupBy("block")).applyInArrow(
        lambda rows, updates: score_block(rows, updates, totals, blocks),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; one in ten is held out of training."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents.select("doc_id", "text", held_out("doc_id", FOLDS).alias("held_out")))
