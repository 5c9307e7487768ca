"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Words are runs without spaces or tabs inside a piece of text; punctuation and line breaks end a piece, and no phrase
crosses them. Languages are counted apart, with texts of no language under ``und``. A null text has no words.

Counting takes several readings of the texts. The first ones learn what is frequent: words, then pairs of frequent words, then
triples of frequent pairs. Each routes its phrases by their hash and adds up over all texts. The last reading sorts suffixes: multikey
three-way quicksort of pointers splits them by their first word, then splits those with equal words by the next, down to
four words; the sizes of the equal partitions are the counts. Where the leading words are infrequent over all texts, a suffix is
abandoned before it is sorted. Sizes are added up over all tasks by phrase, so no word or phrase is too common for a task.

What is frequent reaches the tasks as one bit per hash, 16 MB for each length however large the texts are. Phrases that share a
bit only make more suffixes worth sorting; counts stay exact. With more than some billion distinct pairs few are ruled out this way,
and the last reading moves several rows for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.llm.text import chunks, find_spans, hash_spans, mix, text_bytes
from incidentscope.session import new_scratch_folder
from incidentscope.sources.tables import read_table

LONGEST = 4
LEAST = 30
COVERED_PERCENT = 80
FIRST = 2000
UNKNOWN = "und"

BITS = 27
PART_BITS = 1 << 15
HELD = 4_000_000
SALTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False


class Read:
    """The words of some rows: where each lies in ``text``, its hash with its language's, and whether the next one continues its piece."""

    def __init__(self, rows: pa.RecordBatch):
        data, starts = text_bytes(rows["text"])
        self.text = _LOWER[data]
        self.begin, self.end, first = find_spans(_IN_WORD[self.text], starts)
        self.row = np.repeat(np.arange(rows.num_rows), np.diff(first))
        self.langs = pc.fill_null(rows["lang"].cast(pa.string()), UNKNOWN)
        names, at = text_bytes(self.langs)
        self.words = mix(hash_spans(self.text, self.begin, self.end) ^ mix(hash_spans(names, at[:-1], at[1:]))[self.row])
        ends = np.cumsum(_ENDS_PIECE[self.text], dtype=np.int32)[self.begin]
        self.joined = np.zeros(len(self.words), dtype=bool)
        self.joined[:-1] = (self.row[1:] == self.row[:-1]) & (ends[1:] == ends[:-1])

    def follow(self, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """How many words from each one on may be a frequent phrase, and hashes of the phrases of the last length.

        ``frequent`` has the bits of frequent words, pairs and so on. The last length is one more; its phrases only need
        frequent parts.
        """
        reach, hashes = np.zeros(len(self.words), dtype=np.int8), self.words
        going = np.ones(len(self.words), dtype=bool)
        for length, bits in enumerate(frequent, 1):
            at = np.flatnonzero(going)
            bit = _bit(hashes[at])
            going[at] = (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            reach += going
            going[:-1] &= going[1:] & self.joined[:-1]
            going[-1:] = False
            hashes = mix(hashes * np.uint64(3) + np.append(self.words[length:], np.zeros(min(length, len(hashes)), np.uint64)))
        return reach + going, hashes

    def spell(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words from ``first`` on, with single spaces."""
        text = self.text.tobytes()
        spans = zip(self.begin[first].tolist(), self.end[first + length - 1].tolist(), strict=True)
        found = [text[a:b] for a, b in spans]
        if length > 1:
            letters = sum(self.end[first + k] - self.begin[first + k] for k in range(length))
            wide = self.end[first + length - 1] - self.begin[first] > letters + length - 1
            tabs = np.cumsum(self.text == 0x09, dtype=np.int32)
            for i in np.flatnonzero(wide | (tabs[self.end[first + length - 1] - 1] > tabs[self.begin[first]])).tolist():
                found[i] = b" ".join(x for x in found[i].replace(b"\t", b" ").split(b" ") if x)
        return pa.array(found, pa.binary()).cast(pa.string())


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def equal_partitions(words: np.ndarray, reach: np.ndarray, deepest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of suffixes: ``(n, pointers, sizes)`` of the groups with equal first ``n`` words.

    Suffix i starts at ``words[i]`` and is ``reach[i]`` words long; ``pointers`` has one suffix of each group. All partitions of a depth
    are split at once, each by its own pivot: smaller and larger words wait for the next split, equal ones go deeper.
    """
    pointers, sizes = np.flatnonzero(reach > 0), None
    sizes = np.array([len(pointers)])
    for depth in range(deepest):
        equal, equal_sizes = [], []
        while len(pointers):
            sizes = sizes[sizes > 0]
            begin = np.cumsum(sizes) - sizes
            key = words[pointers + depth]
            middle = np.sort(np.stack([key[begin], key[begin + sizes // 2], key[begin + sizes - 1]]), axis=0)[1]
            pivot = np.repeat(middle, sizes)
            less, more = key < pivot, key > pivot
            same = ~(less | more)
            equal.append(pointers[same])
            equal_sizes.append(np.add.reduceat(same, begin, dtype=np.int64))
            pointers = np.concatenate([pointers[less], pointers[more]])
            sizes = np.concatenate([np.add.reduceat(x, begin, dtype=np.int64) for x in (less, more)])
        if not equal:
            return
        pointers, sizes = np.concatenate(equal), np.concatenate(equal_sizes)
        begin = np.cumsum(sizes) - sizes
        yield depth + 1, pointers[begin], sizes
        longer = reach[pointers] > depth + 1
        sizes = np.add.reduceat(longer, begin, dtype=np.int64)
        pointers = pointers[longer]


def _bit_counts(bits: list[np.ndarray]) -> pa.RecordBatch:
    """How often each bit occurs: a row for each part of the bits, with the places in it and their counts."""
    places, n = np.unique(np.concatenate(bits), return_counts=True)
    parts = places // PART_BITS
    begin = np.flatnonzero(np.diff(parts, prepend=-1))
    edges = np.append(begin, len(parts)).astype(np.int32)
    packed = [pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(edges * values.itemsize), pa.py_buffer(values)])
              for values in ((places % PART_BITS).astype("<u2"), n.astype("<u4"))]
    return pa.RecordBatch.from_arrays([pa.array(parts[begin]), *packed], ["part", "places", "n"])


def _frequent_bits(counts: DataFrame, least: int) -> np.ndarray:
    """One bit for each that occurs at least ``least`` times, packed; a fixed size, whatever the number of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(PART_BITS, dtype=np.int64)

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "bits": np.packbits(total >= least, bitorder="little").tobytes()}])

        for batch in batches:
            for key, places, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != part:
                    if part is not None:
                        yield found()
                    part, total[:] = key, 0
                total[np.frombuffer(places, dtype="<u2")] += np.frombuffer(n, dtype="<u4")
        if part is not None:
            yield found()

    summed = counts.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part long, bits binary")
    bits = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for part, packed in summed.collect():  # at most 4096 rows of 4 KB
        bits[part * PART_BITS // 8:(part + 1) * PART_BITS // 8] = np.frombuffer(packed, dtype=np.uint8)
    return bits


def count_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n``: words and phrases of up to ``longest`` words that occur at least ``least`` times.

    The empty phrase has the number of all words.
    """
    context, rows = documents.sparkSession.sparkContext, documents.select("lang", "text")
    known: list[Broadcast] = []

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = []
        for batch in batches:
            for part in chunks(batch):
                reach, hashes = Read(part).follow([x.value for x in known])
                bits.append(_bit(hashes[reach > len(known)]))
                if sum(map(len, bits)) > HELD:
                    yield _bit_counts(bits)
                    bits = []
        if bits:
            yield _bit_counts(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                read = Read(part)
                words = pa.array(np.bincount(read.row, minlength=part.num_rows))
                yield pa.RecordBatch.from_arrays([read.langs, pa.array([""] * part.num_rows), words], names)
                reach, _ = read.follow([x.value for x in known])
                for length, at, n in equal_partitions(read.words, reach, longest):
                    yield pa.RecordBatch.from_arrays([read.langs.take(pa.array(read.row[at])), read.spell(at, length), pa.array(n)], names)

    names = ["lang", "phrase", "n"]
    for _ in range(longest - 1):
        known.append(context.broadcast(_frequent_bits(rows.mapInArrow(learn, "part long, places binary, n binary"), least)))
    return (rows.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _uncovered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that don't lie in a longer one with at least ``percent`` of their occurrences."""
    inside = (phrases.where("size(words) > 2")
              .select("lang", "n", F.explode(F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
                          transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (phrases.join(inside, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * longer < {percent} * n").drop("longer"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of each phrase's lowest-scoring cut; the earliest of equal ones."""
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    for side, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words))")):
        cuts = cuts.withColumn("part", F.expr(f"array_join({part}, ' ')")).join(
            counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side)), ["lang", "part"]).drop("part")
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div (l + r)")
    return (cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(documents: DataFrame, least: int = LEAST, covered_percent: int = COVERED_PERCENT,
                 first: int = FIRST, longest: int = LONGEST) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do at the cut that speaks most against it, ``n`` the language's
    words. ``score`` is 2,000,000 a / (l + r), rounded down: 1,000,000 if the parts never occur apart. Phrases with fewer than ``least`` occurrences
    are left out, and so are those that mostly occur inside a longer one. Ties are ordered by count, then by the phrase's bytes.
    An empty table gives no rows.
    """
    path = new_scratch_folder(documents.sparkSession, "phrases")
    count_phrases(documents, least, longest).write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    phrases = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    best = _scored(_uncovered(phrases, covered_percent), counts)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))], ["lang"]):  # the best of each part, then of all
        best = (best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
                .where(F.col("rank") <= first))
    return (best.join(counts.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
