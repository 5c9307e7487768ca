"""Best-fit packing against placing piece after piece, and its ids against the vocabulary's own library.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from incidentscope.llm.bin_packing import OpenCapacities, WordEncoder, pack_best_fit, plan_sequences, read_word_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_word_vocabulary()


def _one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """The room left in each sequence when every piece goes into the tightest one."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        best = min((i for i, room in enumerate(rooms) if room >= length), key=lambda i: rooms[i], default=None)
        if best is None:
            rooms.append(capacity - length)
        else:
            rooms[best] -= length
    return sorted(rooms)


def test_tightest_capacity():
    rng, tree, open_ = random.Random(3), OpenCapacities(20), Counter()
    for _ in range(500):
        capacity = rng.randint(0, 20)
        by = -1 if open_[capacity] and rng.random() < 0.6 else 1
        open_[capacity] += by
        tree.change(capacity, by)
        size = rng.randint(0, 20)
        assert tree.tightest(size) == min((c for c, n in open_.items() if n and c >= size), default=None)


def test_plan_equals_placing_one_by_one():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(3, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        used, placed = Counter(), Counter()
        for run in plan_sequences(dict(Counter(lengths)), capacity):
            for number in range(run.first, run.last):
                sequence = run.sequence + (number - run.first) // run.each
                assert used[sequence] == run.fill + (number - run.first) % run.each * run.length
                used[sequence] += run.length
                placed[run.length] += 1
        assert placed == Counter(lengths)
        assert sorted(capacity - n for n in used.values()) == _one_by_one(lengths, capacity)


def test_ids_equal_the_vocabulary_library(vocabulary):
    rng = random.Random(2)
    parts = ["'", "s", "t", "re", " ", "\n", ".", "1", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "A", "b", "-", "ll", "\x00",
             " ", "　", "Σ", "漢"]
    texts = [None, "", " \n" * 1_000_000, "x" * 30_000, "Don't stop, it's 12.5%! 'sword x.'s"]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(2000)]
    ids, begin = WordEncoder(vocabulary).encode(pa.array(texts))
    own = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        assert ids[begin[i]:begin[i + 1]].tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 0]


def test_every_token_is_packed_once(spark, vocabulary):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["river", "stone", "bridge", "old"], k=rng.randint(0, 90))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id"), (900, None), (901, "")]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, ids string, task int").repartition(5)
    packed = pack_best_fit(documents, vocabulary, capacity=32).collect()
    sequences, found = defaultdict(list), Counter()
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
        assert len(row.ids) == 4 * row.length and row.start == 32 * row.piece
        found[row.doc_id] += row.length
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 32
    want = Counter()
    for doc_id, text in rows:
        want[doc_id] += len((text or "").split()) + 1
    assert found == want
    assert len(sequences) == len(_one_by_one([row.length for row in packed], 32))


def test_no_documents(spark, vocabulary):
    assert pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
