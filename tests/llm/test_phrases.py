"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from incidentscope.llm.phrases import collocations, equal_partitions


def _plain(rows: list[tuple], least: int, first: int) -> list[tuple]:
    counts, totals, lower = defaultdict(Counter), Counter(), {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * frequent[p[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(result)


def test_sorted_suffixes_are_counted_at_every_depth():
    words = np.random.default_rng(1).integers(0, 5, 3000).astype(np.uint64)
    reach = np.minimum(4, np.arange(3000, 0, -1)).astype(np.int8)
    for depth, at, n in equal_partitions(words, reach):
        want = Counter(tuple(words[i:i + depth]) for i in range(3000) if reach[i] >= depth)
        assert {tuple(words[i:i + depth]): k for i, k in zip(at, n, strict=True)} == want


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(8)
    fixed = ["at the end of", "the old bridge", "New Town Hall", "of the", "é ü", "漢字 x"]
    rows = [(None, None), ("en", ""), ("en", "..., \t\n"), ("", "x" * 50_000)]
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in words)))
    rows += [("en", "Same words every time, same words every time")] * 300
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, n int").repartition(6)
    for first in (7, 2000):
        got = sorted(tuple(row) for row in collocations(documents, first=first).collect())
        assert got == _plain(rows, 30, first)
        assert got


def test_overlapping_occurrences_count(spark):
    documents = spark.createDataFrame([("en", "ha " * 41)], "lang string, text string")
    row = collocations(documents).first()
    assert (row.phrase, row.a, row.l, row.r, row.n) == ("ha ha ha ha", 38, 41, 39, 41)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
