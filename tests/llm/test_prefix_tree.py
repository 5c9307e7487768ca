"""The prefix tree of conversations against a dictionary of all prefixes. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from incidentscope.llm.double_array import DoubleArray
from incidentscope.llm.prefix_tree import ordered_conversations, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def _plain(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                   sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


def test_double_array_holds_every_prefix():
    rng = random.Random(2)
    rows = sorted([rng.choices(range(rng.choice([2, 40])), k=rng.randint(0, 9)) for _ in range(500)])
    first = np.cumsum([0, *map(len, rows)])
    trie = DoubleArray(np.array([x for row in rows for x in row]), first)
    nodes = {}
    for i, row in enumerate(rows):
        path = trie.walk(np.array(row, dtype=np.int64))
        assert path == [0, *trie.slots[first[i]:first[i + 1]].tolist()]
        for d, node in enumerate(path):
            assert nodes.setdefault(node, tuple(row[:d])) == tuple(row[:d])
    assert len(nodes) == len({tuple(row[:d]) for row in rows for d in range(len(row) + 1)}) == sum(map(len, trie.levels))
    assert len(trie.walk(np.array([99, 1]))) == 1


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_prefix_tree_equals_a_dictionary_of_prefixes(spark, coalesce):
    rng, conversations = random.Random(6), {}
    for c in range(400):
        opening = [("system", "Be brief."), ("user", "Hello é")][:rng.randint(0, 2)]
        conversations[c * 3] = opening + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", ""])) for _ in range(rng.randint(0, 4))]
    same = [("user", "the same"), ("assistant", "every time")]
    conversations |= {5000 + c: same for c in range(300)} | {9000: same * 40, 9001: [*same * 40, ("user", "more")]}
    frame = spark.createDataFrame(list(conversations.items()), SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        assert sorted(tuple(row) for row in prefix_tree(frame).collect()) == _plain(conversations)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_turns_are_ordered_with_nulls_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "x")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, keys string, depth int")
    (row,) = ordered_conversations(frame).collect()
    assert [tuple(t) for t in row.turns] == [("", "a"), ("user", ""), ("user", ""), ("user", "c")]
    assert prefix_tree(ordered_conversations(frame)).count() == 5


def test_no_conversations_and_no_turns(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    (root,) = prefix_tree(spark.createDataFrame([(4, None), (None, [("user", "x")])], SCHEMA)).collect()
    assert tuple(root) == (4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())
