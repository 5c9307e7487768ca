"""Double-array tries: the prefixes of sorted sequences in two arrays, BASE and CHECK.

The child of node ``s`` for id ``x`` lies at ``BASE[s] + x``, if ``CHECK`` there names ``s``. Node 0 is the root.
"""

from __future__ import annotations

import numpy as np

FREE = -1
_TRIES = 4096


class DoubleArray:
    """The trie of sequences ``ids[first[i]:first[i + 1]]``; sequences with a common prefix lie next to each other.

    It is built level by level. Children of a node with several must fit between what is there, so these nodes
    come first; single children then fill the lowest gaps, which keeps the arrays about as long as there are nodes.
    ``slots`` has the node after each id, ``levels`` the new nodes of each depth and ``rows`` their first sequences.
    """

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, FREE, dtype=np.int64)
        self.check[0] = 0
        self._lowest = 1
        self.slots = np.zeros(len(ids), dtype=np.int64)
        self.levels, self.rows = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
        sizes, active, depth = np.diff(first), np.arange(len(first) - 1), 0
        state = np.zeros(len(sizes), dtype=np.int64)
        while len(active := active[sizes[active] > depth]):
            at = first[active] + depth
            parent, x = state[active], ids[at]
            new = np.ones(len(active), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (x[1:] != x[:-1])
            self._place(parent[new], x[new])
            state[active] = self.slots[at] = self.base[parent] + x
            self.levels.append(self.slots[at[new]])
            self.rows.append(active[new])
            depth += 1

    def _reach(self, slot: int) -> None:
        """Make the arrays long enough for ``slot``."""
        if slot >= len(self.check):
            more = max(slot + 1, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, dtype=np.int64)])

    def _free(self, start: int, n: int) -> np.ndarray:
        """The ``n`` lowest free slots from ``start`` on."""
        width = 2 * n + 64
        while True:
            self._reach(start + width)
            found = np.flatnonzero(self.check[start:start + width] == FREE)
            if len(found) >= n:
                return found[:n] + start
            width *= 2

    def _place(self, parent: np.ndarray, x: np.ndarray) -> None:
        """Find room for new children ``x`` of ``parent``; children of one parent lie next to each other."""
        begin = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        sizes = np.diff(np.append(begin, len(parent)))
        for a, n in zip(begin[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            children = x[a:a + n]
            self.base[parent[a]] = base = self._fit(children - children.min()) - children.min()
            self.check[base + children] = parent[a]
        single = begin[sizes == 1]
        if len(single):
            slots = self._free(self._lowest, len(single))
            self.base[parent[single]] = slots - x[single]
            self.check[slots] = parent[single]
            self._lowest = int(slots[-1]) + 1

    def _fit(self, steps: np.ndarray) -> int:
        """The lowest slot where it and the slots ``steps`` further are all free."""
        start, n, far = self._lowest, max(_TRIES // len(steps), 1), int(steps.max())
        while True:
            tried = self._free(start, n)
            self._reach(int(tried[-1]) + far)
            fits = (self.check[tried[:, None] + steps] == FREE).all(axis=1)
            if fits.any():
                return int(tried[fits.argmax()])
            start = int(tried[-1]) + 1

    def walk(self, ids: np.ndarray) -> list[int]:
        """The nodes along ``ids`` from the root on, as far as the trie has them."""
        nodes = [0]
        for x in ids.tolist():
            slot = int(self.base[nodes[-1]]) + x
            if not 0 < slot < len(self.check) or self.check[slot] != nodes[-1]:
                break
            nodes.append(slot)
        return nodes
