"""Suffix trees of integer sequences, and the longest common extension of any two places.

The tree is built from left to right in linear time (Ukkonen). An Euler tour of it notes how
deep the walk goes back between two leaves; the least depth between two leaves is that of
their lowest common ancestor, which is how far the two suffixes agree. A table of minima over
stretches of 1, 2, 4, … tour entries answers this in constant time.
"""

from __future__ import annotations

import numpy as np


def _grow(symbols: list[int], base: int) -> tuple[list[int], list[int], dict[int, int]]:
    """The tree of `symbols`, whose last one occurs once: where each node's edge starts and
    ends in the sequence, and the nodes below by parent * `base` + first symbol."""
    n = len(symbols)
    start, stop, link, below = [0], [0], [0], {}
    node = edge = length = waiting = 0  # the active point, and suffixes still to be added
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            slot = node * base + symbols[edge]
            child = below.get(slot)
            if child is None:
                below[slot] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[child]
                size = stop[child] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                # The edge parts here: a new node takes its first half.
                middle = len(start)
                below[slot] = middle
                start += (first, i)
                stop += (first + length, n)
                link += (0, 0)
                start[child] = first + length
                below[middle * base + symbols[first + length]] = child
                below[middle * base + symbol] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, stop, below


class CommonExtensions:
    """How far the suffixes at any two places of a sequence agree, and the order of all
    suffixes. Symbols are 0 or more; the end of the sequence comes before all of them."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        base = int(symbols.max(initial=0)) + 2
        start, stop, below = _grow([*(symbols + 1).tolist(), 0], base)
        slots = np.fromiter(below.keys(), np.int64, len(below))
        order = np.argsort(slots)
        children = np.fromiter(below.values(), np.int64, len(below))[order]
        ends = np.searchsorted(slots[order] // base, np.arange(len(start) + 1)).tolist()
        children = children.tolist()
        # The tour enters the nodes below each node in the order of their first symbols. What
        # it notes between two leaves is the depth of the node where it turns.
        suffixes, turns, ahead = [], [], [(0, 0, -1)]
        while ahead:
            node, depth, turn = ahead.pop()
            if turn >= 0:
                turns.append(turn)
            depth += stop[node] - start[node]
            low, high = ends[node], ends[node + 1]
            if low == high:
                suffixes.append(n + 1 - depth)
            else:
                for child in children[high - 1 : low : -1]:
                    ahead.append((child, depth, depth))
                ahead.append((children[low], depth, -1))
        self.suffixes = np.array(suffixes)
        self.rank = np.empty(n + 1, np.int64)
        self.rank[self.suffixes] = np.arange(n + 1)
        self.least = [np.array(turns, np.int32)]
        while 2 << len(self.least) - 1 <= len(turns):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a[i] != b[i], how many symbols from there on are the same."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            rows = level == k
            table = self.least[k]
            found[rows] = np.minimum(table[low[rows]], table[high[rows] - (1 << int(k))])
        return found
