"""Burrows-Wheeler transforms of many short texts, merged without sorting suffixes again.

Texts are read in blocks of bytes: each text gives one string of blocks for every offset of
its first block, so the suffixes of these strings start at every byte of the text. A shard
holds a few texts; its transform lists, in the order of its suffixes, the block before each.
Transforms are merged by refining how their suffixes interleave. To begin with one shard
follows the other; each round deals the suffixes out by the block before them, after which
they are in order by one block more. The rounds also show where neighbours begin to differ,
which gives the common prefixes and so the repeated intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _order(symbols: np.ndarray) -> np.ndarray:
    """A stable order of symbols below 2**32, by radix passes over 16 bits."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    high = symbols >> 16
    return order[np.argsort(high[order].astype(np.uint16), kind="stable")] if high.any() else order


@dataclass
class Strings:
    """The suffixes of all block strings of a batch of texts. Suffix 0 of a string is its
    end mark, symbol 0; `before` is the suffix that starts one block earlier, where the
    first suffix of a string comes after its end mark."""

    symbol: np.ndarray
    before: np.ndarray
    string: np.ndarray
    place: np.ndarray


def block_strings(blocks: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, block: int) -> Strings:
    """`blocks[i]` is the symbol, from 1 on, of the block that starts at byte i. Every text
    must have at least one whole block."""
    sizes = text_ends - text_starts - block + 1  # places where a whole block starts
    text = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    per_text = np.minimum(sizes, block)
    string = (np.cumsum(per_text) - per_text)[text] + offset % block
    n_strings, n = int(per_text.sum()), len(text)
    # Suffixes n, n + 1, … are the end marks of the strings.
    before = np.arange(n) - block
    head = offset < block
    before[head] = n + string[head]
    last = offset + block >= sizes[text]
    mark_before = np.empty(n_strings, np.int64)
    mark_before[string[last]] = np.flatnonzero(last)
    place = text_starts[text] + offset
    return Strings(
        np.concatenate([blocks[place], np.zeros(n_strings, blocks.dtype)]),
        np.concatenate([before, mark_before]),
        np.concatenate([string, np.arange(n_strings)]),
        np.concatenate([place, np.full(n_strings, -1)]),
    )


def shard_order(strings: Strings, suffixes: np.ndarray, longest: int) -> np.ndarray:
    """The suffixes of one shard in the order of their blocks; equal strings keep their
    own order. `longest` bounds the blocks of a string, its end mark included."""
    _, names = np.unique(strings.symbol[suffixes], return_inverse=True)
    lookup = np.searchsorted(suffixes, strings.before[suffixes])
    order = np.argsort(strings.string[suffixes], kind="stable")
    for _ in range(longest):
        earlier = lookup[order]
        order = earlier[_order(names[earlier])]
    return suffixes[order]


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by their first `depth` blocks. Returns for every merged rank the
    shard it comes from, and the length of the prefix, in blocks, that it has in common with
    the rank before it (`depth` if they agree that far)."""
    shard = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    joined = np.concatenate(transforms)
    common = np.full(len(joined), depth)
    common[:1] = 0
    group = np.zeros(len(joined), np.int64)
    for known in range(depth):
        preceding = np.empty_like(joined)
        preceding[_order(shard)] = joined
        order = _order(preceding)
        shard, symbol, group = shard[order], preceding[order], group[order]
        differs = np.ones(len(order), bool)
        differs[1:] = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(differs)
        common[differs & (common == depth)] = known
    common[:1] = 0
    return shard, common


def repeated_places(blocks: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, block: int, depth: int, shard_size: int = 60_000) -> np.ndarray:
    """The places whose next `depth` blocks also start at another place."""
    strings = block_strings(blocks, text_starts, text_ends, block)
    per_string = np.bincount(strings.string)
    # A shard is a stretch of whole strings with about `shard_size` suffixes.
    shard_of = (np.cumsum(per_string) - 1) // shard_size
    by_shard = np.argsort(shard_of[strings.string], kind="stable")
    stops = np.cumsum(np.bincount(shard_of[strings.string]))
    orders = [shard_order(strings, np.sort(part), int(per_string.max())) for part in np.split(by_shard, stops[:-1]) if len(part)]
    shard, common = merge_transforms([strings.symbol[strings.before[o]] for o in orders], depth)
    merged = np.empty(len(shard), np.int64)
    merged[_order(shard)] = np.concatenate(orders)
    repeated = common == depth
    repeated[:-1] |= repeated[1:]
    found = strings.place[merged[repeated]]
    ends = np.zeros(len(blocks) + 1, np.int64)
    ends[text_starts] = text_ends
    limit = np.maximum.accumulate(ends)
    found = found[found >= 0]
    return np.sort(found[found + block * depth <= limit[found]])
