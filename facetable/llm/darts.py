"""Weighted min-wise signatures by throwing darts.

An element of weight w owns the region from 0 to w on a weight axis. Darts fall on the plane
of weight and time at an even rate, the same ones for an element in every set; each belongs
to one coordinate of the signature. A set sees the darts inside its elements' regions and
keeps the earliest of each coordinate. Two sets keep the same dart with a chance equal to
their weighted Jaccard similarity, and the number of darts thrown depends on the size of the
signature, not on that of the set.
"""

from __future__ import annotations

import numpy as np

from facetable.llm.sequences import mix


def dart_signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures of `size` 64-bit values for sets 0 to n_sets - 1. `elements` are hashes,
    `owner` says whose they are (each once), `weights` are positive. An empty set gets zeros."""
    signatures = np.zeros((n_sets, size), np.uint64)
    total = np.bincount(owner, weights, n_sets)
    # The weight axis is cut into strips from 0, 1, 2, 4, …; an element has a stream of darts
    # in each strip that its region reaches.
    top = np.ceil(np.log2(np.maximum(weights, 1.0))).astype(np.int64)
    strip = np.arange(top.sum() + len(top)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    of = np.repeat(np.arange(len(elements)), top + 1)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    width = np.maximum(low, 1.0)
    stream = mix(elements[of] + strip.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    until = size * (np.log(size) + 3) / np.maximum(total, 1e-300)
    missing = total > 0
    while missing.any():
        active = np.flatnonzero(missing[owner[of]])
        time, found = np.zeros(len(active)), []
        dart = stream[active]
        while len(active):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            gap = -np.log1p(-((dart >> np.uint64(11)) / float(1 << 53)))
            time = time + gap / width[active]
            inside = time < until[owner[of[active]]]
            active, time, dart = active[inside], time[inside], dart[inside]
            other = mix(dart ^ np.uint64(0xE7037ED1A0B428DB))
            height = low[active] + width[active] * ((other >> np.uint64(32)) / float(1 << 32))
            seen = height < weights[of[active]]
            slot = owner[of[active[seen]]] * size + ((other[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            found.append((slot, time[seen], dart[seen]))
        slot, time, dart = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((time, slot))
        first = order[np.concatenate([[True], slot[order][1:] != slot[order][:-1]])] if len(order) else order
        filled = np.bincount(slot[first] // size, minlength=n_sets) == size
        done = filled[slot[first] // size]
        signatures.reshape(-1)[slot[first[done]]] = dart[first[done]]
        missing &= ~filled
        until = until * 2  # sets with an empty coordinate look at more darts
    return signatures
