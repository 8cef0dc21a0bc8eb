"""Rabin-Karp hashes over sequences of bytes or words, and windows grouped by content.

Finding fixed-length windows that repeat in a corpus would take one row per window. Here
neighbouring windows are held together as a run: every window is named by its anchor, the
gram inside it with the smallest hash, and windows that follow each other with the same
anchor position form one run. Equal windows have equal anchors wherever they stand, so
windows only need comparing when their runs share an anchor; equal runs are settled as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# An odd multiplier of full period, and its inverse modulo 2**64.
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_PLACE = np.uint64((1 << 28) - 1)
#: One random 64-bit value for each byte, the same everywhere.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Hashes of any stretches of a sequence of 64-bit units, from one running sum."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        if len(_powers[0]) < n:
            for i, factor in enumerate((_STEP, _BACK)):
                steps = np.full(n + n // 4, factor, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(units * _powers[0][:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def every(self, length: int) -> np.ndarray:
        """Of all stretches of `length` units, by their start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _powers[1][:n]) if n else np.zeros(0, np.uint64)


@dataclass
class Runs:
    """Runs of windows: their first window, number of windows, anchor and content hash."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_runs(hashes: RollingHash, text_ends: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all windows that lie inside one text. `text_ends` are the ends of the
    texts in the sequence; a sequence has at most 2**28 units."""
    total = len(hashes.sums) - 1
    if total > int(_PLACE):
        raise ValueError("a text has over 2**28 units")
    n = total - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = hashes.every(gram)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)  # hash first, then place
    width, wanted = 1, window - gram + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    place = (least & _PLACE).astype(np.int64)
    # Windows that reach into the next text don't count.
    sizes = np.diff(text_ends, prepend=0)
    inside = np.arange(window, total + 1) <= np.repeat(text_ends, sizes)[:n]
    first = inside.copy()
    first[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    start = np.flatnonzero(first)
    counted = np.concatenate([[0], np.cumsum(inside)])
    count = np.diff(counted[np.append(start, n)]) if len(start) else np.zeros(0, np.int64)
    return Runs(start, count, grams[place[start]], hashes.of(start, start + count - 1 + window))


def word_bounds(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, which are separated by space, tab, line feed, vertical
    tab, form feed or carriage return, and the ends of the texts counted in words."""
    wordy = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    border = np.zeros(len(data) + 1, bool)
    border[text_ends] = border[0] = True
    starts = np.flatnonzero(wordy & (border[:-1] | np.concatenate([[True], ~wordy[:-1]])))
    ends = np.flatnonzero(wordy & (border[1:] | np.concatenate([~wordy[1:], [True]]))) + 1
    return starts, ends, np.searchsorted(starts, text_ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RollingHash(BYTE_VALUES[data]).of(starts, ends)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the stretches."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0
