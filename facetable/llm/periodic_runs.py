"""Periodic runs: stretches of a text in which the same words repeat over and over.

A run has a period of q words: words that are q apart are equal, and no neighbouring word
continues this. Every run contains the longest Lyndon word from one of its places, in the
order of the words or in the opposite one, with the length of the period. So each place gives
two candidates, which are extended in both directions with the longest common extensions of
the text and of its reversal, each answered by a suffix tree.

Trees are built only for the parts of a text where short word groups return in step, which
every run with enough repeats does; ordinary prose has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.llm.sequences import RollingHash, covered, word_bounds, word_hashes
from facetable.llm.suffix_tree import CommonExtensions
from facetable.llm.texts import binary_array, in_text, pieces, text_buffer
from facetable.session import ship_package

_GRAM = 4
_PLACE = np.uint64((1 << 28) - 1)
_RUN = "array<struct<start:long,length:long,period:long>>"


def returning_parts(hashes: RollingHash, text_ends: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Which words may lie in a run of at least `least_words` words and `least_repeats`
    periods. In a run of period q, all groups of four words but the first q return after at
    most q words; periods are taken together between powers of two."""
    n = len(hashes.sums) - 1
    grams = hashes.every(_GRAM)
    if not len(grams):
        return np.zeros(n, bool)
    if n > int(_PLACE):
        raise ValueError("a text has over 2**28 words")
    text = np.searchsorted(text_ends, np.arange(len(grams)), side="right")
    packed = np.sort((in_text(grams, text) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64))
    place = (packed & _PLACE).astype(np.int64)
    gap = np.full(len(grams) + 1, n)
    same = (packed[1:] ^ packed[:-1]) <= _PLACE
    gap[place[1:][same]] = np.diff(place)[same]
    # A group that reaches into the next text doesn't count.
    gap[:-1][np.arange(len(grams)) + _GRAM > text_ends[text]] = n
    starts, ends, longest = [], [], 1
    while longest < 2 * int(np.diff(text_ends, prepend=0).max()) / least_repeats:
        shortest = longest // 2 + 1
        needed = max((least_repeats - 1) * shortest, least_words - longest) - _GRAM + 1
        steps = np.diff((gap <= longest).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        enough = end - begin >= needed
        starts.append(np.maximum(begin[enough] - longest, 0))
        ends.append(end[enough] + _GRAM - 1)
        longest *= 2
    return covered(np.concatenate(starts), np.concatenate(ends), n) if starts else np.zeros(n, bool)


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value, or the end."""
    values = ranks.tolist()
    found, waiting = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found)


def runs_of(symbols: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """The runs of a sequence as rows (start, length, period), by start, then period."""
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    forward, backward = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    found = []
    for order in (1, -1):
        # The longest Lyndon word from a place ends where the next smaller suffix starts.
        root = np.arange(n)
        following = _next_smaller(order * forward.rank[:n])
        inside = (following < n) & ((following - root) * least_repeats <= n)
        root, following = root[inside], following[inside]
        period = following - root
        after = forward.of(root, following)
        before = backward.of(n - root, n - following)
        length = before + period + after
        kept = length >= np.maximum(least_words, least_repeats * period)
        found.append(np.stack([root - before, length, period], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(
    docs: DataFrame, least_words: int = 6, least_repeats: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (doc_id, runs, collapsed) for each document: its periodic runs of at least
    `least_words` words and `least_repeats` (3 or more) periods, by start, then period, with
    start, length and period counted in words; and its words joined by single spaces, without
    those that repeat the first period of a run.

    Words are what stands between spaces, tabs and line ends. A null or empty text has no runs
    and collapses to an empty text. Rows are handled one by one, so repeated rows stay.
    """
    if least_repeats < 3 or least_words < 6:
        raise ValueError("runs have at least 3 periods and 6 words")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            data, byte_ends = text_buffer(batch.column("text"))
            starts, stops, ends = word_bounds(data, byte_ends[1:])
            words = word_hashes(data, starts, stops)
            word_ends = np.concatenate([[0], ends])
            places = np.flatnonzero(returning_parts(RollingHash(words), ends, least_words, least_repeats))
            text_of = np.searchsorted(ends, places, side="right")
            # All parts are laid end to end, with a symbol of its own before each.
            new = np.ones(len(places), bool)
            new[1:] = (np.diff(places) > 1) | (np.diff(text_of) > 0)
            at = np.arange(len(places)) + np.cumsum(new)
            symbols = np.zeros(len(places) + new.sum(), np.int64)
            known, symbols[at] = np.unique(words[places], return_inverse=True)
            symbols[at[new] - 1] = len(known) + np.arange(new.sum())
            start, length, period = runs_of(symbols, least_words, least_repeats).T
            first = np.searchsorted(at, start)
            start, text_of = places[first], text_of[first]
            gone = covered(start + period, start + length, len(words))
            fields = [pa.array(x) for x in (start - word_ends[text_of], length, period)]
            offsets = np.searchsorted(text_of, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, _joined(data, byte_ends, starts, stops, word_ends, ~gone)], ["doc_id", "runs", "collapsed"])

    schema = texts.select("doc_id").schema.simpleString()[7:-1] + f", runs {_RUN}, collapsed string"
    return texts.mapInArrow(find, schema)


def _joined(data: np.ndarray, byte_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, word_ends: np.ndarray, stays: np.ndarray) -> pa.Array:
    """The words that stay, joined by single spaces, for each text."""
    kept = np.flatnonzero(stays)
    text = np.searchsorted(word_ends[1:], kept, side="right")
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    data, ends = data.copy(), stops[kept]
    data[ends[followed]] = 0x20  # what stood behind the word
    chosen = covered(starts[kept], ends + followed, len(data)) if len(kept) else np.zeros(len(data), bool)
    return binary_array(data[chosen], np.concatenate([[0], np.cumsum(chosen)])[byte_ends]).cast(pa.string())
