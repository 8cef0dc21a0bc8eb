"""Ranked search for texts in all documents, by the words they share.

Documents are indexed in blocks of posting lists. Over each list lies a table of the greatest
impacts in stretches of 1, 2, 4, … postings. For an interval of documents the greatest impact
of each word then takes one look, and their sum bounds every score inside. The search takes the
intervals with the highest bounds first, scores the document with the greatest impact exactly,
and goes on with what lies before and after it. It ends when no bound reaches the k-th best
score. All searched texts advance together, so each step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetable.llm.sequences import BYTE_VALUES, RollingHash
from facetable.llm.texts import NULL_KEY, pieces, stored, text_buffer
from facetable.session import ship_package

#: Words of searched texts that one pass over the documents looks for, about 16 MB.
MOST_WORDS = 500_000
_POSTINGS = 1 << 20
_ITEMS = 500  # searched together in a block
_AT_ONCE = 100
_DOCS = 24  # bits for a document's place in its block

_LETTER = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTER[_low : _high + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def counted_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text as (text, hash, times), sorted, and the number of terms
    of each text with repeats. Terms are stretches of ASCII letters, digits and all characters
    beyond ASCII; only A to Z are lower-cased."""
    data, ends = text_buffer(batch.column("text"))
    letters = _LETTER[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(letters & (border[:-1] | np.concatenate([[True], ~letters[:-1]])))
    stops = np.flatnonzero(letters & (border[1:] | np.concatenate([~letters[1:], [True]]))) + 1
    text = np.searchsorted(ends[1:], starts, side="right")
    hashes = RollingHash(BYTE_VALUES[_LOWER[data]]).of(starts, stops).view(np.int64)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text) > 0) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(new))), np.bincount(text, minlength=batch.num_rows)


def index_blocks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Posting lists of the `wanted` terms (sorted hashes) for rows of (key, text), one row for
    each block of documents: their keys and numbers of terms, the terms in the block, how long
    their lists are, and the lists (places of documents, times)."""
    longs = "array<long>"
    schema = f"keys {longs}, sizes {longs}, terms {longs}, counts {longs}, places array<int>, times array<int>"

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, sizes, place, term, times = (np.concatenate(x) for x in zip(*parts))
        by_key = np.argsort(keys, kind="stable")
        new_place = np.empty(len(keys), np.int64)
        new_place[by_key] = np.arange(len(keys))
        place = new_place[place]
        order = np.lexsort((place, term))
        terms, counts = np.unique(term, return_counts=True)
        columns = [keys[by_key], sizes[by_key], wanted[terms], counts, place[order].astype(np.int32), times[order].astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["keys", "sizes", "terms", "counts", "places", "times"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in pieces(batches, "text", 1 << 20):
            text, hashes, times, sizes = counted_terms(batch)
            term = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            found = wanted[term] == hashes if len(wanted) else np.zeros(len(term), bool)
            parts.append((batch.column("key").to_numpy(), sizes, text[found] + n_docs, term[found], times[found]))
            n_docs, n_postings = n_docs + batch.num_rows, n_postings + found.sum()
            if n_postings >= _POSTINGS or n_docs >= 1 << _DOCS - 1:
                yield block(parts)
                parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield block(parts)

    return docs.mapInArrow(index, schema)


class BlockIndex:
    """A block's posting lists with their impacts, and tables of maxima over them."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int):
        """`weights` belong to the row's terms; `n_docs` and `n_terms` count all documents
        with terms and all their terms."""
        self.keys, self.terms, self.span = row["keys"], row["terms"], len(row["keys"]) + 1
        place, times = row["places"].astype(np.int64), row["times"].astype(np.int64)
        lengths = 25 + 75 * row["sizes"] * n_docs // max(n_terms, 1)
        impacts = np.repeat(weights, row["counts"]) * (1_000_000_000 * times // (1000 * times + 8 * lengths[place]))
        # One number holds a posting's list and document, another its impact and document.
        self.slots = np.repeat(np.arange(len(self.terms)), row["counts"]) * self.span + place
        self.ends = np.cumsum(row["counts"])
        self.most = [impacts << _DOCS | place]
        while 2 << len(self.most) - 1 <= row["counts"].max(initial=0):
            last, half = self.most[-1], 1 << len(self.most) - 1
            self.most.append(np.maximum(last[:-half], last[half:]))

    def greatest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The greatest impact among the postings from each `first` to before `last`, with its
        document, as one number."""
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in range(level.max(initial=-1) + 1):
            rows = np.flatnonzero(level == k)
            table = self.most[k]
            found[rows] = np.maximum(table[first[rows]], table[last[rows] - (1 << k)])
        return found


class Intervals:
    """Intervals of a block's documents still to be searched: their item, first document,
    bound and the document to part them at. Each has the postings inside it as stretches
    (term of the item, first, last) of the posting lists; terms without any are left out."""

    def __init__(self, block: BlockIndex, times: np.ndarray, item: np.ndarray, low: np.ndarray, owner: np.ndarray, stretches: np.ndarray):
        """`owner` says which interval a stretch belongs to, in ascending order."""
        some = stretches[1] < stretches[2]
        owner, stretches = owner[some], stretches[:, some]
        rows, start = np.unique(owner, return_index=True)
        self.stretches, bound = stretches, np.zeros((2, 0), np.int64)
        if len(rows):
            most = block.greatest(stretches[1], stretches[2])
            bound = np.stack([np.add.reduceat((most >> _DOCS) * times[stretches[0]], start), np.maximum.reduceat(most, start) & (1 << _DOCS) - 1])
        size = np.diff(np.append(start, len(owner)))
        self.heads = np.concatenate([[item[rows], low[rows]], bound, [start, size]]).astype(np.int64)

    def keep(self, chosen: np.ndarray) -> None:
        self.heads = self.heads[:, chosen]
        if 4 * self.heads[5].sum() < self.stretches.shape[1]:
            self.stretches = self.of(self.heads)[1]
            self.heads[4] = np.cumsum(self.heads[5]) - self.heads[5]

    def of(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of some intervals, and which of them each belongs to."""
        start, size = heads[4:]
        row = np.repeat(np.arange(len(size)), size)
        return row, self.stretches[:, np.arange(len(row)) + (start - np.cumsum(size) + size)[row]]

    def add(self, other: Intervals) -> None:
        other.heads[4] += self.stretches.shape[1]
        self.heads = np.concatenate([self.heads, other.heads], axis=1)
        self.stretches = np.concatenate([self.stretches, other.stretches], axis=1)


class Searches:
    """The k best documents of each searched text so far. `ends` are the ends of the texts'
    terms in `terms`, which holds each once, with its `times`."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, ends: np.ndarray, k: int):
        self.terms, self.times, self.k, self.n = terms, times, k, len(ends)
        self.owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        none = np.zeros(0, np.int64)
        self.item, self.score, self.key = none, none, none
        # What the next document must beat: a score above 0 at first.
        self.least, self.least_key = np.zeros(self.n, np.int64), np.full(self.n, NULL_KEY)

    def _note(self, item: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        item, score, key = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.key, key)))
        order = np.lexsort((key, -score, item))
        item, score, key = item[order], score[order], key[order]
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        kept = nth < self.k
        self.item, self.score, self.key = item[kept], score[kept], key[kept]
        last = nth == self.k - 1
        self.least[item[last]], self.least_key[item[last]] = score[last], key[last]

    def _better(self, item: np.ndarray, score: np.ndarray, key: np.ndarray) -> np.ndarray:
        return (score > self.least[item]) | ((score == self.least[item]) & (key < self.least_key[item]))

    def search(self, block: BlockIndex) -> None:
        """Take the block's documents into account."""
        if not len(block.terms):
            return
        lists = np.minimum(np.searchsorted(block.terms, self.terms), len(block.terms) - 1)
        here = np.flatnonzero(block.terms[lists] == self.terms)
        for item in range(0, self.n, _ITEMS):
            low, high = np.searchsorted(self.owner[here], [item, item + _ITEMS])
            self._search(block, lists, here[low:high])

    def _search(self, block: BlockIndex, lists: np.ndarray, here: np.ndarray) -> None:
        ends = block.ends[lists[here]]
        whole = np.stack([here, np.concatenate([[0], block.ends])[lists[here]], ends])
        ahead = Intervals(block, self.times, np.arange(self.n), np.zeros(self.n, np.int64), self.owner[here], whole)
        promising = lambda intervals: self._better(intervals.heads[0], intervals.heads[2], block.keys[intervals.heads[1]])
        while True:
            ahead.keep(promising(ahead))
            if not ahead.heads.shape[1]:
                return
            ahead.keep(np.lexsort((-ahead.heads[2], ahead.heads[0])))
            item = ahead.heads[0]
            now = np.arange(len(item)) - np.searchsorted(item, item) < _AT_ONCE
            item, low, _, part = ahead.heads[:4, now]
            row, (term, first, last) = ahead.of(ahead.heads[:, now])
            slot = lists[term] * block.span + part[row]
            at = np.searchsorted(block.slots, slot)
            held = (at < last) & (block.slots[np.minimum(at, len(block.slots) - 1)] == slot)
            score = np.zeros(len(item), np.int64)
            np.add.at(score, row[held], (block.most[0][at[held]] >> _DOCS) * self.times[term[held]])
            good = self._better(item, score, block.keys[part])
            self._note(item[good], score[good], block.keys[part[good]])
            # What lies before and after the document.
            halves = np.concatenate([[term, first, at], [term, at + held, last]], axis=1)
            owner = np.concatenate([row, row + len(item)])
            halves = Intervals(block, self.times, np.tile(item, 2), np.concatenate([low, part + 1]), owner, halves)
            halves.keep(promising(halves))
            ahead.keep(~now)
            ahead.add(halves)


def _texts(table: DataFrame, key: str, text: str) -> DataFrame:
    return table.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).cast("string").alias("text"))


def _terms_of(items: DataFrame) -> DataFrame:
    """(key, term, times) for the terms of all texts of an item."""

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            text, hashes, times, _ = counted_terms(batch)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(hashes), pa.array(times)], ["key", "term", "times"])

    return items.mapInArrow(list_terms, "key long, term long, times long").groupBy("key", "term").agg(F.sum("times").alias("times"))


def _search_part(texts: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of the items whose (key, term, times) are given, from every task."""
    rows = terms.orderBy("key", "term").toPandas()
    items, owner = np.unique(rows["key"].to_numpy(np.int64), return_inverse=True)
    term, times = rows["term"].to_numpy(np.int64), rows["times"].to_numpy(np.int64)
    wanted = np.unique(term)
    blocks = stored(index_blocks(texts, wanted), "posting-lists")
    totals = blocks.select(F.explode("sizes").alias("size")).agg(F.count(F.when(F.col("size") > 0, 1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    counts = blocks.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("n")).toPandas()
    holding = np.zeros(len(wanted), np.int64)
    holding[np.searchsorted(wanted, counts["terms"].to_numpy(np.int64))] = counts["n"]
    weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * holding + 1))).astype(np.int64)
    ends = np.cumsum(np.bincount(owner, minlength=len(items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = Searches(term, times, ends, k)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                searches.search(BlockIndex(row, weights[np.searchsorted(wanted, row["terms"])], *totals))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items[searches.item], searches.key, searches.score)], ["item", "key", "score"])

    return blocks.mapInArrow(search, "item long, key long, score long")


def search_texts(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", most_words: int = MOST_WORDS
) -> DataFrame:
    """The `k` documents with the highest scores above 0 for the text of each item, as rows
    (item_id, rank, doc_id, score); equal scores go by the smaller id.

    A document's score adds up, over the terms of the item with repeats, the term's weight,
    which falls with the number of documents that hold it, times a share that grows with its
    occurrences in the document and falls with the document's length. All steps are in whole
    numbers, so results don't depend on how the work is divided. Null or empty texts match
    nothing. Null ids come before others. Rows that repeat a document count and rank like
    others; texts with the same item id are searched as one, repeated rows once.
    """
    ship_package(docs.sparkSession)
    terms = stored(_terms_of(_texts(items, item_id, text).distinct()), "searched-terms")
    groups = max(1, -(-terms.count() // most_words))
    texts = _texts(docs, doc_id, text)
    found = None
    for group in range(groups):
        part = _search_part(texts, terms.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    known = lambda c, table, name: F.when(F.col(c) != NULL_KEY, F.col(c)).cast(table.schema[name].dataType)
    return best.select(known("item", items, item_id).alias("item_id"), "rank", known("key", docs, doc_id).alias("doc_id"), "score")
