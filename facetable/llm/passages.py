"""Repeated passages: parts of documents covered by word windows that an earlier document
also has.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows travel as runs
(see `sequences`): runs that are equal as a whole are settled by one count, and only where
runs share an anchor but differ are single windows counted. Both counts keep the smallest
document of each hash and combine within tasks first, so a passage that a third of all
documents share costs no task more than others. Repeated windows then merge into maximal
intervals, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.llm.sequences import RollingHash, covered, window_runs, word_bounds, word_hashes
from facetable.llm.texts import NULL_KEY, binary_array, chosen, intervals, pieces, stored, table, text_buffer
from facetable.session import ship_package

_PIECE = 1 << 20


class WordPiece:
    """The words of a batch of texts with their hashes and runs of windows."""

    def __init__(self, batch: pa.RecordBatch, window: int, gram: int):
        self.data, self.byte_ends = text_buffer(batch.column("text"))
        self.starts, self.stops, self.ends = word_bounds(self.data, self.byte_ends[1:])
        self.hashes = RollingHash(word_hashes(self.data, self.starts, self.stops))
        self.runs = window_runs(self.hashes, self.ends, window, gram)
        self.keys = batch.column("key").to_numpy()
        self.run_text = np.searchsorted(self.ends, self.runs.start, side="right")


def repeated_windows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """For rows of (key, text), the hashes of runs and of single windows that also start
    in a text with a smaller key: (key, runs, windows), one row for each key with any."""

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = WordPiece(batch, window, gram)
            runs = piece.runs
            # A text that repeats itself has the same run many times.
            _, once = np.unique(runs.content + piece.run_text.astype(np.uint64), return_index=True)
            yield table(anchor=runs.anchor[once], content=runs.content[once], key=piece.keys[piece.run_text[once]])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = WordPiece(batch, window, gram)
            runs = piece.runs
            wanted = chosen(runs.content, piece.run_text, batch.column("contents"))
            places = np.flatnonzero(covered(runs.start[wanted], (runs.start + runs.count)[wanted], len(piece.starts)))
            text = np.searchsorted(piece.ends, places, side="right")
            yield table(window=piece.hashes.every(window)[places], key=piece.keys[text])

    runs = stored(texts.mapInArrow(list_runs, "anchor long, content long, key long"), "passage-runs")
    shared = runs.groupBy("anchor").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    runs = stored(runs.join(shared.select("anchor"), "anchor"), "passage-shared-runs")
    contents = runs.groupBy("anchor", "content").agg(F.min("key").alias("first"))
    settled = runs.join(contents, ["anchor", "content"]).where("key > first").select("key", "content")
    mixed = contents.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    wanted = contents.join(mixed.select("anchor"), "anchor").groupBy(F.col("first").alias("key"))
    windows = texts.join(wanted.agg(F.collect_set("content").alias("contents")), "key").mapInArrow(list_windows, "window long, key long")
    windows = stored(windows, "passage-windows")
    firsts = windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    single = windows.join(firsts, "window").where("key > first").select("key", "window")
    none = F.lit(None).cast("long")
    both = settled.select("key", "content", none.alias("window")).union(single.select("key", none.alias("content"), "window"))
    return both.groupBy("key").agg(F.collect_set("content").alias("runs"), F.collect_set("window").alias("windows"))


def cut_repeated_passages(
    docs: DataFrame, window: int = 50, gram: int = 12, doc_id: str = "doc_id", text: str = "text", rewrite_all: bool = False
) -> DataFrame:
    """Cut out of each text every word covered by `window` consecutive words that also
    start in a document with a smaller id.

    Words are what stands between spaces, tabs and line ends. Windows are judged on the
    texts as given. What is left of a text that loses words is its other words joined by
    single spaces; other texts stay as they are, unless `rewrite_all` joins theirs too.
    Adds `n_words`, `n_removed` and `removed`, the maximal intervals cut out, in words;
    columns of those names are replaced. A null text has no words and becomes empty only
    with `rewrite_all`. A null id comes before every other id, and rows with the same id
    don't remove each other's words.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed", "removed")]
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_KEY)).alias("key")
    texts = docs.select(key, F.col(text).cast("string").alias("text"))
    found = repeated_windows(texts, window, gram)
    rows = docs.select(key, F.col(text).cast("string").alias("text"), F.struct(*others).alias("others")).join(found, "key", "left")
    empty = F.array().cast("array<long>")
    rows = rows.withColumns({c: F.coalesce(c, empty) for c in ("runs", "windows")})
    schema = "others " + rows.schema["others"].dataType.simpleString() + ", text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = WordPiece(batch, window, gram)
            runs, n = piece.runs, len(piece.starts)
            whole = chosen(runs.content, piece.run_text, batch.column("runs"))
            gone = covered(runs.start[whole], (runs.start + runs.count + window - 1)[whole], n)
            if len(batch.column("windows").flatten()):
                every = piece.hashes.every(window)
                text_of = np.searchsorted(piece.ends, np.arange(len(every)), side="right")
                single = np.flatnonzero(chosen(every, text_of, batch.column("windows")))
                gone |= covered(single, single + window, n)
            word_ends = np.concatenate([[0], piece.ends])
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[word_ends])
            changed = (removed > 0) | rewrite_all
            kept = _joined(piece, gone, changed)
            if not rewrite_all:
                kept = pa.compute.if_else(pa.array(changed), kept, batch.column("text"))
            columns = [batch.column("others"), kept, pa.array(np.diff(word_ends)), pa.array(removed), intervals(gone, word_ends)]
            yield pa.RecordBatch.from_arrays(columns, names=["others", "text", "n_words", "n_removed", "removed"])

    out = rows.mapInArrow(cut, schema)
    added = ["n_words", "n_removed", "removed"]
    return out.select(*[F.col("text").alias(text) if c == text else F.col("others")[c].alias(c) for c in docs.columns if c not in added], *added)


def _joined(piece: WordPiece, gone: np.ndarray, changed: np.ndarray) -> pa.Array:
    """The words that stay in the changed texts, joined by spaces; other texts are empty."""
    stays = np.flatnonzero(~gone & np.repeat(changed, np.diff(piece.ends, prepend=0)))
    text = np.searchsorted(piece.ends, stays, side="right")
    last = np.ones(len(stays), bool)
    last[:-1] = text[1:] != text[:-1]
    data = piece.data.copy()
    ends = piece.stops[stays]
    data[ends[~last]] = 0x20  # what stood behind the word
    kept = covered(piece.starts[stays], ends + ~last, len(data)) if len(stays) else np.zeros(len(data), bool)
    return binary_array(data[kept], np.concatenate([[0], np.cumsum(kept)])[piece.byte_ends]).cast(pa.string())
