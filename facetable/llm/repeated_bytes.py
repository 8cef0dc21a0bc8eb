"""Repeated byte strings of a whole corpus, found with merged Burrows-Wheeler transforms.

Every byte that a string of fixed length covers which also starts anywhere else is removed.
Strings travel as runs of neighbouring windows (see `sequences`). Runs that occur more than
once as a whole are settled by a count. Where runs share an anchor but differ, one copy of
each goes to the task of that anchor, which builds transforms of small shards, merges them
(see `transforms`) and reads the repeated strings off the common prefixes. Only anchors with
more stretches than a task should hold have their strings counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.llm.sequences import BYTE_VALUES, RollingHash, covered, window_runs
from facetable.llm.texts import NULL_KEY, binary_array, chosen, in_text, intervals, pieces, stored, table, text_buffer
from facetable.llm.transforms import repeated_places
from facetable.session import ship_package

_PIECE = 1 << 20
_GRAM = 24
_BLOCKS = 4


class BytePiece:
    """The bytes of a batch of texts with their runs of windows."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        self.data, self.ends = text_buffer(batch.column("text"))
        self.runs = window_runs(RollingHash(BYTE_VALUES[self.data]), self.ends[1:], length, min(_GRAM, length))
        self.keys = batch.column("key").to_numpy()
        self.run_text = np.searchsorted(self.ends[1:], self.runs.start, side="right")


def _repeated_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From stretches of text, sorted by anchor, those windows that occur more than once.
    Stretches are gathered until they fill a piece; one anchor's stretches stay together."""
    held: list[pa.RecordBatch] = []

    def compare() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        data, ends = text_buffer(rows.column("part"))
        starts, stops = ends[:-1], ends[1:]
        block = length // _BLOCKS
        hashes = RollingHash(BYTE_VALUES[data]).every(block)
        names = np.zeros(len(data), np.int64)
        names[: len(hashes)] = np.unique(hashes, return_inverse=True)[1] + 1
        places = repeated_places(names, starts, stops, block, _BLOCKS)
        again = np.zeros(len(data) + 1, bool)
        again[places] = True
        first = np.flatnonzero(again & ~np.concatenate([[False], again[:-1]]))
        last = np.flatnonzero(again[:-1] & ~again[1:])
        row = np.searchsorted(stops, first, side="right")
        held.clear()
        keys, contents = (rows.column(c).to_numpy() for c in ("key", "content"))
        return table(key=keys[row], content=contents[row], first=first - starts[row], last=last - starts[row])

    size, anchor = 0, None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        _, ends = text_buffer(batch.column("part"))
        changes = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
        for start, stop in zip(changes, [*changes[1:], len(anchors)]):
            if size >= _PIECE and anchors[start] != anchor:
                yield compare()
                size = 0
            held.append(batch.slice(start, stop - start))
            size, anchor = size + int(ends[stop] - ends[start]), anchors[start]
    if held:
        yield compare()


def _counted_parts(parts: DataFrame, length: int) -> DataFrame:
    """The same as `_repeated_parts`, for anchors with more stretches than one task should
    hold: their windows are hashed and counted over all tasks."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "part", _PIECE):
            data, ends = text_buffer(batch.column("part"))
            hashes = RollingHash(BYTE_VALUES[data]).every(length)
            row = np.searchsorted(ends[1:], np.arange(len(hashes)), side="right")
            places = np.flatnonzero(np.arange(len(hashes)) + length <= ends[1:][row])
            keys, contents = (batch.column(c).to_numpy() for c in ("key", "content"))
            row = row[places]
            yield table(window=hashes[places], key=keys[row], content=contents[row], at=places - ends[row])

    windows = stored(parts.mapInArrow(list_windows, "window long, key long, content long, at long"), "string-windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(again, "window").select("key", "content", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_strings(texts: DataFrame, length: int, most_stretches: int) -> DataFrame:
    """For rows of (key, text): (key, runs, parts), the hashes of the runs that are removed
    as a whole, and for other runs the first and last of the windows that repeat."""

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = BytePiece(batch, length)
            runs = piece.runs
            _, once, times = np.unique(in_text(runs.content, piece.run_text), return_index=True, return_counts=True)
            yield table(anchor=runs.anchor[once], content=runs.content[once], key=piece.keys[piece.run_text[once]], times=times)

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = BytePiece(batch, length)
            runs = piece.runs
            _, once = np.unique(in_text(runs.content, piece.run_text), return_index=True)
            wanted = once[chosen(runs.content[once], piece.run_text[once], batch.column("contents"))]
            raw = piece.data.tobytes()
            stops = (runs.start + runs.count + length - 1)[wanted]
            parts = pa.array([raw[a:b] for a, b in zip(runs.start[wanted], stops)], pa.binary())
            rows = table(anchor=runs.anchor[wanted], content=runs.content[wanted], key=piece.keys[piece.run_text[wanted]])
            yield pa.RecordBatch.from_arrays([*rows.columns, parts], names=[*rows.schema.names, "part"])

    runs = stored(texts.mapInArrow(list_runs, "anchor long, content long, key long, times long"), "string-runs")
    shared = runs.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    runs = stored(runs.join(shared.select("anchor"), "anchor"), "string-shared-runs")
    contents = runs.groupBy("anchor", "content").agg(F.min("key").alias("first"), F.sum("times").alias("n"))
    settled = runs.join(contents.where("n > 1"), ["anchor", "content"]).select("key", "content")
    mixed = stored(contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "string-mixed-anchors")

    def stretches(anchors: DataFrame) -> DataFrame:
        wanted = contents.join(anchors.select("anchor"), "anchor").groupBy(F.col("first").alias("key"))
        found = texts.join(wanted.agg(F.collect_set("content").alias("contents")), "key")
        return found.mapInArrow(list_parts, "anchor long, content long, key long, part binary")

    few = stretches(mixed.where(F.col("n") <= most_stretches)).repartition("anchor").sortWithinPartitions("anchor")
    again = few.mapInArrow(lambda b: _repeated_parts(b, length), "key long, content long, first long, last long")
    common = mixed.where(F.col("n") > most_stretches)
    if common.limit(1).count():
        again = again.union(_counted_parts(stretches(common), length))
    again = stored(again, "string-parts")
    part = F.struct("content", "first", "last")
    both = settled.select("key", "content", F.lit(None).cast("struct<content:long,first:long,last:long>").alias("part"))
    both = both.union(again.select("key", F.lit(None).cast("long").alias("content"), part.alias("part")))
    return both.groupBy("key").agg(F.collect_set("content").alias("runs"), F.collect_list("part").alias("parts"))


def cut_repeated_strings(
    docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", most_stretches: int = 5_000
) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes (a multiple of 4) that also
    starts anywhere else, in the same text or another.

    Texts are UTF-8 bytes, strings never reach from one text into the next, and all are
    judged on the input. Returns one row for each input row: the id, `n_bytes`, `n_removed`,
    `removed` (the maximal intervals removed, in bytes) and `kept`, the remaining bytes
    joined, which may end or begin within a character. A null or empty text keeps no bytes.
    Repeated rows remove each other; other columns are left out.

    A task compares at most `most_stretches` stretches of one anchor, each shorter than two
    strings; anchors with more have their strings counted over all tasks, with equal results. 10,000
    stretches of 376 bytes take about 700 MB of memory.
    """
    if length % _BLOCKS or length < _BLOCKS:
        raise ValueError(f"length must be a positive multiple of {_BLOCKS}")
    ship_package(docs.sparkSession)
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_KEY)).alias("key")
    texts = docs.select(key, F.col(text).cast("string").alias("text"))
    rows = texts.join(repeated_strings(texts, length, most_stretches), "key", "left")
    rows = rows.withColumns(
        {
            "runs": F.coalesce("runs", F.array().cast("array<long>")),
            "parts": F.coalesce("parts", F.array().cast("array<struct<content:long,first:long,last:long>>")),
        }
    )
    schema = "key long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            piece = BytePiece(batch, length)
            runs, n = piece.runs, len(piece.data)
            whole = chosen(runs.content, piece.run_text, batch.column("runs"))
            starts, stops = runs.start[whole], (runs.start + runs.count + length - 1)[whole]
            lists = batch.column("parts")
            if parts := len(lists.flatten()):
                sizes = np.diff(lists.offsets.to_numpy())
                content, first, last = (lists.flatten().field(i).to_numpy() for i in range(3))
                names = in_text(content.view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
                own = in_text(runs.content, piece.run_text)
                order = np.argsort(own)
                at = np.minimum(np.searchsorted(own[order], names), max(0, len(order) - 1))
                # Rows that repeat an id may lack a run of the other row.
                known = own[order[at]] == names if len(order) else np.zeros(parts, bool)
                start = runs.start[order[at[known]]]
                starts = np.concatenate([starts, start + first[known]])
                stops = np.concatenate([stops, start + last[known] + length])
            gone = covered(starts, stops, n)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[piece.ends])
            left = binary_array(piece.data[~gone], np.concatenate([[0], np.cumsum(~gone)])[piece.ends])
            columns = [batch.column("key"), pa.array(np.diff(piece.ends)), pa.array(removed), intervals(gone, piece.ends), left]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_bytes", "n_removed", "removed", "kept"])

    known = F.when(F.col("key") != NULL_KEY, F.col("key")).cast(docs.schema[doc_id].dataType)
    return rows.mapInArrow(cut, schema).select(known.alias("doc_id"), "n_bytes", "n_removed", "removed", "kept")
