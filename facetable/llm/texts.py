"""Helpers for functions that walk over Arrow batches of texts.

Texts are handled as whole UTF-8 buffers. A batch is cut into pieces of bounded size
at document ends, so that NumPy temporaries stay small whatever the batch size is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from facetable.session import work_dir

#: Stands for a null id where rows are joined by id; it comes before all others.
NULL_KEY = -(1 << 63)


class Memo(dict):
    """A cache of `compute(key)` that starts afresh when it holds `limit` entries.
    It only saves work: results never depend on what it holds."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the n + 1 offsets of the
    texts in them. A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about `max_bytes` bytes at most; a
    longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_buffer(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is read more than once to the session's shared folder and
    continue from there, so that lost executors cost a read, not a new computation."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that `stored` has written and that nothing reads any more."""
    for table in tables:
        jvm, conf = table.sparkSession._jvm, table.sparkSession._jsparkSession.sessionState().newHadoopConf()
        path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(conf).delete(path, True)


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in `data`; `ends` has n + 1 offsets."""
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def table(**columns: np.ndarray) -> pa.RecordBatch:
    """A batch of 64-bit integer columns."""
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()], names=list(columns))


def in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell apart the texts of a batch; `text` has each hash's text."""
    return hashes ^ ((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def chosen(hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which hashes stand in the list of their own text."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(in_text(hashes, text), in_text(values, np.repeat(np.arange(len(sizes)), sizes)))


def intervals(gone: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The maximal stretches of removed units (words or bytes) of each text, counted from
    its first unit. `ends` has the n + 1 offsets of the texts."""
    before = np.concatenate([[False], gone])
    border = np.zeros(len(gone) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(gone & (~before[:-1] | border[:-1]))
    stops = np.flatnonzero(gone & (~np.concatenate([gone[1:], [False]]) | border[1:])) + 1
    text = np.searchsorted(ends[1:], starts, side="right")
    offsets = np.searchsorted(starts, ends).astype(np.int32)
    fields = [pa.array((x - ends[text]).astype(np.int32)) for x in (starts, stops)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "end"]))
