"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are written in ascending order of their ids, each followed by an end token, and cut
into sequences of a fixed length. A file is an Arrow IPC file: record batches of equally many
rows with the columns `tokens` and `mask`, both fixed-size lists, so any sequence is found by
arithmetic and read from the mapped file without a copy. The last sequence of a file is
padded; its mask, one bit for each token, is false there. The column `documents` lists the documents that start in a
sequence, so that files can be read back without another table.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetable.llm.byte_pairs import byte_characters
from facetable.llm.texts import Memo, pieces, stored
from facetable.session import ship_package

_SPACES = re.compile(r" (?:\s|$)")
_CUTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class TextEncoder:
    """Encodes texts with a byte-level tokenizer of the `tokenizers` library. The library
    splits and merges each word once; words seen before are looked up."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_buffer(tokenizer)
        self.dtype = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.characters = dict(enumerate(byte_characters()))
        self.parts = Memo(self._merge, 500_000)
        self.words = Memo(lambda word: self._split(" " + word), 800_000)
        self.pieces = Memo(self._split, 200_000)

    def _merge(self, part: str) -> bytes:
        return np.array([t.id for t in self.whole.model.tokenize(part)], self.dtype).tobytes()

    def _split(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece[0] == " ":
            return self._merge(piece.encode().decode("latin-1").translate(self.characters))
        return b"".join(self.parts[part] for part, _ in self.whole.pre_tokenizer.pre_tokenize_str(piece))

    def encode(self, text: str) -> bytes:
        """The packed ids of a text, without begin, end or other added tokens."""
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if _SPACES.search(text):
            return b"".join(map(self.pieces.__getitem__, _CUTS.findall(text)))
        # A single space always starts a new part, together with what follows it.
        first, *others = text.split(" ")
        return (self.pieces[first] if first else b"") + b"".join(map(self.words.__getitem__, others))


@lru_cache(maxsize=1)
def _shared_encoder(tokenizer: bytes) -> TextEncoder:
    return TextEncoder(tokenizer)


class SequenceWriter:
    """Writes documents to one file, a batch of `rows` sequences at a time."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int, rows: int):
        self.length, self.dtype, self.size = length, dtype, length * rows
        lists = [pa.list_(t, length) for t in (pa.from_numpy_dtype(dtype), pa.bool_())]
        self.schema = pa.schema([("tokens", lists[0]), ("mask", lists[1]), ("documents", pa.list_(_DOCUMENT))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.documents = bytearray(), []
        self.written = self.total = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n = len(ids) // self.dtype.itemsize
        self.documents.append((doc_id, self.total, n))
        self.total += n
        self.waiting += ids
        while len(self.waiting) >= self.size * self.dtype.itemsize:
            self._write(self.size)

    def _write(self, n: int) -> None:
        """Write a batch with the next `n` tokens, padded to whole sequences."""
        rows = -(-n // self.length)
        n_bytes = n * self.dtype.itemsize
        tokens = np.zeros(rows * self.length, self.dtype)
        tokens[:n] = np.frombuffer(bytes(self.waiting[:n_bytes]), self.dtype)
        del self.waiting[:n_bytes]
        mask = np.arange(len(tokens)) < n
        until = self.written + n
        here = [d for d in self.documents if d[1] < until]
        self.documents = self.documents[len(here) :]
        row_ends = np.searchsorted([d[1] for d in here], self.written + np.arange(rows + 1) * self.length)
        row_ends[-1] = len(here)
        fields = [pa.array([d[i] for d in here], pa.int64()) for i in range(3)]
        documents = pa.ListArray.from_arrays(pa.array(row_ends.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(_DOCUMENT)))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (tokens, mask)]
        self.file.write_batch(pa.record_batch([*lists, documents], schema=self.schema))
        self.written = until

    def close(self) -> None:
        if self.waiting:
            self._write(len(self.waiting) // self.dtype.itemsize)
        self.file.close()


class SequenceFile:
    """Random access to the sequences of an open file."""

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        self.rows = self.file.get_batch(0).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of sequence `i`, as views of the file's memory if it is mapped."""
        batch = self.file.get_batch(i // self.rows)
        tokens, mask = (batch.column(name)[i % self.rows].values for name in ("tokens", "mask"))
        return tokens.to_numpy(), mask

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """(doc_id, start in the file, number of tokens, crc32 of the tokens as unsigned
        32-bit integers) of each document, in order. Holds one batch at a time."""
        at, open_documents = 0, []
        for b in range(self.file.num_record_batches):
            batch = self.file.get_batch(b)
            tokens = batch.column("tokens").flatten().to_numpy()
            open_documents += [[*d.values(), 0] for d in batch.column("documents").flatten().to_pylist()]
            unfinished = []
            for document in open_documents:
                _, start, n, crc = document
                part = tokens[max(start - at, 0) : start + n - at]
                document[3] = zlib.crc32(part.astype("<u4").tobytes(), crc)
                if start + n <= at + len(tokens):
                    yield tuple(document)
                else:
                    unfinished.append(document)
            open_documents, at = unfinished, at + len(tokens)


def _opened(path: str) -> tuple[pa.fs.FileSystem, str]:
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: bytes, end_id: int, length: int = 2048, rows: int = 64, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all documents to files in `folder`, which all executors must reach,
    and return one row (part, file, n_tokens, n_sequences) for each file. Files follow each
    other in the order of `part`, documents in ascending order of their ids.

    A null or empty text is its end token alone. Null ids come first. Rows with the same id
    stand next to each other, ordered by a hash of their texts. A table without rows gives no
    file. A task that is repeated writes the same file again.
    """
    ship_package(docs.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Rows that share an id may be many, so ranges are also cut within an id.
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), content.alias("text")).withColumn("tie", F.xxhash64("text"))
    dealt = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer = _shared_encoder(tokenizer), TaskContext.get().partitionId(), None
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in pieces(batches, "text", 1 << 20):
            if writer is None:
                files, root = _opened(folder)
                files.create_dir(root, recursive=True)
                name, passing = f"{root}/part-{part:06d}.arrow", f"{root}/_{uuid.uuid4().hex}"
                sink = files.open_output_stream(passing)
                writer = SequenceWriter(sink, encoder.dtype, length, rows)
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                writer.add(key, encoder.encode(value) + end)
        if writer:
            writer.close()
            sink.close()
            files.move(passing, name)
            sequences = -(-writer.total // length)
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/part-{part:06d}.arrow"], "n_tokens": [writer.total], "n_sequences": [sequences]})

    return stored(dealt.mapInArrow(write, "part long, file string, n_tokens long, n_sequences long"), "token-files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row (doc_id, start, n_tokens, ids_crc32) for each document in the files that
    `write_token_files` has returned: where its ids start among those of all documents, how
    many they are with the end token, and their checksum."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                system, path = _opened(file)
                with system.open_input_file(path) as source:
                    found = np.array([(d[0] is None, d[0] or 0, *d[1:]) for d in SequenceFile(source).documents()], np.int64).reshape(-1, 5)
                ids = pa.array(found[:, 1], mask=found[:, 0].astype(bool))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (found[:, 2] + before, found[:, 3], found[:, 4]))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file: the ids in all files before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return places.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
