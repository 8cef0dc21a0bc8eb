"""Byte-level byte-pair encoding with the `tokenizers` library, and its exact inverse.

The vocabulary comes as a rank file: one base64 token and its rank on each line. Every
byte is mapped to one printable character, so that the library sees a text without
control characters and an offset in characters is an offset in bytes. Decoding maps ids
back to bytes; only the joined bytes are read as UTF-8, because a character may be split
over several tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from facetable.llm.texts import pieces
from facetable.session import ship_package

#: Splits a text into the parts that are encoded separately, for rank files of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern always starts a new part where white space follows something else, so a text
# can be cut there first and equal pieces be encoded once. Python also counts the four
# separators 1C to 1F as white space, which the pattern does not.
_CUTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else the next free
    character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCoder:
    """Encodes texts into ids and ids into bytes."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, most_known: int = 400_000):
        import regex
        from tokenizers import Tokenizer, models

        table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines()) if t}
        self.characters = dict(enumerate(byte_characters()))
        named = {self._mapped(t): n for t, n in table.items()}
        # A pair merges when its joined bytes are a token; the token's rank orders the merges.
        merges = [
            (word[:i], word[i:])
            for word in sorted(named, key=named.get)
            for i in range(1, len(word))
            if word[:i] in named and word[i:] in named
        ]
        self.encoder = Tokenizer(models.BPE(vocab=named, merges=merges, ignore_merges=True))
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, n in table.items():
            self.tokens[n] = token
        # White space as in the Unicode property, which leaves out 1C to 1F.
        self.parts = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.known: dict[str, bytes] = {}
        self.most_known = most_known

    def _mapped(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self.characters)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, all in one call of the library."""
        parts, ends = [], []
        for piece in pieces:
            parts += self.parts.findall(piece)
            ends.append(len(parts))
        found = self.encoder.encode([self._mapped(p.encode()) for p in parts], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        stops = np.searchsorted(np.array(found.word_ids), ends).tolist()
        for piece, start, stop in zip(pieces, [0, *stops], stops):
            self.known[piece] = ids[start:stop].tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Pieces seen before are looked up; the table of them starts
        afresh once it is full."""
        cut = _CUTS.findall(text)
        if len(self.known) > self.most_known:
            self.known.clear()
        if new := [p for p in set(cut) if p not in self.known]:
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, cut)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _shared_coder(ranks: bytes) -> BytePairCoder:
    """A coder that a worker process keeps from task to task, with the pieces it knows."""
    return BytePairCoder(ranks)


def encode_texts(
    docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", decoded: str = "decoded", ends: str | None = None, packed: bool = False
) -> DataFrame:
    """Add to every row the ids of its whole text, the bytes that these ids decode to and,
    if `ends` names a column, the byte offset at which each token ends.

    Special strings inside a text are ordinary text. A null or empty text has no ids and
    no bytes. With `packed` the ids are one binary value, little-endian unsigned 32-bit
    integers, instead of a list. Rows are handled one by one, so repeated rows stay; columns of `docs` that
    have the name of an added column are replaced.
    """
    ship_package(docs.sparkSession)
    added = [ids, decoded, *([ends] if ends else [])]
    kept = docs.select([c for c in docs.columns if c not in added or c == text])
    source = "source text" if text in added else text
    if text in added:
        kept = kept.withColumnRenamed(text, source)
    schema = StructType(list(kept.schema.fields)).add(ids, BinaryType() if packed else ArrayType(IntegerType())).add(decoded, BinaryType())
    if ends:
        schema = schema.add(ends, ArrayType(IntegerType()))

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _shared_coder(ranks)
        lengths = np.array(list(map(len, coder.tokens)))
        for batch in pieces(batches, source, 1 << 20):
            found = [coder.encode(t or "") for t in batch.column(source).to_pylist()]
            columns = [*batch.columns, pa.array([f.tobytes() for f in found], pa.binary()) if packed else lists(found), pa.array([coder.decode(f) for f in found], pa.binary())]
            if ends:
                columns.append(lists([np.cumsum(lengths[f]) for f in found]))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    out = kept.mapInArrow(code, schema)
    return out.drop(source) if text in added else out
