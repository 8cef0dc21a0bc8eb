"""Exact token counts at every prefix of a text, for a piece vocabulary with byte fallback.

A text is encoded once. The count after each character is built by prefix dynamic
programming: the encoding of a prefix is the encoding of a shorter prefix plus one last
piece, and that piece is the only one whose pair with the piece before it survives
encoding. Pieces never reach over the start of a word, so counts within a word depend on
that word alone and the counts of a text are the running sum over its words. Questions
about truncation and budgets are then answered from the stored counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.llm.texts import Memo, pieces
from facetable.session import ship_package

_MARK = "▁"
# The encoder reads a space and this mark alike; those before a word belong to its pieces.
_WORDS = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")


class PrefixCounter:
    """Counts the pieces of every prefix of a word (spaces first, then other characters)."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        proto = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [proto.id_to_piece(i) for i in range(proto.get_piece_size())]
        usable = [n for i, n in enumerate(names) if not (proto.is_control(i) or proto.is_byte(i) or proto.is_unknown(i))]
        if any(re.search(f"[^{_MARK}]{_MARK}", n) for n in usable):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        if max(map(len, usable)) > 100:
            raise ValueError("the vocabulary has pieces of over 100 characters")
        finder = ahocorasick.Automaton()
        for name in usable:
            finder.add_word(name, name)
        finder.make_automaton()
        self.found = finder.iter
        self.whole = Memo(self._is_whole, 100_000)
        self.together = Memo(self._stay_apart, 600_000)

    def _split(self, text: str) -> list[str]:
        """The pieces of `text`, which is written with word marks, without the mark that
        the encoder puts before every text."""
        # A line end stands alone in every encoding, so what follows it is encoded as it stands.
        out = self.encode("\n" + text.replace(_MARK, " "), out_type=str)
        return out[out.index("<0x0A>") + 1 :]

    def _is_whole(self, piece: str) -> bool:
        return self._split(piece) == [piece]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return self._split(pair[0] + pair[1]) == [pair[0], pair[1]]

    def steps(self, word: str) -> bytes:
        """How the number of pieces changes with each character, as signed bytes: one
        more character can save no more pieces than the longest piece has characters."""
        last, counts, steps = [""], [0], []
        together, whole = self.together, self.whole

        def settle(piece: str, count: int) -> None:
            steps.append((count - counts[-1]) & 255)
            counts.append(count)
            last.append(piece)

        def settle_bytes(end: int) -> None:
            # Characters outside the vocabulary become their bytes, which never merge.
            while len(steps) < end:
                settle("", counts[-1] + len(word[len(steps)].encode()))

        for end, piece in self.found(word):  # all pieces in the word, by their ends
            if len(steps) < end:
                settle_bytes(end)
            if len(steps) == end:
                start = end + 1 - len(piece)
                if (not last[start] or together[last[start], piece]) and whole[piece]:
                    settle(piece, counts[start] + 1)
        settle_bytes(len(word))
        return bytes(steps)


@lru_cache(maxsize=1)
def _shared_counter(model: bytes) -> Memo:
    """The steps of words seen before, kept by a worker process from task to task."""
    return Memo(PrefixCounter(model).steps, 800_000)


def with_prefix_tokens(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its id, `n_bytes` (UTF-8) and `prefix_tokens`: the number of
    tokens of its first 0, 1, 2, … characters, as the encoder of `model` gives them
    without begin or end tokens. The last entry counts the whole text.

    A null or empty text has the counts [0]. Rows are handled one by one: repeated
    documents give repeated rows, and other columns are left out.
    """
    ship_package(docs.sparkSession)
    schema = docs.select(F.col(doc_id).alias("doc_id")).schema.simpleString()[7:-1] + ", n_bytes long, prefix_tokens array<int>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _shared_counter(model)
        for batch in pieces(batches, "text", 1 << 20):
            n_bytes, counts = [], []
            for value in batch.column("text").to_pylist():
                value = value or ""
                n_bytes.append(len(value.encode()))
                # The encoder puts a space before every text that isn't empty.
                words = _WORDS.findall(_MARK + value.replace(" ", _MARK)) if value else []
                found = np.frombuffer(b"".join(map(steps.__getitem__, words)), np.int8)
                total = np.cumsum(found, dtype=np.int32)
                # Entry 0 stands for the added space alone, where no text is left to count.
                total[:1] = 0
                counts.append(total if len(total) else np.zeros(1, np.int32))
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), lists], ["doc_id", "n_bytes", "prefix_tokens"]
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(count, schema)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def tokens_of_first(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of the text cut after `n_chars` characters (the whole text if it is shorter)."""
    return F.element_at(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1) + 1)


def chars_within(prefix_tokens: Column, budget: Column) -> Column:
    """The most characters from the start that take at most `budget` tokens. Counts may
    fall as a word is completed, so the last fitting prefix is sought, not the first."""
    fitting = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fitting)
