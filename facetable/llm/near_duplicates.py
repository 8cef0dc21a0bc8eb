"""Near-duplicate documents by the similarity of their word shingles.

Documents with the same words are first held as one. Signatures of darts (see `darts`) are
cut into bands, and documents that agree on a band meet in a bucket. Each document is compared
with the central one of each of its buckets, the one that meets most others over all bands.
Where a bucket then still holds several classes, its documents are ordered by the values of the
following bands, and each is compared with the next ones that are in another class. So pairs
grow in proportion to the size of a bucket. Pairs are checked on their full shingle sets, and
linked documents form classes.

Documents of buckets that still hold pairs across classes are then joined on the rarest shingles
of their sets. That finds every similar pair among them, and documents that share no more than
common passages do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetable.llm.darts import dart_signatures
from facetable.llm.sequences import RollingHash, mix, word_bounds, word_hashes
from facetable.llm.texts import NULL_KEY, binary_array, discard, pieces, stored, text_buffer
from facetable.session import ship_package

_PIECE = 1 << 20
_PARTS = 256


def shingle_sets(batch: pa.RecordBatch, words: int, counted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of a batch of texts: their hashes, texts and weights, sorted by
    text and hash; and a hash of each text's words, 0 where it has none. A text of fewer
    words is one shingle. A shingle weighs 1, or the times it occurs if `counted`."""
    data, byte_ends = text_buffer(batch.column("text"))
    starts, stops, ends = word_bounds(data, byte_ends[1:])
    hashes = RollingHash(word_hashes(data, starts, stops))
    begins = np.concatenate([[0], ends[:-1]])
    content = np.where(ends > begins, hashes.of(begins, ends) | np.uint64(1), np.uint64(0))
    every = hashes.every(words)
    text = np.searchsorted(ends, np.arange(len(every)), side="right")
    inside = np.arange(len(every)) + words <= ends[np.minimum(text, len(ends) - 1)]
    short = np.flatnonzero((ends > begins) & (ends - begins < words))
    shingles = np.concatenate([every[inside], content[short]])
    text = np.concatenate([text[inside], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    places = np.flatnonzero(new)
    times = np.diff(np.append(places, len(new))) if counted else np.ones(len(places), np.int64)
    return shingles[places], text[places], times, content


def _signed(batches: Iterator[pa.RecordBatch], words: int, counted: bool, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    odd = np.arange(1, 2 * rows, 2, dtype=np.uint64) * np.uint64(0x8EBC6AF09C88C6E3)
    for batch in pieces(batches, "text", _PIECE):
        shingles, text, weights, content = shingle_sets(batch, words, counted)
        darts = dart_signatures(shingles, text, weights.astype(float), batch.num_rows, bands * rows)
        joined = mix((darts.reshape(-1, bands, rows) * odd).sum(axis=2) + np.arange(bands, dtype=np.uint64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands), pa.array(joined.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(content.view(np.int64)), lists], names=["key", "content", "bands"])


def _with_shingles(batches: Iterator[pa.RecordBatch], words: int, counted: bool) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", _PIECE):
        shingles, text, times, _ = shingle_sets(batch, words, counted)
        # A shingle that counts n times stands for n elements.
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        elements = np.repeat(shingles, times) + mix(nth.astype(np.uint64))
        text = np.repeat(text, times)
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
        parts = np.bincount(text * _PARTS + (elements >> np.uint64(56)).astype(np.int64), minlength=batch.num_rows * _PARTS)
        parts = binary_array(np.minimum(parts, 255).astype(np.uint8), np.arange(batch.num_rows + 1) * _PARTS)
        columns = [batch.column("key"), pa.array(np.diff(ends)), parts, binary_array(elements.view(np.uint8), ends * 8)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "size", "parts", "shingles"])


def _possible(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs without those that can't be similar: two sets differ in at least as many
    elements as the sizes of their parts do."""
    for batch in batches:
        left, right = (text_buffer(batch.column(f"{side}_parts"))[0].reshape(-1, _PARTS).astype(np.int16) for side in ("left", "right"))
        size = sum(batch.column(f"{side}_size").to_numpy() for side in ("left", "right"))
        keep = np.abs(left - right).sum(axis=1) * (1 + least) <= size * (1 - least) + 1e-6
        yield batch.select(["left", "right"]).filter(pa.array(keep))


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("left_shingles"), batch.column("right_shingles")):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both >= least * (len(a) + len(b) - both))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose sets have a similarity of `least` or more. Whole sets travel only for
    pairs that the sizes of their parts leave possible."""
    for columns, kept in ((["size", "parts"], _possible), (["shingles"], _similar)):
        for side in ("left", "right"):
            pairs = pairs.join(sets.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        pairs = pairs.mapInArrow(lambda b, kept=kept: kept(b, least), "left long, right long").distinct()
    return pairs


def bucket_entries(signed: DataFrame) -> DataFrame:
    """One row (value, key, near, after, n) for each document in a bucket of `n` documents, 2
    or more. `near` and `after` hold 16 bits of each of the eight bands that follow. `signed`
    has rows of (key, bands)."""

    def packed(first: Column) -> Column:
        bits = [F.shiftleft(F.get("bands", (first + k) % F.size("bands")).bitwiseAND(0xFFFF), 48 - 16 * k) for k in range(4)]
        return reduce(Column.bitwiseOR, bits)

    bands = F.transform("bands", lambda value, i: F.struct(value.alias("value"), packed(i + 1).alias("near"), packed(i + 5).alias("after")))
    entries = signed.select("key", F.inline(bands))
    buckets = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(buckets, "value")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Pairs (key, other) as (left, right) with the smaller key first, each once."""
    return pairs.select(F.least("key", "other").alias("left"), F.greatest("key", "other").alias("right")).distinct()


def central_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of each document with the central one of each of its buckets."""
    meets = entries.groupBy("key").agg(F.sum("n").alias("meets"))
    central = entries.join(meets, "key").groupBy("value").agg(F.max_by("key", F.struct("meets", "key")).alias("other"))
    return _ordered(entries.join(central, "value").where("key <> other"))


def neighbour_pairs(entries: DataFrame, classes: DataFrame, neighbours: int, part: int = 1000) -> DataFrame:
    """Pairs across the classes (key, class) of a bucket: each document with the next
    `neighbours` ones in the order of the following bands. A large bucket is ordered in parts
    of about `part` documents, which agree on the next band or fall together by chance."""
    rows = entries.join(classes, "key")
    mixed = rows.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    rows = rows.join(mixed.select("value"), "value").withColumn("part", F.pmod(F.shiftrightunsigned("near", 48), F.ceil(F.col("n") / part)))
    order = Window.partitionBy("value", "part").orderBy("near", "after", "key")
    following = F.array(*[F.lead(F.struct("key", "class"), i).over(order) for i in range(1, neighbours + 1)])
    met = rows.select("key", "class", following.alias("following")).select("key", "class", F.explode("following").alias("next"))
    return _ordered(met.where("class <> next.class").select("key", F.col("next.key").alias("other")))


def link_classes(links: DataFrame) -> DataFrame:
    """For links (left, right): every linked key and the smallest key of its class. Labels
    sink along links, and each label then takes its own label, so rounds grow with the
    logarithm of a chain's length."""
    both = stored(links.select("left", "right").union(links.select(F.col("right"), F.col("left"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("left").alias("key")).agg(F.least(F.min("right"), F.first("left")).alias("class")), "labels")
    while True:
        near = both.join(labels, both["right"] == labels["key"]).groupBy(F.col("left").alias("key")).agg(F.min("class").alias("near"))
        lower = labels.join(near, "key").select("key", F.least("class", "near").alias("class"), F.col("class").alias("before"))
        lower = stored(lower, "labels")
        target = lower.select(F.col("key").alias("class"), F.col("class").alias("next"))
        following = stored(lower.join(target, "class").select("key", F.col("next").alias("class"), "before"), "labels")
        changed = following.where(F.col("class") != F.col("before")).limit(1).count()
        discard(labels, lower)
        labels = following
        if not changed:
            discard(both)
            return labels.select("key", "class")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (key, class) once links (left, right) between their keys count too."""
    for side in ("left", "right"):
        links = links.join(classes.select(F.col("key").alias(side), F.col("class").alias(f"{side}_class")), side)
    labels = link_classes(links.select(F.col("left_class").alias("left"), F.col("right_class").alias("right")))
    labels = labels.select(F.col("key").alias("class"), F.col("class").alias("next"))
    return stored(classes.join(labels, "class", "left").select("key", F.coalesce("next", "class").alias("class")), "classes")


def _as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "shingles", _PIECE):
        data, ends = text_buffer(batch.column("shingles"))
        lists = pa.ListArray.from_arrays(pa.array((ends // 8).astype(np.int32)), pa.array(data.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.select(["key", "class", "size"]).columns, lists], names=["key", "class", "size", "shingles"])


def remaining_documents(entries: DataFrame, classes: DataFrame, neighbours: int) -> DataFrame:
    """Documents (key, class) with a bucket that holds several classes and is too large for
    its documents and their next `neighbours` ones to make up all its pairs."""
    rows = entries.where(F.col("n") > neighbours + 1).select("value", "key").join(classes, "key")
    mixed = rows.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    return rows.join(mixed.select("value"), "value").select("key", "class").distinct()


def prefix_pairs(docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs across the classes of `docs` (key, class), among them every pair with a similarity
    of `similarity` or more.

    The shingles of a set are put in one order for all sets: first those that only one class
    has, then from rare to common. From the first shingle that two sets share, each must have
    at least as many left as the sets need in common. So only the beginnings of sets are
    joined, and a set with too many shingles of its own joins nothing.
    """
    lists = sets.join(docs, "key").select("key", "class", "size", "shingles").mapInArrow(_as_lists, "key long, class long, size long, shingles array<long>")
    lists = lists.withColumn("set", F.xxhash64("shingles"))
    elements = lists.select("key", "class", "size", "set", F.explode("shingles").alias("shingle"))
    shared = elements.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    order = Window.partitionBy("key", "set").orderBy(F.desc("n"), "shingle")
    ranked = elements.join(shared.where("low <> high").select("shingle", "n"), "shingle").withColumn("left", F.dense_rank().over(order))
    # Of a similar pair, the larger set shares this part of its shingles and the smaller one more.
    larger = ranked.where(F.col("left") >= similarity * F.col("size") - 1e-6)
    larger = stored(larger.select("key", "class", "size", "left", "shingle"), "set-beginnings")
    smaller = larger.where(F.col("left") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-6)
    a, b = larger.alias("a"), smaller.alias("b")
    common = F.least("a.left", "b.left") >= similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") != F.col("b.class")) & (F.col("a.size") >= F.col("b.size")) & common)
    pairs = stored(_ordered(met.select(F.col("a.key").alias("key"), F.col("b.key").alias("other"))), "prefix-pairs")
    discard(larger)
    return pairs


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    counted: bool = False,
    bands: int = 24,
    rows: int = 4,
    neighbours: int = 2,
    exhaustive: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row (doc_id, class_id) for each document: the smallest id of the texts that it is
    linked to, directly or over others, by a Jaccard similarity of `similarity` or more
    between their sets of `words`-word shingles. With `counted`, shingles weigh as often as
    they occur.

    Texts with the same words are always one class; a text with fewer than `words` words is
    one shingle; a text without words is a class of its own. Null ids count as one id that
    comes before all others. A pair at a similarity of 0.8 is missed by all 24 bands of 4
    with a chance of 3 in a million. All pairs that meet in a band count. With `exhaustive` off,
    those that neither a central document nor `neighbours` next ones cover are left out, so that
    a document that meets a similar one may stay apart.
    """
    ship_package(docs.sparkSession)
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_KEY)).alias("key")
    texts = docs.select(key, F.col(text).cast("string").alias("text"))
    signed = texts.mapInArrow(lambda b: _signed(b, words, counted, bands, rows), "key long, content long, bands array<long>")
    signed = stored(signed, "signatures")
    distinct = signed.where("content <> 0").groupBy("content").agg(F.min(F.struct("key", "bands")).alias("one"))
    distinct = stored(distinct.select("content", "one.*"), "distinct-signatures")
    entries = stored(bucket_entries(distinct), "buckets")
    needed = entries.select("key").distinct()
    sets = texts.join(needed, "key").mapInArrow(lambda b: _with_shingles(b, words, counted), "key long, size long, parts binary, shingles binary")
    sets = stored(sets, "shingle-sets")
    pairs = stored(central_pairs(entries), "central-pairs")
    links = stored(similar_pairs(pairs, sets, similarity), "similar-pairs")
    classes = _merged(distinct.select("key", F.col("key").alias("class")).distinct(), links)
    more = stored(neighbour_pairs(entries, classes, neighbours).join(pairs, ["left", "right"], "left_anti"), "neighbour-pairs")
    found = stored(similar_pairs(more, sets, similarity), "similar-pairs")
    classes = _merged(classes, found)
    if exhaustive:
        rest = stored(remaining_documents(entries, classes, neighbours), "remaining-documents")
        last = prefix_pairs(rest, sets, similarity)
        late = stored(similar_pairs(last, sets, similarity), "similar-pairs")
        classes = _merged(classes, late)
        discard(rest, last, late)
    discard(entries, sets, pairs, links, more, found)
    classes = distinct.select("content", "key").join(classes, "key").select("content", "class")
    out = signed.select("key", "content").join(classes, "content", "left")
    known = lambda c: F.when(c != NULL_KEY, c).cast(docs.schema[doc_id].dataType)
    return out.select(known(F.col("key")).alias("doc_id"), known(F.coalesce("class", "key")).alias("class_id"))
