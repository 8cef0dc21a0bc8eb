"""Operators that cut, group and encode documents, against brute force and round trips."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetable.llm import byte_pairs, near_duplicates, passages, repeated_bytes, token_counts, transforms
from facetable.llm.darts import dart_signatures
from facetable.llm.sequences import BYTE_VALUES, RollingHash
from rows import SCHEMA, documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_repeated_passages_match_brute_force(docs, empty):
    window = 20
    order = lambda i: -1 if i is None else i
    first = {}
    texts = [(i, WORD.findall((t or "").encode())) for i, t, *_ in documents()]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            at = tuple(words[k : k + window])
            first[at] = min(first.get(at, order(i)), order(i))
    want = Counter()
    for i, words in texts:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < order(i):
                gone[k : k + window] = [True] * window
        want[i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()] += 1
    cut = passages.cut_repeated_passages(docs, window, 5, rewrite_all=True)
    got = cut.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert sum(r.n_removed for r in got) > 300
    assert passages.cut_repeated_passages(empty).count() == 0


def test_texts_without_repeats_stay_as_they_are(docs):
    cut = passages.cut_repeated_passages(docs, 20, 5)
    assert cut.columns[:6] == docs.columns
    same = cut.where("n_removed = 0").select(*docs.columns)
    assert same.exceptAll(docs).count() == 0


@pytest.mark.parametrize("most_stretches", [5_000, 2, 1])
def test_repeated_strings_match_brute_force(docs, empty, most_stretches):
    length = 40
    texts = [(i, (t or "").encode()) for i, t, *_ in documents()]
    counts = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        want[i, len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = repeated_bytes.cut_repeated_strings(docs, length, most_stretches=most_stretches).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want
    assert repeated_bytes.cut_repeated_strings(empty).count() == 0


def test_merged_transforms_find_repeated_places():
    data = np.frombuffer(b"abcabcabcxyzabcabcyy" + b"zzabcabcab", np.uint8)
    starts, ends = np.array([0, 20]), np.array([20, 30])
    blocks = np.zeros(30, np.int64)
    hashes = RollingHash(BYTE_VALUES[data]).every(2)
    blocks[:29] = np.unique(hashes, return_inverse=True)[1] + 1
    found = transforms.repeated_places(blocks, starts, ends, 2, 3, shard_size=7)
    windows = defaultdict(list)
    for a, b in zip(starts, ends):
        for i in range(a, b - 5):
            windows[data[i : i + 6].tobytes()].append(i)
    assert list(found) == sorted(i for w in windows.values() if len(w) > 1 for i in w)


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, t, *_ in documents():
        words = WORD.findall((t or "").encode())
        shingles = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.setdefault(i, []).append(shingles)
    ids = sorted(sets, key=lambda i: -1 if i is None else i)
    known = {i: i for i in ids}

    def root(i):
        return i if known[i] == i else root(known[i])

    for n, a in enumerate(ids):
        for b in ids[:n]:
            if any(x and len(x & y) >= 0.8 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((root(a), root(b)), key=ids.index)
                known[high] = low
    classes = near_duplicates.near_duplicate_classes(docs.where("doc_id is not null"))
    want = {i: root(i) for i in ids if i is not None}
    # The null id comes first in its class; without it the next id leads.
    leads = {i: min(j for j in want if want[j] == want[i]) for i in want}
    assert {r.doc_id: r.class_id for r in classes.collect()} == leads
    assert near_duplicates.near_duplicate_classes(docs).count() == docs.count()
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def edited(words, n, rng):
    """Made-up text: the same words with `n` of them replaced."""
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.random()}"
    return words


def test_copies_that_differ_from_each_other_share_the_class_of_their_original(spark):
    rng = random.Random(4)
    original = [f"word{rng.random()}" for _ in range(400)]
    texts = [original] + [edited(original, 6, rng) for _ in range(1000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_near_copies_are_found_among_texts_with_shared_boilerplate(spark):
    rng = random.Random(5)
    shared = [f"word{rng.random()}" for _ in range(300)]
    family = [shared + [f"own{rng.random()}" for _ in range(40)] for _ in range(150)]
    texts = family + [edited(t, 5, rng) for t in family]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs, exhaustive=True).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 150 for i in range(300)}
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 150 for i in range(300)}
    # Without the search for every last pair, at least 99 of 100 documents are placed right.
    found = near_duplicates.near_duplicate_classes(docs, exhaustive=False).collect()
    assert sum(r.class_id == r.doc_id % 150 for r in found) >= 297


def test_joined_beginnings_of_sets_hold_every_similar_pair(spark):
    rng = random.Random(7)
    common = range(60)
    sets = [{*rng.sample(common, rng.randint(40, 60)), *rng.sample(range(100, 200), rng.randint(0, 4))} for _ in range(80)]
    # 8 of 10 shingles in common, just enough; then texts that share half of their shingles.
    sets += [set(range(300, 309)), {*range(300, 308), 309}]
    sets += [{*range(400, 450), *range(1000 * i, 1000 * i + 50)} for i in range(1, 301)]
    rows = [(i, len(x), bytearray(np.array(sorted(x), np.uint64).tobytes())) for i, x in enumerate(sets)]
    stored = spark.createDataFrame(rows, "key long, size long, shingles binary")
    apart = spark.range(len(sets)).select(F.col("id").alias("key"), F.col("id").alias("class"))
    found = {(r.left, r.right) for r in near_duplicates.prefix_pairs(apart, stored, 0.8).collect()}
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if len(a & b) >= 0.8 * len(a | b)}
    assert (80, 81) in similar and similar <= found
    assert not any(j >= 82 for _, j in found)


def test_pairs_grow_with_the_size_of_a_group(spark):
    rng = random.Random(6)
    for size in (100, 400):
        bands = [[b if rng.random() < 0.7 else rng.getrandbits(40) for b in range(24)] for _ in range(size)]
        entries = near_duplicates.bucket_entries(spark.createDataFrame(list(enumerate(bands)), "key long, bands array<long>")).cache()
        apart = spark.range(size).select(F.col("id").alias("key"), F.col("id").alias("class"))
        central, others = near_duplicates.central_pairs(entries), near_duplicates.neighbour_pairs(entries, apart, 2)
        assert central.union(others).count() < 60 * size


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = rng.integers(1, 9, 300).astype(float), rng.integers(1, 9, 300).astype(float)
    both = np.concatenate([elements, elements])
    signed = dart_signatures(both, np.repeat([0, 1], 300), np.concatenate([a, b]), 3, 4000)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - true) < 0.04
    assert not signed[2].any() and signed[:2].all()


def test_prefix_counts_equal_encoding_every_prefix(docs, empty):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_counts.with_prefix_tokens(docs, model).collect()
    assert Counter((r.doc_id, r.prefix_tokens[-1]) for r in rows) == Counter((i, len(encoder.encode(t or ""))) for i, t, *_ in documents())
    assert token_counts.with_prefix_tokens(empty, model).count() == 0
    counter = token_counts.PrefixCounter(model)
    for text in ("▁a  ▁b\n \n", "日本語のテスト 😀 naïve", "don't 12,345.6 <s> </s>", "aaaaaaaaaaaa   b"):
        steps = b"".join(map(counter.steps, token_counts._WORDS.findall("▁" + text.replace(" ", "▁"))))
        counts = np.cumsum(np.frombuffer(steps, np.int8))
        assert [int(c) for c in counts[1:]] == [len(encoder.encode(text[:n])) for n in range(1, len(text) + 1)]


def test_budget_questions_use_stored_counts(spark):
    row = spark.createDataFrame([([0, 1, 2, 1, 2, 3],)], "p array<int>").select(
        token_counts.total_tokens(F.col("p")), token_counts.tokens_of_first(F.col("p"), F.lit(2)), token_counts.chars_within(F.col("p"), F.lit(1))
    )
    assert tuple(row.first()) == (3, 2, 3)


def test_byte_pairs_round_trip_and_equal_the_rank_encoder(docs, empty):
    import tiktoken

    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    odd = ["a  b \x1c\x1d x\x85y", "<|endoftext|> 日本語 😀", "I'll don't 12,5\r\n\r\n  end  "]
    more = docs.sparkSession.createDataFrame([(-i, t) for i, t in enumerate(odd, 1)], "doc_id long, text string")
    coded = byte_pairs.encode_texts(docs.unionByName(more, allowMissingColumns=True), ranks, ends="ends").collect()
    assert len(coded) == docs.count() + 3
    for r in coded:
        text = r.text or ""
        assert r.token_ids == other.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert (r.ends or [0])[-1] == len(text.encode())
    clash = docs.withColumn("token_ids", F.lit("old"))
    packed = byte_pairs.encode_texts(clash, ranks, packed=True).where("doc_id = 1").first()
    ids = np.array(other.encode_ordinary(packed.text), "<u4").tobytes()
    assert hashlib.sha256(bytes(packed.token_ids)).digest() == hashlib.sha256(ids).digest()
    assert byte_pairs.encode_texts(empty, ranks).count() == 0
