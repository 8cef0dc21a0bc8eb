"""Periodic runs, files of token sequences and ranked search, against brute force."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetable.llm import periodic_runs, queries, ranking_by_words, token_files
from facetable.llm.suffix_tree import CommonExtensions
from facetable.session import work_dir
from rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def slow_runs(words, least_words, least_repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(all(a == b for a, b in zip(part, part[q:])) for q in range(1, period))
            if len(part) >= max(least_words, least_repeats * period) and end > start and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    """Made-up texts over few words, half of them with a part that repeats."""
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice(["a", "b", "ñ", "dd"][: rng.randint(1, 4)]) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:] = [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (9, 3)])
def test_runs_match_brute_force(spark, empty, least_words, least_repeats):
    texts = [t for _, t, *_ in documents()] + list(periodic_texts())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs, least_words, least_repeats).collect()}
    assert len(got) == len(texts)
    n_runs = 0
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        if len(words) > 400:
            continue
        runs = slow_runs(words, least_words, least_repeats)
        n_runs += len(runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert n_runs > 50
    assert periodic_runs.find_runs(empty).count() == 0


def test_report_of_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5), (2, None)], "doc_id long, text string")
    one, none = queries.repeated_runs(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 1, 1, 10, 2, 5000)
    expected = docs.sparkSession.range(1).select(F.sha2(F.lit("1,10,2\n"), 256), F.sha2(F.lit("x a b"), 256), F.sha2(F.lit(""), 256)).first()
    assert tuple(one)[6:] == tuple(expected)[:2]
    assert tuple(none) == (2, 0, None, None, None, None, expected[2], expected[2])


def test_common_extensions_compare_suffixes():
    rng = np.random.default_rng(2)
    for size in (1, 2, 50):
        symbols = rng.integers(0, 3, size)
        found = CommonExtensions(symbols)
        values = symbols.tolist()
        assert found.suffixes.tolist() == sorted(range(size + 1), key=lambda i: values[i:])
        a, b = np.divmod(np.arange((size + 1) ** 2), size + 1)
        a, b = a[a != b], b[a != b]
        same = [next((k for k, (x, y) in enumerate(zip(values[i:], values[j:])) if x != y), size - max(i, j)) for i, j in zip(a, b)]
        assert found.of(a, b).tolist() == same


def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def test_token_files_hold_all_documents_in_order(spark, empty):
    from tokenizers import Tokenizer

    odd = ["  two  spaces ", "I'll don't 12,5\r\n\r\n  end", "x \n y\x1c z\x85", "日本語 😀", "a<|endoftext|> b"]
    rows = documents() + [(1000 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    files = token_files.write_token_files(docs, work_dir(spark, "ids"), tokenizer_file(), 2, length=16, rows=4)
    tokenizer = Tokenizer.from_buffer(tokenizer_file())
    encoded = defaultdict(list)
    for i, t, *_ in rows:
        encoded[i].append(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
    got = token_files.read_token_files(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), crc(x)) for i, all_of in encoded.items() for x in all_of)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert token_files.write_token_files(empty, work_dir(spark, "ids"), tokenizer_file(), 2).count() == 0
    assert token_files.read_token_files(spark, files.where("false")).count() == 0


def test_sequences_are_read_without_a_copy(tmp_path):
    path = str(tmp_path / "ids.arrow")
    ids = np.arange(1000, dtype="<u2")
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, ids.dtype, 64, 5)
        for start in range(0, 1000, 100):
            writer.add(start, ids[start : start + 100].tobytes())
        writer.close()
    with pa.memory_map(path) as source:
        file = token_files.SequenceFile(source)
        before = pa.total_allocated_bytes()
        tokens, mask = file[7]
        assert tokens.tolist() == list(range(448, 512)) and mask.true_count == 64 and not tokens.flags.owndata
        assert pa.total_allocated_bytes() == before
        tokens, mask = file[15]
        assert tokens[:40].tolist() == list(range(960, 1000)) and mask.to_pylist() == [True] * 40 + [False] * 24
        assert [d[:3] for d in file.documents()] == [(i, i, 100) for i in range(0, 1000, 100)]


def slow_search(docs, items, k):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda text: Counter(TERM.findall((text or "").translate(lower)))
    docs = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(times * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(text).items() if t in c)
            scores += [(-score, -1 if i is None else i)] if score else []
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if i < 0 else i, -score


@pytest.mark.parametrize("most_words", [500_000, 40])
def test_ranked_search_matches_brute_force(spark, empty, most_words, monkeypatch):
    texts = [(i, t) for i, t, *_ in documents()]
    items = [(i, " ".join((t or "").split(" ")[:30]).upper()) for i, t in texts[:12]] + [(50, None), (51, "not in any"), (None, "one ONE né")]
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = ranking_by_words.search_texts(docs, asked, 4, most_words=most_words)
    assert Counter(map(tuple, found.collect())) == Counter(slow_search(texts, items, 4))
    assert ranking_by_words.search_texts(empty, asked).count() == ranking_by_words.search_texts(docs, empty, item_id="doc_id").count() == 0


def test_search_in_small_blocks_and_steps(monkeypatch):
    """Results don't depend on how documents are put into blocks or intervals into steps."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 30))) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(300)), "text": texts})
    items = [" ".join(rng.choices("abcdefghijklmn", k=5)) for _ in range(20)]
    text, terms, times, _ = ranking_by_words.counted_terms(pa.RecordBatch.from_pydict({"text": items}))
    ends, wanted = np.cumsum(np.bincount(text, minlength=20)), np.unique(terms)
    want = Counter(slow_search(enumerate(texts), enumerate(items), 3))

    class Rows:
        def mapInArrow(self, function, _):
            return [b for part in (batch.slice(i, 60) for i in range(0, 300, 60)) for b in function(iter([part]))]

    for at_once, per_step in ((1, 7), (100, 500)):
        monkeypatch.setattr(ranking_by_words, "_AT_ONCE", at_once)
        monkeypatch.setattr(ranking_by_words, "_ITEMS", per_step)
        rows = [{c: b.column(c)[0].values.to_numpy() for c in b.schema.names} for b in ranking_by_words.index_blocks(Rows(), wanted)]
        sizes = np.concatenate([r["sizes"] for r in rows])
        holding = sum(np.bincount(np.searchsorted(wanted, r["terms"]), r["counts"], len(wanted)) for r in rows)
        n = int((sizes > 0).sum())
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64)
        searches = ranking_by_words.Searches(terms, times, ends, 3)
        for r in rows:
            searches.search(ranking_by_words.BlockIndex(r, weights[np.searchsorted(wanted, r["terms"])], n, int(sizes.sum())))
        assert Counter((i, s, k) for i, s, k in zip(searches.item.tolist(), searches.score.tolist(), searches.key.tolist())) == Counter((i, s, k) for i, _, k, s in want)
