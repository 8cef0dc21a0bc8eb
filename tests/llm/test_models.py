"""Learned scores, sharding, neighbour search, benchmark leaks and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetable.llm import labelled, neighbours, quality_rules, queries, shards, templates, toxicity
from facetable.llm.texts import stored


def held_out_accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_scores_hold_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label in ((queries.document_quality, "quality"), (queries.document_toxicity, "toxic")):
        scored = query(spark, folder)
        assert held_out_accuracy(scored, labels, label) > 0.96
        assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_grammar_weighs_clauses():
    # Made-up insults and threats.
    scorer = toxicity.ClauseScorer({"foolish$": 3.0})
    weight = lambda text: scorer.score(text)[0]
    assert weight("you are foolish") > weight("a foolish plan") > weight("he said a foolish plan")
    assert weight("a foolish plan") > weight("not a foolish plan") > 0
    assert weight("i will hurt you") > weight("i hurt my knee") > 0
    assert weight("nothing here. you") == weight("") == 0


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, ""), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = toxicity.fit(docs, none)
    assert {r.toxicity for r in toxicity.score_texts(docs, model).collect()} == {0.5}
    assert quality_rules.fit_rules(labelled.training_sample(docs, none, "quality", 10)).rules == ()


def test_rules_come_from_tree_paths():
    printed = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     Predict: 0.0\n    Else (feature 0 > 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 1.0"
    paths = quality_rules.tree_paths(printed, ["a", "b"])
    assert paths == {(("a", "<=", 0.5),), (("a", ">", 0.5),), (("a", ">", 0.5), ("b", "<=", 2.0))}


def test_shards_move_few_keys_and_have_gapless_slots(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard")).union(spark.sql("select null, 'x'"))
    weights = [1.0, 1.0, 2.0, 0.0]
    placed = shards.place_rows(rows, "doc_id", weights).withColumn("grown", shards.rendezvous_shard(F.col("doc_id"), [*weights, 1.0])).collect()
    by_shard = {}
    for r in placed:
        assert r.grown in (r.shard, 4)
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(by_shard) == {0, 1, 2}
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert abs(len(by_shard[2]) / len(placed) - 0.5) < 0.02
    assert shards.place_rows(rows.limit(0), "doc_id", weights).count() == 0


def test_nearest_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(30, 12))[rng.integers(0, 30, 1500)] + 0.3 * rng.normal(size=(1500, 12))).astype(np.float32)
    points[700:1000] = points[700]  # one vector that many rows have
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0]), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"), share=0.3, centroids=8).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = units @ units[q]
        best = [i for _, i in sorted((-round(s, 12), i) for i, s in enumerate(scores) if i != q)[:5]]
        hits += len({v for v, _ in found[q].values()} & set(best))
        assert all(abs(s - scores[v]) < 1e-9 for v, s in found[q].values())
    assert hits >= 0.9 * 30 * 5
    assert [found[700][n][0] for n in range(1, 6)] == [701, 702, 703, 704, 705]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_few_vectors_still_give_all_neighbours(spark):
    rows = [(i, np.eye(8)[i].tolist()) for i in range(7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.select("vec_id")).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(7), 5)


def test_visited_cells_come_by_summed_distance():
    rng = random.Random(1)
    first, second = ([rng.random() for _ in range(5)] for _ in range(2))
    cells = neighbours.visited_cells(np.array(first), np.array(second), np.ones(25, int), 25)
    sums = [first[c // 5] + second[c % 5] for c in cells]
    assert sums == sorted(sums) and len(set(cells)) == 25


def test_names_are_known_from_inside_other_sentences(spark):
    """Made-up question whose sentences begin with a name."""
    question = "{0} earns ${1} an hour for babysitting. {0} did {2} minutes of babysitting. How much did {0} earn?"
    benchmark = spark.createDataFrame([(1, question.format("Weng", 12, 50)), (2, "the rain in spain falls on the plain in may")], "item_id long, text string")
    texts = [question.format("Weng", 12, 50), "So. " + question.format("Maria", 15, 40) + " Ok.", "Maria earns well. Then Maria went home after an hour of rain and more rain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in templates.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True}


def test_leaks_match_brute_force(spark):
    """In lower-case texts without numbers an item leaks where six of its windows, or all of
    them, stand in a document."""
    rng = random.Random(9)
    prose = lambda n: [rng.choice("ba ke li mo nu ra se ti".split()) + rng.choice("ba ke li mo nu".split()) for _ in range(n)]
    items = [prose(rng.choice([1, 2, 3, 5, 7, 8, 10, 30])) for _ in range(30)]
    texts = []
    for i in range(120):
        item = items[i % 30]
        cut = item[: rng.randint(1, len(item))] if i % 3 else item
        texts.append(prose(rng.randint(0, 20)) + cut + prose(rng.randint(0, 20)))
    want = set()
    for i, words in enumerate(texts):
        for j, item in enumerate(items):
            n = min(8, len(item))
            here = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
            windows = [tuple(item[k : k + n]) for k in range(len(item) - n + 1)]
            if sum(w in here for w in windows) >= min(6, len(windows)):
                want.add((i, j))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_leaks(docs, benchmark).collect()} == want
    assert len(want) > 60


def test_leaks_are_found_with_other_parameters(spark):
    # Made-up questions.
    item = "A farmer called Anna walks 12 km to the market and then sells 40 apples to her neighbour Peter before noon"
    other = item.replace("Anna", "Maria").replace("Peter", "Jonas").replace("12", "9").replace("40", "15")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    texts = [(10, f"Before. {item}. After that"), (11, f"Words\n{other}!"), (12, "A farmer sells apples to a neighbour"), (13, None), (13, ""), (None, other), (10, item)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in templates.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (None, 1)}
    assert found[11, 1].reworded and not found[10, 1].reworded and found[10, 1].share > 0.9
    # One value of the item can't stand for two in the document.
    twice = "the man Anna met told her that Anna would win the prize for Anna this year again"
    torn = twice.replace("that Anna", "that Peter")
    one = spark.createDataFrame([(1, twice)], "item_id long, text string")
    answer = templates.find_leaks(spark.createDataFrame([(1, torn)], "doc_id long, text string"), one)
    assert answer.count() == 0
    assert templates.find_leaks(docs.limit(0), benchmark).count() == 0


def test_short_and_numeric_items_are_found_word_for_word(spark):
    # Made-up questions.
    items = [(1, "What is 17 + 25?"), (2, "Sort 9 4 7 1 8 3 6 2 5 11 10 in rising order"), (3, ""), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, f"She asked: {items[0][1]} Nobody knew"), (2, f"Task. {items[1][1]}."), (3, "What is 17 + 26?"), (4, "Sort 8 3 7 1 9 4 6 2 5 10 11 in rising order"), (5, "")]
    found = templates.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(1, 1, False), (2, 2, False)}


def test_a_number_of_an_item_may_stand_for_two(spark):
    # Made-up questions.
    short = "A farmer has 3 apples and 3 pears in his basket"
    long = "the man Anna met told her that Anna would win " + " ".join(f"the {w} prize" for w in "first second third fourth fifth".split())
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    texts = [(1, short.replace("3 a", "4 a").replace("3 p", "7 p")), (2, long.replace("that Anna", "that Peter"))]
    found = templates.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_pipeline_stages_take_effect(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("class_id", F.lit(1))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and docs.dtypes[0] == ("doc_id", "bigint")
        assert 0.5 * before < docs.count() <= before
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    assert docs.join(toxic, "doc_id", "left_semi").count() < 0.2 * toxic.count()
    assert templates.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.where("decoded <> cast(coalesce(text, '') as binary)").count() == 0


def test_pipeline_drops_repeated_rows_and_leaks_without_an_id(spark, tmp_path):
    """Made-up documents: one row twice, and a benchmark item in a row without an id."""
    import corpus_pipeline

    item = "the old mill by the river grinds the corn of all the farmers in the valley"
    rows = [(1, "some words of a text that stands here twice"), (1, "some words of a text that stands here twice"), (1, "another text"), (None, item), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.count() == 4 and kept.distinct().count() == 4
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.count() == 4 and left.where("doc_id is null").count() == 0


def test_pipeline_keeps_one_of_each_near_copy_among_texts_with_shared_passages(spark, tmp_path):
    """Made-up documents: one long passage in all, and two versions of each document."""
    import corpus_pipeline

    rng = random.Random(5)
    shared = [f"word{rng.random()}" for _ in range(300)]
    family = [shared + [f"own{rng.random()}" for _ in range(40)] for _ in range(150)]
    again = [[f"new{rng.random()}" if i in at else w for i, w in enumerate(t)] for t in family for at in [rng.sample(range(340), 5)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family + again)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(150))
