"""Laws of splits, batches and pairs, and literal cases with known answers."""

import math

from pyspark.sql import functions as F

from facetable.operators import splits as S
from facetable.plans import datasets as DS
from facetable.plans import runs as R


def test_person_split_is_exact_and_disjoint(spark, sf001):
    split = DS.person_split(spark, sf001).cache()
    n = split.count()
    v = math.ceil(n * 0.1)
    assert split.where("split = 'valid'").count() == v
    assert split.select("path").distinct().count() == n
    again = DS.person_split(spark, sf001).repartition(5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, split.collect()))


def test_quotas_largest_remainder(spark):
    # Strata of 45, 33, 14 and 9 people at size 0.1: 11 held out as 5, 4, 1, 1.
    rows = [(f"p{s}_{i}", s) for s, k in enumerate([45, 33, 14, 9]) for i in range(k)]
    people = spark.createDataFrame(rows, "path string, stratum int")
    q = {r["stratum"]: r["quota"] for r in S.stratum_quotas(people, 0.1).collect()}
    assert q == {0: 5, 1: 4, 2: 1, 3: 1}


def test_holdout_sizes(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(25)], "sample_id string")
    count = lambda size: S.holdout_split(df, size).where("split = 'valid'").count()
    assert count(0.1) == 2 and count(7) == 7 and count(0) == 0
    try:
        count(25)
        raise AssertionError("a holdout of all rows must fail")
    except Exception as e:
        assert "holdout size" in str(e)


def test_batches_cover_each_epoch(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(10)], "sample_id string")
    b = S.assign_batches(df, batch_size=4, epochs=2).collect()
    for e in (1, 2):
        rows = [r for r in b if r["epoch"] == e]
        assert sorted(r["sample_id"] for r in rows) == sorted(f"s{i}" for i in range(10))
        sizes = {}
        for r in rows:
            sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
        assert sizes == {0: 4, 1: 4, 2: 2}
    plain = S.assign_batches(df, batch_size=4, epochs=1, shuffle=False).orderBy("batch_id", "pos").collect()
    assert [r["sample_id"] for r in plain] == sorted(f"s{i}" for i in range(10))


def test_pairs_are_permutations_of_batches(spark, sf001):
    pairs = DS.pair_samples(spark, sf001).collect()
    groups = {}
    for r in pairs:
        groups.setdefault((r["epoch"], r["batch_id"]), []).append(r)
    for rows in groups.values():
        assert sorted(r["sample_id"] for r in rows) == sorted(r["partner_id"] for r in rows)


def test_cutmix_box_literals(spark):
    df = spark.createDataFrame([(0.36, 112, 112), (0.36, 0, 0), (0.36, 223, 100)], "lam0 double, cx int, cy int")
    got = [r["b"] for r in df.select(S.cutmix_box(F.col("lam0"), F.col("cx"), F.col("cy"), 224, 224).alias("b")).collect()]
    assert [(b.x1, b.y1, b.x2, b.y2) for b in got] == [(23, 23, 201, 201), (0, 0, 89, 89), (134, 11, 224, 189)]
    for b, lam in zip(got, [0.368543, 0.842136, 0.680724]):
        assert abs(b.lam - lam) < 1e-6


def test_metrics_literal_scores(spark):
    # Five made-up scored rows with three classes.
    rows = [(1, 0, [2.0, 1.0, 0.0]), (2, 1, [0.0, 2.0, 1.0]), (3, 2, [1.0, 1.0, 0.0]), (4, 1, [0.0, 1.0, 3.0]),
            (5, 0, [3.0, 0.0, 0.0])]
    df = spark.createDataFrame(
        [("r", 1, "valid", i // 3, str(i), y, z, None, None) for i, y, z in rows],
        "run_id string, epoch int, phase string, batch_id long, sample_id string, label int, logits array<float>, "
        "label_b int, lam double",
    ).withColumn("logged_at", F.current_timestamp())
    from facetable.operators import metrics as M

    assert abs(M.accuracy(df).first()["accuracy"] - 0.6) < 1e-9
    assert abs(M.macro_f1(df).first()["macro_f1"] - 0.488889) < 1e-6
    assert abs(M.cross_entropy(df).first()["cross_entropy"] - 0.988395) < 1e-6
    assert abs(M.soft_f1_loss(df, num_classes=3).first()["soft_f1_loss"] - 0.553407) < 1e-6
    assert abs(M.mse_loss(df, num_classes=3).first()["mse"] - 1.333333) < 1e-6
    top = {r["k"]: r["accuracy"] for r in M.top_k_accuracy(df, ks=(1, 2)).collect()}
    assert abs(top[2] - 0.8) < 1e-9
    one = df.where("sample_id = '1'").withColumn("label_b", F.lit(1)).withColumn("lam", F.lit(0.25))
    assert abs(M.soft_cross_entropy(one).first()["soft_cross_entropy"] - 1.157606) < 1e-6
    w = M.soft_cross_entropy(one, weights=[1, 2, 1]).first()["soft_cross_entropy"]
    assert abs(w - 1.264749) < 1e-6


def test_history_literal_run(spark):
    # A made-up validation-loss history: patience 2 stops at epoch 8.
    vals = [0.9, 0.7, 0.5, 0.6, 0.5, 0.8, 0.9, 0.7, 0.1]
    hist = spark.createDataFrame([("r", e + 1, v) for e, v in enumerate(vals)], "run_id string, epoch int, Val_loss double")
    from facetable.operators import history as H

    best = H.best_so_far(hist)
    imp = [r["improved"] for r in best.orderBy("epoch").collect()]
    assert imp[:8] == [True, True, True, False, True, False, False, False]
    stop = H.early_stop(best, patience=2).orderBy("epoch").collect()
    assert [r["since"] for r in stop] == [0, 0, 0, 1, 0, 1, 2, 3]
    assert stop[-1]["epoch"] == 8 and stop[-1]["stop"]
    metrics = spark.createDataFrame(
        [("r", e + 1, "valid", 0, "loss", v, 1) for e, v in enumerate(vals)],
        "run_id string, epoch int, phase string, batch_id long, metric string, value double, n long",
    ).withColumn("logged_at", F.current_timestamp())
    cfg = spark.createDataFrame(
        [("r", "min", "Val_loss", 2, 2)], "run_id string, monitor_mode string, monitor_key string, early_stop int, save_period int"
    )
    m = H.run_monitor(metrics, cfg).first()
    assert (m["stop_epoch"], m["best_epoch"], m["best_saved_epoch"], m["saved_epochs"]) == (8, 5, 2, [2, 4, 6])


def test_evaluate_run_user_aggregates(spark, sf001):
    from facetable.operators import metrics as M

    ev = R.evaluate_run(spark, sf001)
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    cfg = R.run_config_table(spark, sf001)
    extra = M.evaluate_run(scores, cfg, extra={"max_lse": F.max("lse")})
    assert "max_lse" in extra.columns
    assert extra.count() == ev.count()


def test_score_images_with_a_network(spark):
    import numpy as np
    from facetable.operators.features import score_images

    class Mean3:
        """A made-up three-class network: the mean of each colour plane."""

        def __call__(self, batch):
            return batch.reshape(batch.shape[0], 3, -1).mean(axis=2)

    t = np.zeros((3, 2, 2), np.uint8)
    t[2] = 200
    df = spark.createDataFrame([("s", 2, t.tobytes())], "sample_id string, size int, tensor binary")
    r = score_images(df, Mean3(), "mean3").first()
    assert r["pred"] == 2 and abs(r["logits"][2] - 200.0) < 1e-6


def test_approx_people_within_five_percent(spark):
    # A made-up manifest: one large class, one small class.
    big = [(f"p{i}", "train", 1, f"s{i}") for i in range(20000)]
    small = [(f"q{i}", "train", 2, f"t{i}") for i in range(37)]
    df = spark.createDataFrame(big + small, "profile string, split string, label int, sample_id string")
    got = {r["label"]: r["n_people_approx"] for r in S.approx_people_per_class(df).collect()}
    assert got[2] == 37
    assert abs(got[1] - 20000) <= 0.05 * 20000


def test_metrics_do_not_depend_on_partitioning(spark, sf001):
    from facetable.operators import metrics as M

    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    cfg = R.run_config_table(spark, sf001)
    a = {tuple(r[:3]): r for r in M.evaluate_run(scores, cfg).collect()}
    b = {tuple(r[:3]): r for r in M.evaluate_run(scores.repartition(7, "sample_id"), cfg).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for col in ("n", "accuracy", "macro_f1"):
            assert a[k][col] == b[k][col] or abs(a[k][col] - b[k][col]) < 1e-12
        assert (a[k]["loss"] is None) == (b[k]["loss"] is None)
        if a[k]["loss"] is not None:
            assert abs(a[k]["loss"] - b[k]["loss"]) < 1e-9


def test_parse_path_error_modes(spark):
    from facetable.operators import dataset as DO

    rows = [("r/000001_female_Asian_45/mask1.jpg",), ("r/misc/photo.jpg",), ("my_data/000007_male_Asian_30/mask1.jpg",)]
    df = spark.createDataFrame(rows, "path string")
    kept = {r["path"]: r for r in DO.parse_paths(df, "null").collect()}
    assert kept["r/misc/photo.jpg"]["ok"] is False and kept["r/misc/photo.jpg"]["gender"] is None
    assert kept["my_data/000007_male_Asian_30/mask1.jpg"]["gender"] == "male"
    assert DO.parse_paths(df, "drop").count() == 2
    try:
        DO.parse_paths(df, "raise").collect()
        raise AssertionError("an unparseable path must fail the job")
    except Exception as e:
        assert "unparseable image path" in str(e)
    labels = {r["path"]: r["label"] for r in DO.encode_labels(DO.parse_paths(df)).collect()}
    assert labels == {"r/000001_female_Asian_45/mask1.jpg": 4, "my_data/000007_male_Asian_30/mask1.jpg": 1}
