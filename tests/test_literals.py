"""Small literal cases for results that larger comparisons don't reach."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetable.operators import ensembles as E
from facetable.operators import features as FT
from facetable.operators import history as H
from facetable.operators import images as IM
from facetable.operators import metrics as M
from facetable.operators import splits as S
from facetable.plans import images, models, outputs

SCORES = "run_id string, epoch int, phase string, batch_id long, sample_id string, label int, logits array<float>, label_b int, lam double, logged_at timestamp"


def logits(best, k=18):
    return [5.0 if c == best else 0.0 for c in range(k)]


def test_running_average_with_zero_weights(spark):
    rows = [("r", 1, "train", b, "loss", v, n) for b, v, n in ((1, 3.0, 0), (2, 4.0, 2))]
    log = spark.createDataFrame(rows, "run_id string, epoch int, phase string, batch_id long, metric string, value double, n long")
    assert [r.running_average for r in H.running_metrics(log).orderBy("batch_id").collect()] == [0.0, 4.0]


def test_quota_ties_go_to_the_lower_stratum(spark):
    people = [(s,) for s, n in enumerate((3, 13, 2, 12)) for _ in range(n)]
    quotas = S.stratum_quotas(spark.createDataFrame(people, "stratum int"), 0.1).orderBy("stratum").collect()
    assert [r.quota for r in quotas] == [1, 1, 0, 1]


def test_broken_configuration_gives_nulls(spark):
    rows = [("a", '{"name": "x"} trailing'), ("b", '{"name": "x"}\n'), ("c", "nothing")]
    table = H.run_config_table(spark.createDataFrame(rows, "run_id string, config string")).orderBy("run_id").collect()
    assert [r.name for r in table] == [None, "x", None]


def test_macro_f1_counts_every_label(spark):
    rows = [("r", 1, "valid", 0, str(i), y, logits(p), None, None, None) for i, (y, p) in enumerate([(20, 3), (17, 17), (3, 3)])]
    scores = spark.createDataFrame(rows, SCORES)
    mean = M.per_class_f1(scores).agg(F.avg("f1")).first()[0]
    assert M.macro_f1(scores).first().macro_f1 == pytest.approx(mean)
    report = M.group_report(M.row_features(M.clean_scores(scores)), M.GROUP).first()
    assert report.macro_f1 == pytest.approx(mean) and report.n_classes == 3


def test_mixed_rows_without_a_label_count(spark):
    rows = [("r", 1, "train", 7, "a", None, logits(2), 2, 0.25, None), ("r", 1, "train", 7, "b", 1, logits(1), 4, 0.25, None)]
    scores = spark.createDataFrame(rows, SCORES)
    configs = spark.createDataFrame([("r", True, "CE_loss")], "run_id string, cutmix boolean, loss string")
    accuracy = M.mixed_accuracy(scores, configs).first()
    assert (accuracy.n, accuracy.mixed_accuracy) == (2, pytest.approx((0.75 + 0.25) / 2))
    hit, miss = np.log(np.exp(5) + 17) - 5, np.log(np.exp(5) + 17)
    loss = M.mixed_loss(scores, configs).first()
    assert (loss.n, loss.mixed_loss) == (2, pytest.approx(0.25 * hit + 0.75 * (hit + miss) / 2))
    squared = M.mixed_loss(scores, configs.withColumn("loss", F.lit("MSE"))).first()
    assert squared.mixed_loss == pytest.approx((0.25 * 16 + 0.75 * (16 + 26) / 2) / 18)


def test_people_are_counted_from_one_sketch(spark):
    people = spark.range(20_000).select(F.lit("train").alias("split"), F.lit(1).alias("label"), F.col("id").cast("string").alias("profile"))
    few = people.limit(100).withColumn("label", F.lit(2))
    counts = {r.label: r.n_people_approx for r in S.approx_people_per_class(people.union(few)).collect()}
    assert counts[2] == 100 and abs(counts[1] - 20_000) < 600


def test_image_table_is_scanned_once(spark, odd):
    for job in (images.preprocess_images, images.augment_cutout, images.make_variants):
        before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1 and plan.count("Repartition") <= 1
        assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


@pytest.mark.parametrize("size", [7, 14, 224])
def test_cutmix_box_scales_with_the_image(spark, size):
    own, other = bytes(3 * size * size), bytes([9]) * (3 * size * size)
    tensors = spark.createDataFrame([("a", size, own), ("b", size, other)], "path string, size int, tensor binary")
    batches = spark.createDataFrame([(1, 0, "a")], "epoch int, batch_id long, sample_id string")
    pairs = batches.withColumn("partner_id", F.lit("b"))
    plan = spark.createDataFrame([(1, 0, True, 1, 2, 4, 7, 1 - 15 / 49)], "epoch int, batch_id long, applied boolean, x1 int, y1 int, x2 int, y2 int, lam double")
    labels = spark.createDataFrame([("a", 1), ("b", 2)], "sample_id string, label int")
    row = IM.cutmix_images(batches, pairs, plan, labels, tensors, grid=7).first()
    mixed = np.frombuffer(row.tensor, np.uint8).reshape(3, size, size)
    unit = size // 7
    assert (mixed[:, 2 * unit :, unit : 4 * unit] == 9).all()
    assert (mixed == 9).mean() == pytest.approx(1 - row.lam) and row.label_b == 2


def test_ensemble_and_persistent_errors(spark):
    t = lambda day: f"2026-03-0{day} 00:00:00"
    rows = [
        ("a", 1, "test", 0, "eval/images/x.jpg", None, logits(4), None, None, t(1)),
        ("a", 2, "test", 0, "eval/images/x.jpg", None, logits(3), None, None, t(1)),
        ("b", 1, "test", 0, "eval/images/x.jpg", None, [v * 2 for v in logits(3)], None, None, t(2)),
        *[(r, 1, "valid", 0, "p", 3, logits(c), None, None, t(1)) for r, c in (("a", 9), ("b", 9), ("c", 3))],
        *[(r, 1, "valid", 0, "q", 3, logits(c), None, None, t(1)) for r, c in (("a", 4), ("b", 3))],
    ]
    scores = spark.createDataFrame(rows, SCORES.replace("timestamp", "string")).withColumn("logged_at", F.to_timestamp("logged_at"))
    manifest = spark.createDataFrame([(0, " x.jpg ", 0), (1, "none.jpg", 0)], "row_idx long, ImageID string, ans int")
    first, second = E.ensemble_answers(manifest, scores.union(scores)).orderBy("row_idx").collect()
    chance = lambda v: np.exp(v) / (np.exp(v) + 17)
    assert (first.ans, first.n_runs) == (3, 2) and first.confidence == pytest.approx((chance(5) + chance(10)) / 2)
    assert (second.ans, second.confidence, second.n_runs) == (None, None, 0)
    (error,) = E.persistent_errors(scores).collect()
    assert (error.sample_id, error.n_runs, error.n_wrong, error.usual_pred, error.wrong_parts) == ("p", 3, 2, 9, ["mask"])


def test_sweep_merges_equal_numbers(spark):
    configs = [("a", '{"optimizer": {"args": {"lr": 3e-4}}, "cutmix": {"type": true}}'), ("b", '{"optimizer": {"args": {"lr": 0.00030}}}'), ("c", "broken")]
    board = spark.createDataFrame([("a", 0.5), ("b", 0.7), ("c", 0.1)], "run_id string, val_macro_f1 double")
    report = E.sweep_report(board, spark.createDataFrame(configs, "run_id string, config string")).collect()
    found = {(r.setting, r.value): (r.n_runs, r.best_run_id) for r in report}
    assert found["lr", "0.0003"] == (2, "b") and found["lr", None] == (1, "c") and found["cutmix", "true"] == (1, "a")


def test_networks_match_a_direct_convolution(spark, odd):
    rng = np.random.default_rng(0)
    weights, biases, image = rng.normal(size=(2, 3, 3, 3)), rng.normal(size=2), rng.integers(0, 255, (3, 5, 5))
    last = (rng.normal(size=(4, 2)), rng.normal(size=4))
    maps, out = FT.run_network(image[None], [(weights, biases), last])
    for u, y, x in np.ndindex(2, 3, 3):
        v = biases[u]
        for c, i, j in np.ndindex(3, 3, 3):
            a, b = 2 * y + i - 1, 2 * x + j - 1
            v += weights[u, c, i, j] * image[c, a, b] if 0 <= a < 5 and 0 <= b < 5 else 0
        assert maps[0][0, u, y, x] == pytest.approx(v / (1 + np.exp(-v)) if v > -700 else 0, abs=1e-9)
    assert out[0] == pytest.approx(last[0] @ maps[0][0].mean(axis=(1, 2)) + last[1])
    scored = images.score_images(spark, odd)
    assert scored.where("size(logits) <> 18").count() == 0 and scored.count() > 0


def test_stored_outputs_read_back(spark, odd, tmp_path):
    rows = outputs.training_manifest(spark, odd, str(tmp_path))
    assert {p.name for p in (tmp_path / "training_manifest").glob("split=*")} == {"split=train", "split=valid"}
    assert rows.columns == ["sample_id", "profile", "variant", "split", "label"] and rows.count() > 0
    answers = outputs.eval_submission(spark, odd, str(tmp_path))
    lines = [x for p in sorted((tmp_path / "submission").glob("part-*.csv")) for x in p.read_text().splitlines() if x != "ImageID,ans"]
    want = [r.ImageID for r in answers.orderBy("row_idx").collect()]
    assert [x.rsplit(",", 1)[0].strip('"').strip() for x in lines] == [w.strip() for w in want]
    once = outputs.compact_score_log(spark, odd, str(tmp_path / "scores"))
    again = outputs.compact_score_log(spark, odd, str(tmp_path / "scores"))
    assert once.count() == again.count() == models.read_table(spark, odd, "scores").select("run_id", "epoch", "phase", "sample_id").distinct().count()


def test_a_box_counts_pixels_in_tensors_of_any_size(spark):
    """Made-up tensors of 14 x 14 pixels, all 0 and all 9."""
    tensors = spark.createDataFrame([("a", 14, bytes(588)), ("b", 14, b"\x09" * 588)], "path string, size int, tensor binary")
    pairs = spark.createDataFrame([(1, 0, "a", "b")], "epoch int, batch_id long, sample_id string, partner_id string")
    plan = spark.createDataFrame([(1, 0, True, 0.9, 1, 2, 4, 6)], "epoch int, batch_id long, applied boolean, lam double, x1 int, y1 int, x2 int, y2 int")
    labels = spark.createDataFrame([("a", 1), ("b", 2)], "sample_id string, label int")
    row = IM.cutmix_images(None, pairs, plan, labels, tensors).first()
    mixed = np.frombuffer(bytes(row["tensor"]), np.uint8).reshape(3, 14, 14)
    want = np.zeros((3, 14, 14), np.uint8)
    want[:, 2:6, 1:4] = 9
    assert (mixed == want).all() and row["label_b"] == 2
    scaled = IM.cutmix_images(None, pairs, plan, labels, tensors, grid=7).first()
    assert (np.frombuffer(bytes(scaled["tensor"]), np.uint8) == 9).sum() == 3 * 8 * 6


def test_files_without_an_extension_are_kept_out(spark):
    from facetable.operators import dataset

    root = "file:/mnt/face_mask/input/train/images/000001_male_Asian_30/"
    files = spark.createDataFrame([(root + "mask1jpg", 5), (root + "mask1.jpg", 5)], "path string, length long")
    assert [r.stem for r in dataset.labelled_files(files).collect()] == ["mask1"]
    assert [r.reason for r in dataset.labelled_quarantine(files).collect()] == ["file name without extension"]


def test_settings_given_as_text_stay_as_they_are(spark):
    configs = spark.createDataFrame([("r", '{"loss": "007", "optimizer": {"args": {"lr": 1.50e-3}}}')], "run_id string, config string")
    board = spark.createDataFrame([("r", 0.5)], "run_id string, val_macro_f1 double")
    found = {r.setting: r.value for r in E.sweep_report(board, configs).collect()}
    assert found["loss"] == "007" and found["lr"] == "0.0015"
