"""Model jobs against their reference SQL, and head training properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetable.operators import folds as FD
from facetable.plans import images as PI
from facetable.plans import models as MD
from facetable.plans import models_sql as Q

from oracle import assert_same, duck

CASES = [
    ("latest_features", MD.latest_features, Q.LATEST_FEATURES_SQL),
    ("score_features", MD.score_features, Q.SCORE_FEATURES_SQL),
    ("head_quality", MD.head_quality, Q.HEAD_QUALITY_SQL),
    ("eval_submission", MD.eval_submission, Q.EVAL_SUBMISSION_SQL),
    ("upsert_predictions", MD.upsert_predictions, Q.UPSERT_PREDICTIONS_SQL),
    ("ingest_eval_manifest", MD.ingest_eval_manifest, Q.INGEST_EVAL_MANIFEST_SQL),
    ("features_without_vector", MD.features_without_vector, Q.FEATURES_WITHOUT_VECTOR_SQL),
    ("eval_manifest_report", MD.eval_manifest_report, Q.EVAL_MANIFEST_REPORT_SQL),
    ("image_quarantine", PI.image_quarantine, Q.IMAGE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def _soft_f1_np(X, y, W, b, eps=1e-7):
    z = X @ W.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    K = W.shape[0]
    oh = np.eye(K)[y]
    tp = (p * oh).sum(0)
    P = tp / (p.sum(0) + eps)
    R = tp / (oh.sum(0) + eps)
    f = 2 * P * R / (P + R + eps)
    return 1 - np.clip(f, eps, 1 - eps).mean()


def test_fit_head_cross_entropy_quality(spark, sf001, tmp_path):
    rows = {r["split"]: r for r in MD.fit_head_cross_entropy(spark, sf001, str(tmp_path)).collect()}
    assert rows["valid"]["accuracy"] >= 0.9
    assert rows["train"]["cross_entropy"] < np.log(18)


def test_merge_predictions_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "submission")
    first = MD.merge_predictions_into(spark, sf001, table)
    again = MD.merge_predictions_into(spark, sf001, table)
    want = MD.upsert_predictions(spark, sf001)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    assert again.exceptAll(want).count() == 0 and again.count() == want.count()


def test_cross_validation_predicts_unseen_people(spark, sf001):
    rows = MD.cross_validate_head(spark, sf001).toPandas()
    want = duck(sf001).execute("""
        SELECT count(DISTINCT sample_id) FROM features
        WHERE vector IS NOT NULL AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0 AND sample_id LIKE 'train/%'
    """).fetchone()[0]
    assert 0 < len(rows) <= want and rows.sample_id.is_unique
    assert (rows.groupby("profile").fold.nunique() == 1).all() and set(rows.fold) == set(range(5))
    assert (rows.pred == rows.label).mean() >= 0.9


def test_folds_are_even_in_each_stratum(spark):
    people = spark.createDataFrame([(f"p{i}", None if i % 3 == 0 else i % 3) for i in range(100)], "path string, stratum int")
    folds = FD.person_folds(people.repartition(3), seed=4)
    sizes = folds.join(people.withColumnRenamed("path", "profile"), "profile").groupBy("stratum", "fold").count().toPandas()
    for _, of in sizes.groupby("stratum", dropna=False):
        assert len(of) == 5 and of["count"].max() - of["count"].min() <= 1
    assert sorted(folds.collect()) == sorted(FD.person_folds(people.orderBy(F.desc("path")), seed=4).collect())


def test_fold_heads_do_not_depend_on_their_own_fold(spark):
    rng = np.random.default_rng(5)
    rows = [(rng.normal(size=3).tolist(), int(rng.integers(0, 4)), i % 3) for i in range(60)]
    # The same rows, but the vectors and labels of fold 1 are others.
    changed = [(rng.normal(size=3).tolist(), 0, 1) if f == 1 else (v, y, f) for v, y, f in rows]
    heads = [
        FD.fit_fold_heads(spark.createDataFrame(r, "vector array<double>, label int, fold int").coalesce(1), 3, 4, num_classes=4)
        for r in (rows, changed)
    ]
    assert (heads[0][1] == heads[1][1]).all() and not np.allclose(heads[0][0], heads[1][0])


def test_fold_gradients_match_training_each_head_alone(spark):
    rng = np.random.default_rng(6)
    rows = [(rng.normal(size=3).tolist(), int(rng.integers(0, 4)), i % 3) for i in range(50)]
    weights = rng.normal(size=(3, 4, 4))
    table = spark.createDataFrame(rows, "vector array<double>, label int, fold int").repartition(4)
    sums, used = FD._gradient_sums(table, weights)
    for fold in range(3):
        want = np.zeros((4, 4))
        others = [(np.array([*v, 1.0]), y) for v, y, f in rows if f != fold]
        for x, y in others:
            p = np.exp(weights[fold] @ x)
            want += np.outer(p / p.sum() - np.eye(4)[y], x)
        assert used[fold] == len(others) and np.allclose(sums[fold], want)


def test_part_heads_make_up_the_class(spark, sf001, tmp_path):
    out = str(tmp_path / "parts")
    rows = MD.train_part_heads(spark, sf001, out).toPandas()
    valid = MD.labelled_vectors(spark, sf001).where("split = 'valid'").select("sample_id", "label").toPandas()
    assert sorted(zip(rows.sample_id, rows.label)) == sorted(zip(valid.sample_id, valid.label))
    assert (rows.pred == rows["mask"] * 6 + rows.gender * 3 + rows.age_band).all()
    assert (rows.pred == rows.label).mean() >= 0.7 and (rows.single_pred == rows.label).mean() >= 0.9
    accuracy = spark.read.parquet(f"{out}/accuracy").first()
    assert accuracy.pred == pytest.approx((rows.pred == rows.label).mean())
    assert accuracy.gender == pytest.approx((rows.gender == rows.label % 6 // 3).mean())
    sizes = {name: spark.read.parquet(f"{out}/heads/{name}").count() for name in ("mask", "gender", "age_band", "single_pred")}
    assert sizes == {"mask": 3, "gender": 2, "age_band": 3, "single_pred": 18}
