"""Physical plans: the labelling, split, metric and history jobs stay in the JVM
(no Python evaluation), scans prune columns, and whole-table exchanges appear only
over tables that have one row per stratum, run or rank bucket."""

import re

import pytest

from facetable.plans import datasets as D
from facetable.plans import runs as R

NATIVE = [
    D.filter_images, D.parse_paths, D.encode_labels, D.parse_profiles, D.age_bands, D.profile_strata,
    D.select_minority, D.variant_paths, D.expected_images, D.resolve_images, D.missing_images_report,
    D.images_for_profiles, D.labelled_files, D.ingest_profiles, D.label_conflicts, D.oversample_plan,
    D.person_split, D.training_manifest, D.split_class_counts, D.class_distribution, D.holdout_split,
    D.assign_batches, D.pair_samples, D.cutmix_plan,
    R.accuracy, R.confusion_matrix, R.per_class_f1, R.macro_f1, R.top_k_accuracy, R.cross_entropy,
    R.soft_cross_entropy, R.soft_f1_loss, R.mse_loss, R.evaluate_run, R.per_batch_epoch_metrics,
    R.run_leaderboard, R.mixed_loss, R.mixed_accuracy, R.predict_class, R.top_k_classes, R.one_hot_labels,
    R.softmax_probs, R.prediction_log, R.split_leakage_check, R.compact_score_log, R.run_config_table,
    R.metric_summary, R.running_metrics, R.epoch_history, R.best_so_far, R.early_stop, R.run_monitor,
]

PYTHON = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsIn|PythonUDF")

# Jobs whose plans may gather a small table in one partition: strata quotas, the
# run leaderboard and rank-bucket offsets.
SMALL_SINGLE = {"person_split", "training_manifest", "split_class_counts", "class_distribution", "holdout_split",
                "assign_batches", "pair_samples", "cutmix_plan", "run_leaderboard"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not PYTHON.search(plan)
    if job.__name__ not in SMALL_SINGLE:
        assert "SinglePartition" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(R.accuracy(spark, sf001))
    assert "ReadSchema" in plan
    plan = _plan(D.labelled_files(spark, sf001))
    assert "ReadSchema: struct<path:string,length:bigint>" in plan
    assert "PushedFilters: [IsNotNull(length), GreaterThan(length,0)]" in plan
