"""Run-log jobs against their reference SQL, on a scale table and on the odd
table with nulls, repeats, NaN logits and dirty configurations."""

import pytest

from facetable.plans import runs as R
from facetable.plans import runs_sql as Q

from oracle import assert_same, duck

CASES = [
    ("accuracy", R.accuracy, Q.ACCURACY_SQL),
    ("confusion_matrix", R.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    ("per_class_f1", R.per_class_f1, Q.PER_CLASS_F1_SQL),
    ("macro_f1", R.macro_f1, Q.MACRO_F1_SQL),
    ("top_k_accuracy", R.top_k_accuracy, Q.TOP_K_ACCURACY_SQL),
    ("cross_entropy", R.cross_entropy, Q.CROSS_ENTROPY_SQL),
    ("soft_cross_entropy", R.soft_cross_entropy, Q.SOFT_CROSS_ENTROPY_SQL),
    ("soft_f1_loss", R.soft_f1_loss, Q.SOFT_F1_LOSS_SQL),
    ("mse_loss", R.mse_loss, Q.MSE_LOSS_SQL),
    ("run_config_table", R.run_config_table, Q.RUN_CONFIG_TABLE_SQL),
    ("evaluate_run", R.evaluate_run, Q.EVALUATE_RUN_SQL),
    ("per_batch_epoch_metrics", R.per_batch_epoch_metrics, Q.PER_BATCH_EPOCH_METRICS_SQL),
    ("run_leaderboard", R.run_leaderboard, Q.RUN_LEADERBOARD_SQL),
    ("mixed_accuracy", R.mixed_accuracy, Q.MIXED_ACCURACY_SQL),
    ("mixed_loss", R.mixed_loss, Q.MIXED_LOSS_SQL),
    ("predict_class", R.predict_class, Q.PREDICT_CLASS_SQL),
    ("top_k_classes", R.top_k_classes, Q.TOP_K_CLASSES_SQL),
    ("one_hot_labels", R.one_hot_labels, Q.ONE_HOT_LABELS_SQL),
    ("softmax_probs", R.softmax_probs, Q.SOFTMAX_PROBS_SQL),
    ("prediction_log", R.prediction_log, Q.PREDICTION_LOG_SQL),
    ("split_leakage_check", R.split_leakage_check, Q.SPLIT_LEAKAGE_CHECK_SQL),
    ("compact_score_log", R.compact_score_log, Q.COMPACT_SCORE_LOG_SQL),
    ("metric_summary", R.metric_summary, Q.METRIC_SUMMARY_SQL),
    ("running_metrics", R.running_metrics, Q.RUNNING_METRICS_SQL),
    ("epoch_history", R.epoch_history, Q.EPOCH_HISTORY_SQL),
    ("best_so_far", R.best_so_far, Q.BEST_SO_FAR_SQL),
    ("early_stop", R.early_stop, Q.EARLY_STOP_SQL),
    ("competition_score", R.competition_score, Q.COMPETITION_SCORE_SQL),
    ("mask_detection_auc", R.mask_detection_auc, Q.MASK_DETECTION_AUC_SQL),
    ("run_monitor", R.run_monitor, Q.RUN_MONITOR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
