"""Jobs over training-run logs: per-sample scores, batch metric logs and run
configurations. Each takes (spark, data_dir) and returns the job's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetable.operators import ensembles as E
from facetable.operators import history as H
from facetable.operators import judging as J
from facetable.operators import logs as LG
from facetable.operators import metrics as M
from facetable.sources.tables import read_table


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "scores")


def _metrics(spark, data_dir):
    return read_table(spark, data_dir, "batch_metrics")


def run_config_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.run_config_table(read_table(spark, data_dir, "run_configs"))


# ---------------------------------------------------------------- scores


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_scores(spark, data_dir))


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class_f1(_scores(spark, data_dir))


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.macro_f1(_scores(spark, data_dir))


def top_k_accuracy(spark: SparkSession, data_dir: str, ks=(1, 3, 5)) -> DataFrame:
    return M.top_k_accuracy(_scores(spark, data_dir), ks)


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cross_entropy(_scores(spark, data_dir))


def soft_cross_entropy(spark: SparkSession, data_dir: str, weights=None, reduction: str = "mean") -> DataFrame:
    return M.soft_cross_entropy(_scores(spark, data_dir), weights, reduction)


def soft_f1_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.soft_f1_loss(_scores(spark, data_dir))


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mse_loss(_scores(spark, data_dir))


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.evaluate_run(_scores(spark, data_dir), run_config_table(spark, data_dir))


def per_batch_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_batch_epoch_metrics(_scores(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.run_leaderboard(evaluate_run(spark, data_dir), run_config_table(spark, data_dir))


def mixed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mixed_loss(_scores(spark, data_dir), run_config_table(spark, data_dir))


def mixed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mixed_accuracy(_scores(spark, data_dir), run_config_table(spark, data_dir))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predict_class(_scores(spark, data_dir))


def top_k_classes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return M.top_k_classes(_scores(spark, data_dir), k)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.one_hot_labels(_scores(spark, data_dir))


def softmax_probs(spark: SparkSession, data_dir: str, log: bool = False) -> DataFrame:
    return M.softmax_probs(_scores(spark, data_dir), log)


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prediction_log(_scores(spark, data_dir))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.split_leakage_check(_scores(spark, data_dir))


def competition_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation quality by the competition's age bands."""
    return J.competition_score(_scores(spark, data_dir))


def mask_detection_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each run tells the three mask states apart at any threshold."""
    return J.mask_detection_auc(_scores(spark, data_dir))


def compact_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.compact_score_log(_scores(spark, data_dir))


# ---------------------------------------------------------------- batch metrics


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.metric_summary(_metrics(spark, data_dir))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.running_metrics(_metrics(spark, data_dir))


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.epoch_history(_metrics(spark, data_dir))


def best_so_far(spark: SparkSession, data_dir: str, metric: str = "Val_loss", mode: str = "min") -> DataFrame:
    return H.best_so_far(epoch_history(spark, data_dir), metric, mode)


def early_stop(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    return H.early_stop(best_so_far(spark, data_dir), patience)


def run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.run_monitor(_metrics(spark, data_dir), run_config_table(spark, data_dir))


def persistent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation photos that most runs misclassify."""
    return E.persistent_errors(_scores(spark, data_dir))


def sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How runs with each hyperparameter value did on validation."""
    return E.sweep_report(run_leaderboard(spark, data_dir), read_table(spark, data_dir, "run_configs"))
