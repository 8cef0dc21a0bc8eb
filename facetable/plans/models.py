"""Jobs around models: feature upserts, scoring with supplied linear heads, the
evaluation submission, and head training. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.operators import folds as FD
from facetable.operators import heads as HD
from facetable.operators import logs as LG
from facetable.operators import parts as PT
from facetable.plans import datasets as DS
from facetable.session import materialize, work_dir
from facetable.sources.tables import DATA_ROOT, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.latest_features(_t(spark, data_dir, "features"))


def features_without_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.features_without_vector(_t(spark, data_dir, "features"))


def compact_features_into(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Merge the latest usable vectors into a stored feature table and return the
    merged table; re-running with the same rows changes nothing."""
    from facetable.sources.sinks import merge_by_key

    return merge_by_key(
        spark, LG.latest_features(_t(spark, data_dir, "features")), table_path, ["sample_id", "model_id"],
        lambda df: LG.latest_features(df),
    )


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and predicted class of each sample's latest usable vector under each
    supplied head."""
    heads = HD.load_heads(_t(spark, data_dir, "heads"))
    vectors = LG.latest_vector_per_sample(_t(spark, data_dir, "features"))
    return HD.score_with_heads(vectors, heads).select("sample_id", "head_id", "logits", "pred")


def labelled_vectors(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    """Training-manifest samples (split, label) with their latest usable vector."""
    manifest = materialize(DS.training_manifest(spark, data_dir, root=root).select("sample_id", "split", "label"))
    vectors = LG.latest_vector_per_sample(_t(spark, data_dir, "features"), manifest)
    return manifest.join(vectors, "sample_id")


def head_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    heads = HD.load_heads(_t(spark, data_dir, "heads"))
    return HD.head_quality(labelled_vectors(spark, data_dir), heads).select("head_id", "split", "n", "accuracy", "macro_f1")


def eval_scores(spark: SparkSession, data_dir: str, model_id: str = "head-lin-a") -> DataFrame:
    """Per manifest line: row_idx, ImageID and the head's predicted class (null
    without a usable vector)."""
    heads = HD.load_heads(_t(spark, data_dir, "heads").where(F.col("model_id") == model_id))
    if model_id not in heads:
        raise ValueError(f"no head named {model_id!r}")
    manifest = _t(spark, data_dir, "eval_manifest").select(
        "row_idx", "ImageID", LG.eval_sample_id(F.col("ImageID")).alias("sample_id")
    )
    vectors = LG.latest_vector_per_sample(_t(spark, data_dir, "features"), manifest)
    scored = HD.score_with_heads(vectors, {model_id: heads[model_id]}).select("sample_id", "pred")
    return manifest.join(scored, "sample_id", "left").select("row_idx", "ImageID", F.col("pred").cast("int").alias("ans"))


def eval_submission(spark: SparkSession, data_dir: str, model_id: str = "head-lin-a") -> DataFrame:
    return eval_scores(spark, data_dir, model_id)


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.upsert_predictions(_t(spark, data_dir, "eval_manifest"), _t(spark, data_dir, "scores"))


def merge_predictions_into(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Merge the test predictions of the score log into a stored submission table
    keyed by row_idx: the newest prediction per line wins, lines without one keep
    their answer, and merging the same or older predictions again changes nothing."""
    from facetable.sources.sinks import merge_by_key

    rows = LG.prediction_rows(_t(spark, data_dir, "eval_manifest"), _t(spark, data_dir, "scores"))
    merged = merge_by_key(spark, LG.newest_answers(rows), table_path, ["row_idx"], LG.newest_answers)
    return merged.select("row_idx", "ImageID", "ans", "source_run_id")


def ingest_eval_manifest(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return LG.ingest_eval_manifest(_t(spark, data_dir, "eval_manifest"), _t(spark, data_dir, "image_files"), root)


def eval_manifest_report(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    """Manifest lines without a file, repeated lines, and evaluation images that no
    line names."""
    return LG.eval_manifest_report(ingest_eval_manifest(spark, data_dir, root), _t(spark, data_dir, "image_files"), root)


# ---------------------------------------------------------------- training


def fit_head_cross_entropy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a cross-entropy head on the training split, write its weights, and
    report its quality on both splits."""
    lv = materialize(labelled_vectors(spark, data_dir))
    W, b = HD.fit_head_cross_entropy(lv)
    out = out_dir or work_dir(spark, "fit_head_cross_entropy")
    HD.head_table(spark, W, b, "cross-entropy").write.mode("overwrite").parquet(f"{out}/head")
    return HD.split_quality(lv, W, b)


def head_gradient_steps(spark: SparkSession, data_dir: str, steps: int = 5, rate: float = 1.0) -> DataFrame:
    trace = HD.gradient_steps(labelled_vectors(spark, data_dir), steps, rate)
    return spark.createDataFrame(trace, "step int, loss double, grad_norm double")


def train_head(spark: SparkSession, data_dir: str, out_dir: str | None = None, **kwargs) -> DataFrame:
    """Train a soft-F1 head with validation, early stopping and checkpoints, and
    return its epoch history."""
    out = out_dir or work_dir(spark, "train_head")
    history = HD.train_head(labelled_vectors(spark, data_dir), out, **kwargs)
    return spark.createDataFrame(history, HD.TRAIN_HISTORY_SCHEMA)


def cross_validate_head(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0, steps: int = 20,
                        rate: float = 0.1, root: str = DATA_ROOT) -> DataFrame:
    """The class that a head trained without the person predicts for each original photo.
    Copies are used for training only; samples without a usable vector are left out."""
    people = materialize(DS.ingest_profiles(spark, data_dir).select("path", "stratum"))
    labelled = DS.labelled_files(spark, data_dir, root).select("sample_id", "profile", "variant", "label")
    rows = labelled.join(FD.person_folds(people, folds, seed), "profile")
    samples = materialize(rows.join(LG.latest_vector_per_sample(_t(spark, data_dir, "features")), "sample_id"))
    weights = FD.fit_fold_heads(samples, folds, steps, rate)
    judged = FD.predict_held_out(samples.where("variant = 'orig'"), weights)
    return judged.select("sample_id", "profile", "fold", "label", "pred")


def train_part_heads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation samples with the answers of separate mask, gender and age heads, the class
    these make together, and the answer of one head for all classes. The four heads and their
    accuracy are written to `out_dir`."""
    out = out_dir or work_dir(spark, "part_heads")
    samples = materialize(labelled_vectors(spark, data_dir))
    heads = PT.fit_part_heads(samples)
    for name, (weights, biases) in heads.items():
        HD.head_table(spark, weights, biases, name).write.parquet(f"{out}/heads/{name}")
    answered = materialize(PT.answer_parts(samples.where("split = 'valid'"), heads).drop("vector"))
    PT.part_accuracy(answered).write.parquet(f"{out}/accuracy")
    return answered.select("sample_id", "label", "mask", "gender", "age_band", "pred", "single_pred")
