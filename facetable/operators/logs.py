"""Upserts of logged tables and the evaluation manifest.

Winners per key are picked with a `min` over a struct whose first field encodes
the preference (newest first), an aggregate that combines map-side, so a key
holding a third of all rows is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.sources.tables import DATA_ROOT

SCORE_KEY = ["run_id", "epoch", "phase", "sample_id"]
SCORE_COLUMNS = ["run_id", "epoch", "phase", "sample_id", "batch_id", "label", "logits", "label_b", "lam", "logged_at"]


def _newest_first(ts: Column) -> Column:
    return (-F.unix_micros(ts)).alias("_neg_ts")


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def compact_score_log(scores: DataFrame) -> DataFrame:
    """One row per (run, epoch, phase, sample): the latest logged row, ties broken
    by the element-wise smallest logits (NaN largest), then the other columns."""
    rest = [c for c in SCORE_COLUMNS if c not in SCORE_KEY and c not in ("logits", "logged_at")]
    win = F.min(F.struct(_newest_first(F.col("logged_at")), F.col("logits"), *rest, F.col("logged_at"))).alias("_w")
    g = scores.groupBy(*SCORE_KEY).agg(win)
    return g.select(*[F.col(f"_w.{c}").alias(c) if c not in SCORE_KEY else F.col(c) for c in SCORE_COLUMNS])


def usable_features(features: DataFrame) -> DataFrame:
    return features.where(F.col("vector").isNotNull() & ~A.has_nan(F.col("vector")))


def latest_features(features: DataFrame) -> DataFrame:
    """Per (sample, model): the usable vector with the latest extraction time, the
    smallest vector on a tie."""
    u = usable_features(features)
    g = u.groupBy("sample_id", "model_id").agg(
        F.min(F.struct(_newest_first(F.col("extracted_at")), F.col("vector"), F.col("extracted_at"))).alias("_w")
    )
    return g.select("sample_id", "model_id", F.col("_w.vector").alias("vector"), F.col("_w.extracted_at").alias("extracted_at"))


def features_without_vector(features: DataFrame) -> DataFrame:
    """(sample, model) pairs that have rows but no usable vector."""
    keys = features.select("sample_id", "model_id").distinct()
    return keys.join(usable_features(features).select("sample_id", "model_id"), ["sample_id", "model_id"], "left_anti")


def latest_vector_per_sample(features: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Per sample_id (any feature model): the latest usable vector. When `samples`
    is given, only those samples are reduced (a semi-join before the aggregate)."""
    u = usable_features(features)
    if samples is not None:
        u = u.join(samples.select("sample_id").distinct(), "sample_id", "left_semi")
    g = u.groupBy("sample_id").agg(
        F.min(F.struct(_newest_first(F.col("extracted_at")), F.col("vector"))).alias("_w")
    )
    return g.select("sample_id", F.col("_w.vector").alias("vector"))


# ---------------------------------------------------------------- evaluation manifest


def eval_sample_id(image_id: Column) -> Column:
    return F.concat(F.lit("eval/images/"), trim_ws(image_id))


def ingest_eval_manifest(manifest: DataFrame, image_files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Manifest lines keyed by position, with the trimmed image id, whether the
    image is listed (non-empty) and whether an earlier line repeats it."""
    prefix = f"{root}eval/images/"
    m = manifest.select("row_idx", "ImageID", trim_ws(F.col("ImageID")).alias("image_id"), "ans")
    files = image_files.where((F.col("length") > 0) & F.col("path").startswith(prefix)).select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("image_id"), F.lit(True).alias("_has")
    )
    first = m.groupBy("image_id").agg(F.min("row_idx").alias("_first"))
    out = m.join(files, "image_id", "left").join(first, "image_id", "left")
    return out.select(
        "row_idx", "ImageID", "image_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_file"),
        (F.col("row_idx") > F.col("_first")).alias("repeat"),
        "ans",
    )


def eval_manifest_report(ingested: DataFrame, image_files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Lines without a file, repeated lines, and listed evaluation images (not
    empty) that no line names, as (kind, row_idx, image_id)."""
    prefix = f"{root}eval/images/"
    no_file = ingested.where(~F.col("has_file")).select(F.lit("line without file").alias("kind"), "row_idx", "image_id")
    repeated = ingested.where(F.col("repeat")).select(F.lit("repeated line").alias("kind"), "row_idx", "image_id")
    listed = image_files.where((F.col("length") > 0) & F.col("path").startswith(prefix)).select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("image_id")
    )
    orphan = listed.join(ingested.select("image_id"), "image_id", "left_anti").select(
        F.lit("image without line").alias("kind"), F.lit(None).cast("long").alias("row_idx"), "image_id"
    )
    return no_file.unionByName(repeated).unionByName(orphan)


def prediction_rows(manifest: DataFrame, scores: DataFrame) -> DataFrame:
    """Candidate answers per manifest line: the manifest's own answer (no time) and
    the newest usable test prediction of its sample, with logged_at and run_id.
    Predictions are reduced per sample before the join, so a sample logged many
    times fans out to one row."""
    preds = newest_prediction_per_sample(scores).select(
        "sample_id", "run_id", "logged_at", F.col("pred").alias("ans")
    )
    m = manifest.select("row_idx", "ImageID", "ans", eval_sample_id(F.col("ImageID")).alias("sample_id"))
    own = m.select("row_idx", "ImageID", "ans", F.lit(None).cast("string").alias("source_run_id"),
                   F.lit(None).cast("timestamp").alias("logged_at"))
    found = m.drop("ans").join(preds, "sample_id").select(
        "row_idx", "ImageID", "ans", F.col("run_id").alias("source_run_id"), "logged_at"
    )
    return own.unionByName(found)


def newest_answers(rows: DataFrame) -> DataFrame:
    """One row per manifest line: the newest prediction (larger run_id, then larger
    answer on ties); the manifest's own answer only when no prediction exists."""
    w = F.max(F.struct(F.col("logged_at").isNotNull().alias("_has"), "logged_at", "source_run_id", "ans", "ImageID"))
    g = rows.groupBy("row_idx").agg(w.alias("_w"))
    return g.select(
        "row_idx", F.col("_w.ImageID").alias("ImageID"), F.col("_w.ans").cast("int").alias("ans"),
        F.col("_w.source_run_id").alias("source_run_id"), F.col("_w.logged_at").alias("logged_at"),
    )


def newest_prediction_per_sample(scores: DataFrame) -> DataFrame:
    """Per sample: the usable test prediction with the latest logged_at (the larger
    run_id, then the larger class, on ties), as a map-side-combining aggregate."""
    test = scores.where((F.col("phase") == "test") & ~A.has_nan(F.col("logits")))
    preds = test.select("sample_id", "run_id", "logged_at", A.argmax(F.col("logits")).alias("pred"))
    g = preds.groupBy("sample_id").agg(F.max(F.struct("logged_at", "run_id", "pred")).alias("_w"))
    return g.select("sample_id", "_w.logged_at", "_w.run_id", "_w.pred")


def upsert_predictions(manifest: DataFrame, scores: DataFrame) -> DataFrame:
    """Merge the newest test predictions into the manifest: per sample the row
    with the latest logged_at wins (the larger run_id on ties)."""
    win = newest_prediction_per_sample(scores).select(
        "sample_id", F.col("pred").alias("_pred"), F.col("run_id").alias("source_run_id")
    )
    m = manifest.select("row_idx", "ImageID", "ans", eval_sample_id(F.col("ImageID")).alias("sample_id"))
    j = m.join(win, "sample_id", "left")
    return j.select(
        "row_idx", "ImageID",
        F.when(F.col("source_run_id").isNotNull(), F.col("_pred")).otherwise(F.col("ans")).cast("int").alias("ans"),
        "source_run_id",
    )
