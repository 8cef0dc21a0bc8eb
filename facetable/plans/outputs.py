"""Jobs that store their result and return the stored rows.

Each takes (spark, data_dir) and, if wanted, the folder to write to; by default that is a
fresh one under the session's checkpoint folder. Merging jobs take the folder of the stored
table in the same way and return the table as it stands after the merge.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetable.operators import ensembles as E
from facetable.operators import growth as G
from facetable.operators import logs as LG
from facetable.plans import datasets, images, models, runs
from facetable.session import work_dir
from facetable.sources.sinks import merge_by_key, path_exists, write_ordered_csv
from facetable.sources.tables import DATA_ROOT, read_table


def _store(df: DataFrame, name: str, out_dir: str | None, *partitions: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{out_dir or work_dir(spark, name)}/{name}"
    # Rows of a partition lie together, so that it gets few files; large ones are divided.
    dealt = df.hint("rebalance", *partitions) if partitions else df
    dealt.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def labelled_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled samples, stored by variant."""
    return _store(datasets.labelled_files(spark, data_dir), "labelled_files", out_dir, "variant")


def ingest_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _store(datasets.ingest_profiles(spark, data_dir), "profiles", out_dir)


def ingest_eval_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The evaluation manifest, stored in line order."""
    return _store(models.ingest_eval_manifest(spark, data_dir).orderBy("row_idx"), "eval_manifest", out_dir)


def person_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _store(datasets.person_split(spark, data_dir), "person_split", out_dir)


def training_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The samples of a training run, stored by split so that a run reads one side only."""
    return _store(datasets.training_manifest(spark, data_dir), "training_manifest", out_dir, "split")


def epoch_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _store(runs.epoch_history(spark, data_dir), "epoch_history", out_dir)


def prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted and true classes of training samples, stored by run and epoch."""
    return _store(runs.prediction_log(spark, data_dir), "prediction_log", out_dir, "run_id", "epoch")


def oversample_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rotated and mirrored copies, stored as one tree for each variant."""
    return _store(images.oversample_images(spark, data_dir), "oversampled", out_dir, "variant")


def _submission(answers: DataFrame, out_dir: str | None) -> DataFrame:
    """Store answers, their CSV in line order, and the lines that have none."""
    out = out_dir or work_dir(answers.sparkSession, "submission")
    rows = _store(answers, "answers", out)
    write_ordered_csv(rows, f"{out}/submission", "row_idx", ["ImageID", "ans"])
    _store(rows.where(F.col("ans").isNull()), "lines_without_answer", out)
    return rows


def eval_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers of a supplied head for every evaluation line, with their submission CSV."""
    return _submission(models.eval_submission(spark, data_dir), out_dir)


def ensemble_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers by the mean probabilities of all runs, with their submission CSV."""
    answers = E.ensemble_answers(read_table(spark, data_dir, "eval_manifest"), read_table(spark, data_dir, "scores"))
    return _submission(answers, out_dir)


def latest_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the latest usable vectors into the stored feature table."""
    return models.compact_features_into(spark, data_dir, table or work_dir(spark, "features"))


def upsert_predictions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the newest test predictions into the stored submission table."""
    return models.merge_predictions_into(spark, data_dir, table or work_dir(spark, "predictions"))


def compact_score_log(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge raw score logs into the stored score table, the latest row of each key winning."""
    scores = read_table(spark, data_dir, "scores")
    key = ["run_id", "epoch", "phase", "sample_id"]
    return merge_by_key(spark, LG.compact_score_log(scores), table or work_dir(spark, "scores"), key, LG.compact_score_log)


def training_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_size: int = 256, epochs: int = 3, seed: int = 0) -> DataFrame:
    """Shuffled batches of labelled tensors for a trainer, stored by split and epoch. Rows of
    a batch lie together in one file, in their order."""
    rows = images.training_batches(spark, data_dir, batch_size, epochs, seed)
    path = f"{out_dir or work_dir(spark, 'training_batches')}/training_batches"
    dealt = rows.repartitionByRange("split", "epoch", "batch_id").sortWithinPartitions("split", "epoch", "batch_id", "pos")
    dealt.write.partitionBy("split", "epoch").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def dataset_growth(spark: SparkSession, data_dir: str, table: str | None = None, since: datetime.date | None = None,
                   root: str = DATA_ROOT) -> DataFrame:
    """People and photos of each class by day, from the stored summaries of all days.

    Only files from the day `since` on are read, and the summaries of their days are written
    anew. By default that is the last stored day, whose files may not have been complete. To
    take in late files of earlier days, name the first of them."""
    table = table or work_dir(spark, "growth")
    summaries = spark.read.schema(f"{G.SUMMARY_SCHEMA}, version int")
    version = 0
    if path_exists(spark, table):
        last = summaries.parquet(table).agg(F.max("day").alias("day"), F.max("version").alias("version")).first()
        since, version = since or last["day"], 0 if last["version"] is None else last["version"] + 1
    files = read_table(spark, data_dir, "image_files")
    if since:
        start = datetime.datetime.combine(since, datetime.time(), datetime.timezone.utc)
        files = files.where(F.col("modificationTime") >= F.lit(start))
    days = G.daily_summary(files, root).withColumn("version", F.lit(version))
    days.hint("rebalance", "day").write.mode("append").partitionBy("day", "version").parquet(table)
    newest = F.max("version").over(Window.partitionBy("day"))
    return G.growth_report(summaries.parquet(table).withColumn("newest", newest).where("version = newest"))


def refresh_copies(spark: SparkSession, data_dir: str, trees: str | None = None, seed: int = 0, min_age: int = 60,
                   root: str = DATA_ROOT) -> DataFrame:
    """Make the planned oversampling copies that neither the listing nor the stored trees have,
    and add them to the trees. Returns every planned copy with what was done: 'kept',
    'written' (with its pixels) or 'unreadable', if its source did not decode.

    Without missing copies no image is read."""
    trees = trees or work_dir(spark, "copies")
    plan = datasets.oversample_plan(spark, data_dir, min_age, seed, root).where("source_path IS NOT NULL")
    if path_exists(spark, trees):
        stored = spark.read.parquet(trees).select("out_path", F.lit(True).alias("stored"))
        plan = plan.join(stored, "out_path", "left").withColumn("exists", F.col("exists") | F.col("stored").isNotNull()).drop("stored")
    # Stored apart by `exists`, so that Spark knows how few copies are missing and can send
    # their list to the images instead of moving the pixels.
    plan = _store(plan, "copy_plan", None, "exists")
    missing = plan.where("NOT exists")
    named = ["out_path", "variant", "source_path"]
    pixels = "height int, width int, bgr binary"
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("height", "int"), ("width", "int"), ("bgr", "binary"))]
    kept = plan.where("exists").select(*named, F.lit("kept").alias("action"), *nothing)
    if missing.isEmpty():
        return kept
    run = uuid.uuid4().hex
    copies = images.missing_copies(spark, data_dir, missing, min_age, root).select(*named, "height", "width", "bgr")
    copies.withColumn("run", F.lit(run)).write.mode("append").partitionBy("variant", "run").parquet(trees)
    schema = f"out_path string, source_path string, {pixels}, variant string, run string"
    written = spark.read.schema(schema).parquet(trees).where(F.col("run") == run)
    unreadable = missing.join(written.select("out_path"), "out_path", "left_anti").select(*named, F.lit("unreadable").alias("action"), *nothing)
    return kept.unionByName(unreadable).unionByName(written.select(*named, F.lit("written").alias("action"), "height", "width", "bgr"))
