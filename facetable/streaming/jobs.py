"""Streaming jobs that keep tables current as rows land.

Each job reads a table folder as a Structured Streaming file source and handles
every micro-batch with `foreachBatch`:

1. the batch's raw rows are stored under `raw/_micro_batch=<id>` (overwritten when a
   batch is replayed after a failure, so storage is exactly-once);
2. the keys the batch touches are recomputed with the same batch job used for
   whole tables, over all stored raw rows of those keys (a semi-join), so late
   and repeated rows are handled exactly as in the batch job;
3. the recomputed rows are merged into the result table by key, the newest
   batch winning (`sources.sinks.merge_by_key`).

Nothing is held in the streaming state store, so no watermark is needed and no
late row is ever dropped; the checkpoint records which files were consumed, so
a restart resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.operators import dataset as D
from facetable.operators import heads as HD
from facetable.operators import history as H
from facetable.operators import logs as LG
from facetable.operators import metrics as M
from facetable.session import work_dir
from facetable.sources.sinks import merge_by_key, path_exists, read_current
from facetable.sources.tables import DATA_ROOT, read_table


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of table `name` in `folder` as a stream: `<name>.parquet`, one file or a
    folder of files, or else files landing under `<folder>/<name>/`."""
    table = f"{folder}/{name}.parquet"
    if not path_exists(spark, table):
        table = f"{folder}/{name}"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, table):
        # A stream takes a plain path for a folder, but a pattern may name a single file. The
        # folder around it isn't searched, so the tables beside it may be stored in any way.
        return reader.parquet(f"{folder}/{name}.parque[t]")
    return reader.parquet(table)


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def _newest(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    def winners(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in key and c != "_version"]
        g = df.groupBy(*key).agg(F.max(F.struct("_version", *cols)).alias("_w"))
        return g.select(*key, F.col("_w._version").alias("_version"), *[F.col(f"_w.{c}").alias(c) for c in cols])

    return winners


def run_incremental(
    stream: DataFrame,
    out_dir: str,
    touched: list[str],
    result_key: list[str],
    recompute: Callable[[DataFrame, int], DataFrame],
    initial: DataFrame | None = None,
    raw_buckets: int = 64,
    result_buckets: int = 16,
) -> None:
    """Consume all available files of `stream`, keeping `<out_dir>/result` current.

    `recompute(raw_rows, batch_id)` maps the stored raw rows of the touched keys
    to result rows; `initial` seeds the result table before the first batch.
    """
    spark = stream.sparkSession
    result = f"{out_dir}/result"
    if initial is not None and read_current(spark, result) is None:
        merge_by_key(spark, initial.withColumn("_version", F.lit(-1).cast("long")), result, result_key, _newest(result_key),
                     result_buckets)

    def bucket(df: DataFrame):
        return F.pmod(F.xxhash64(*[F.col(c) for c in touched]), F.lit(raw_buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Raw rows are stored by a hash bucket of the touched key, so a batch reads
        # back only the buckets it touches (partition pruning), not all history. The
        # folders' names must not hide a column of the rows, such as a log's `batch_id`.
        rows = batch.withColumn("_bucket", bucket(batch))
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(f"{out_dir}/raw/_micro_batch={batch_id}")
        keys = batch.select(*touched).distinct().cache()
        hit = [r["_b"] for r in keys.select(bucket(keys).alias("_b")).distinct().collect()]
        # The columns are given, as there may be no stored row yet to take them from.
        stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/raw")
        raw = stored.where(F.col("_bucket").isin(hit)).drop("_micro_batch", "_bucket")
        affected = raw.join(keys, touched, "left_semi")
        fresh = recompute(affected, batch_id).withColumn("_version", F.lit(batch_id).cast("long"))
        merge_by_key(spark, fresh, result, result_key, _newest(result_key), result_buckets)
        keys.unpersist()

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_current(spark, f"{out_dir}/result")
    if df is None:
        raise RuntimeError(f"no result under {out_dir}")
    return df.drop("_version")


# ---------------------------------------------------------------- jobs


def label_files_stream(spark: SparkSession, source_dir: str, out_dir: str, root: str = DATA_ROOT,
                       max_files: int | None = None) -> None:
    """Label image files as their listing rows land; labelled rows and the
    quarantine are stored per micro-batch (stateless, so no raw store)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        D.labelled_files(batch, root).write.mode("overwrite").parquet(f"{out_dir}/labelled/batch_id={batch_id}")
        D.labelled_quarantine(batch, root).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    q = (
        table_stream(spark, source_dir, "image_files", max_files).writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def labelled_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/labelled").drop("batch_id")


def epoch_history_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> None:
    run_incremental(
        table_stream(spark, source_dir, "batch_metrics", max_files), out_dir, ["run_id", "epoch"], ["run_id", "epoch"],
        lambda raw, _b: H.epoch_history(raw),
    )


def early_stop_stream(spark: SparkSession, source_dir: str, out_dir: str, configs: DataFrame,
                      max_files: int | None = None) -> None:
    run_incremental(
        table_stream(spark, source_dir, "batch_metrics", max_files), out_dir, ["run_id"], ["run_id"],
        lambda raw, _b: H.run_monitor(raw, configs),
    )


def eval_predictions_stream(spark: SparkSession, source_dir: str, out_dir: str, manifest: DataFrame,
                            heads: DataFrame, model_id: str = "head-lin-a", max_files: int | None = None) -> None:
    """Score evaluation lines as feature vectors land; lines start with no answer."""
    loaded = HD.load_heads(heads.where(F.col("model_id") == model_id))
    lines = manifest.select("row_idx", "ImageID", LG.eval_sample_id(F.col("ImageID")).alias("sample_id"))

    def recompute(raw: DataFrame, _b: int) -> DataFrame:
        vectors = LG.latest_vector_per_sample(raw, lines)
        scored = HD.score_with_heads(vectors, {model_id: loaded[model_id]}).select("sample_id", "pred")
        return lines.join(scored, "sample_id").select("row_idx", "ImageID", F.col("pred").cast("int").alias("ans"))

    initial = lines.select("row_idx", "ImageID", F.lit(None).cast("int").alias("ans"))
    run_incremental(table_stream(spark, source_dir, "features", max_files), out_dir, ["sample_id"], ["row_idx"],
                    recompute, initial)


def score_metrics_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> None:
    def recompute(raw: DataFrame, _b: int) -> DataFrame:
        acc = M.accuracy(raw)
        ce = M.cross_entropy(raw).select("run_id", "epoch", "phase", "cross_entropy")
        return acc.join(ce, ["run_id", "epoch", "phase"])

    run_incremental(table_stream(spark, source_dir, "scores", max_files), out_dir, ["run_id", "epoch", "phase"],
                    ["run_id", "epoch", "phase"], recompute)


# ---------------------------------------------------------------- (spark, data_dir) entry points


def stream_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_labelled_files")
    label_files_stream(spark, data_dir, out)
    return labelled_table(spark, out)


def stream_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_epoch_history")
    epoch_history_stream(spark, data_dir, out)
    return read_result(spark, out).select(
        "run_id", "epoch", "Train_loss", "Train_accuracy", "Train_f1_score", "Val_loss", "Val_accuracy", "Val_f1_score"
    )


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_early_stop")
    configs = H.run_config_table(read_table(spark, data_dir, "run_configs"))
    early_stop_stream(spark, data_dir, out, configs)
    return read_result(spark, out).select(
        "run_id", "monitor_key", "last_epoch", "stop_epoch", "best_epoch", "best_value", "best_saved_epoch", "saved_epochs"
    )


def stream_eval_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_eval_predictions")
    eval_predictions_stream(spark, data_dir, out, read_table(spark, data_dir, "eval_manifest"),
                            read_table(spark, data_dir, "heads"))
    return read_result(spark, out).select("row_idx", "ImageID", "ans")


def stream_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_score_metrics")
    score_metrics_stream(spark, data_dir, out)
    return read_result(spark, out).select("run_id", "epoch", "phase", "n", "accuracy", "cross_entropy")
