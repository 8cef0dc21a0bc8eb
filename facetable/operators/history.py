"""Run configuration, metric logs and epoch histories.

Batch metric logs are reduced with partial aggregates first; the windows that
replay monitoring run over the reduced epoch history, one small partition per
run (a run has tens or hundreds of epochs, never sample-sized partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Wide history columns: (column name, phase, metric).
HISTORY_COLUMNS = [
    ("Train_loss", "train", "loss"),
    ("Train_accuracy", "train", "accuracy"),
    ("Train_f1_score", "train", "f1_score"),
    ("Val_loss", "valid", "loss"),
    ("Val_accuracy", "valid", "accuracy"),
    ("Val_f1_score", "valid", "f1_score"),
]


def whole_json(text: Column) -> Column:
    """The text if all of it is one JSON value, else null: as the only element of an array,
    a value followed by anything else no longer parses."""
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, text)


def _json(path: str) -> Column:
    return F.get_json_object(F.col("config"), path)


def run_config_table(run_configs: DataFrame) -> DataFrame:
    """Typed columns from each run's JSON configuration; a missing key or
    unparseable JSON gives nulls."""
    # Text that doesn't parse as a whole gives nulls, even if it begins with an object.
    run_configs = run_configs.withColumn("config", whole_json(F.col("config")))
    monitor = F.regexp_extract(F.coalesce(_json("$.trainer.monitor"), F.lit("")), r"^\s*(\S+)\s+(\S+)\s*$", 0)
    has_two = monitor != ""
    mon_src = F.coalesce(_json("$.trainer.monitor"), F.lit(""))
    return run_configs.select(
        "run_id",
        _json("$.name").alias("name"),
        _json("$.arch.type").alias("arch"),
        _json("$.data_loader.args.batch_size").try_cast("int").alias("batch_size"),
        _json("$.data_loader.args.validation_split").try_cast("double").alias("validation_split"),
        _json("$.cutmix.type").try_cast("boolean").alias("cutmix"),
        _json("$.cutmix.prob").try_cast("double").alias("cutmix_prob"),
        _json("$.cutmix.beta").try_cast("double").alias("cutmix_beta"),
        _json("$.loss").alias("loss"),
        _json("$.optimizer.args.lr").try_cast("double").alias("lr"),
        _json("$.trainer.epochs").try_cast("int").alias("epochs"),
        _json("$.trainer.save_period").try_cast("int").alias("save_period"),
        _json("$.trainer.early_stop").try_cast("int").alias("early_stop"),
        F.when(has_two, F.regexp_extract(mon_src, r"^\s*(\S+)\s+(\S+)\s*$", 1)).alias("monitor_mode"),
        F.when(has_two, F.regexp_extract(mon_src, r"^\s*(\S+)\s+(\S+)\s*$", 2)).alias("monitor_key"),
    )


def clean_metrics(batch_metrics: DataFrame) -> DataFrame:
    """Logged batch values without nulls, exact repeats counted once."""
    return batch_metrics.where(F.col("value").isNotNull()).dropDuplicates()


def metric_summary(batch_metrics: DataFrame) -> DataFrame:
    """Weighted total, weight count and average per run, epoch, phase and metric."""
    m = clean_metrics(batch_metrics)
    agg = m.groupBy("run_id", "epoch", "phase", "metric").agg(
        F.sum(F.col("value") * F.col("n")).alias("total"), F.sum("n").cast("long").alias("counts")
    )
    return agg.select(
        "run_id", "epoch", "phase", "metric", "total", "counts",
        F.when(F.col("counts") == 0, F.lit(0.0)).otherwise(F.col("total") / F.col("counts")).alias("average"),
    )


def running_metrics(batch_metrics: DataFrame) -> DataFrame:
    """The weighted running average after each batch of an epoch, 0 while the weights
    so far add up to 0.

    Rows are first reduced to one per batch; the running window then covers one
    epoch's batches of one metric.
    """
    per_batch = clean_metrics(batch_metrics).groupBy("run_id", "epoch", "phase", "metric", "batch_id").agg(
        F.sum(F.col("value") * F.col("n")).alias("_t"), F.sum("n").alias("_c")
    )
    w = Window.partitionBy("run_id", "epoch", "phase", "metric").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        "run_id", "epoch", "phase", "metric", "batch_id",
        F.sum("_c").over(w).cast("long").alias("running_count"),
        F.when(F.sum("_c").over(w) == 0, F.lit(0.0)).otherwise(F.try_divide(F.sum("_t").over(w), F.sum("_c").over(w))).alias("running_average"),
    )


def epoch_history(batch_metrics: DataFrame) -> DataFrame:
    """One wide row per run and epoch: Train_* and Val_* averages side by side."""
    s = metric_summary(batch_metrics)
    cells = [
        F.max(F.when((F.col("phase") == ph) & (F.col("metric") == me), F.col("average"))).alias(name)
        for name, ph, me in HISTORY_COLUMNS
    ]
    return s.groupBy("run_id", "epoch").agg(*cells)


def _improvement(value: Column, mode: Column | str, order: Window) -> tuple[Column, Column]:
    """(improved, best so far) for a monitored value; NaN and null never improve."""
    v = F.when(~F.isnan(value), value)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_max = (mode == "max") if isinstance(mode, Column) else F.lit(mode == "max")
    prev = F.when(is_max, F.max(v).over(before)).otherwise(F.min(v).over(before))
    best = F.when(is_max, F.max(v).over(upto)).otherwise(F.min(v).over(upto))
    better = F.when(is_max, v >= prev).otherwise(v <= prev)
    improved = v.isNotNull() & (prev.isNull() | better)
    return improved, best


def best_so_far(history: DataFrame, metric: str = "Val_loss", mode: str = "min") -> DataFrame:
    if mode not in ("min", "max"):
        raise ValueError("mode must be 'min' or 'max'")
    order = Window.partitionBy("run_id").orderBy("epoch")
    value = F.col(metric)
    improved, best = _improvement(value, mode, order)
    return history.select(
        "run_id", "epoch",
        F.when(~F.isnan(value), value).alias("value"),
        best.alias("best"),
        F.coalesce(improved, F.lit(False)).alias("improved"),
    )


def early_stop(best: DataFrame, patience: int = 10) -> DataFrame:
    """Epochs since the last improvement; rows after the first stop are cut."""
    order = Window.partitionBy("run_id").orderBy("epoch")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(order)
    with_rn = best.select("run_id", "epoch", "improved", rn.alias("_rn"))
    last = F.coalesce(F.max(F.when(F.col("improved"), F.col("_rn"))).over(upto), F.lit(0))
    since = (F.col("_rn") - last).cast("int")
    stop = (since > F.lit(patience)) & F.lit(patience > 0)
    flagged = with_rn.select("run_id", "epoch", since.alias("since"), stop.alias("stop"))
    first = F.min(F.when(F.col("stop"), F.col("epoch"))).over(Window.partitionBy("run_id"))
    return flagged.select("*", first.alias("_first")).where(
        F.col("_first").isNull() | (F.col("epoch") <= F.col("_first"))
    ).drop("_first")


def run_monitor(batch_metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """Replay each run's configured monitoring over its epoch history.

    The monitored key is matched to a history column ignoring case; 'off',
    missing or unmatched keys turn monitoring off. A non-positive or missing
    early_stop never stops. The stopping epoch is not saved.
    """
    hist = epoch_history(batch_metrics)
    cfg = configs.select(
        "run_id", F.lower("monitor_key").alias("_key"), F.col("monitor_mode").alias("_mode"),
        "early_stop", "save_period",
    )
    h = hist.join(cfg, "run_id", "left")
    key_name = None
    value = None
    for name, _ph, _me in HISTORY_COLUMNS:
        hit = F.col("_key") == name.lower()
        key_name = F.when(hit, F.lit(name)) if key_name is None else key_name.when(hit, F.lit(name))
        value = F.when(hit, F.col(name)) if value is None else value.when(hit, F.col(name))
    on = key_name.isNotNull() & F.col("_mode").isin("min", "max")
    order = Window.partitionBy("run_id").orderBy("epoch")
    base = h.select(
        "run_id", "epoch", "early_stop", "save_period", "_mode",
        F.when(on, key_name).alias("monitor_key"), on.alias("_on"), value.alias("_value"),
    )
    improved, _best = _improvement(F.col("_value"), F.col("_mode"), order)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = base.select("*", F.coalesce(improved & F.col("_on"), F.lit(False)).alias("improved"), F.row_number().over(order).alias("_rn"))
    since = F.col("_rn") - F.coalesce(F.max(F.when(F.col("improved"), F.col("_rn"))).over(upto), F.lit(0))
    stops = F.col("_on") & F.coalesce(F.col("early_stop") > 0, F.lit(False)) & (since > F.col("early_stop"))
    flagged = step.select("*", stops.alias("_stop"))
    stop_epoch = F.min(F.when(F.col("_stop"), F.col("epoch"))).over(Window.partitionBy("run_id"))
    kept = flagged.select("*", stop_epoch.alias("stop_epoch")).where(
        F.col("stop_epoch").isNull() | (F.col("epoch") <= F.col("stop_epoch"))
    )
    saved = (
        F.coalesce(F.col("save_period") > 0, F.lit(False))
        & (F.col("epoch") % F.col("save_period") == 0)
        & (F.col("stop_epoch").isNull() | (F.col("epoch") < F.col("stop_epoch")))
    )
    marked = kept.select("*", F.coalesce(saved, F.lit(False)).alias("saved"))
    per_run = marked.groupBy("run_id").agg(
        F.first("monitor_key", ignorenulls=True).alias("monitor_key"),
        F.max("_on").alias("_on"),
        F.max("epoch").cast("int").alias("last_epoch"),
        F.min("stop_epoch").cast("int").alias("stop_epoch"),
        F.max(F.when(F.col("improved"), F.struct("epoch", "_value"))).alias("_best"),
        F.max(F.when(F.col("improved") & F.col("saved"), F.col("epoch"))).cast("int").alias("best_saved_epoch"),
        F.sort_array(F.collect_list(F.when(F.col("saved"), F.col("epoch").cast("int")))).alias("saved_epochs"),
    )
    runs = batch_metrics.select("run_id").distinct()
    out = runs.join(per_run, "run_id", "left")
    on_ = F.coalesce(F.col("_on"), F.lit(False))
    return out.select(
        "run_id",
        F.when(on_, F.col("monitor_key")).alias("monitor_key"),
        "last_epoch",
        F.when(on_, F.col("stop_epoch")).alias("stop_epoch"),
        F.when(on_, F.col("_best.epoch")).cast("int").alias("best_epoch"),
        F.when(on_, F.col("_best._value")).alias("best_value"),
        F.when(on_, F.col("best_saved_epoch")).alias("best_saved_epoch"),
        F.coalesce(F.col("saved_epochs"), F.array().cast("array<int>")).alias("saved_epochs"),
    )
