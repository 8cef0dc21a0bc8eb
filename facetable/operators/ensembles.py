"""Comparisons over many runs: averaged predictions, errors that most runs share, and
settings of hyperparameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.functions.labels import NUM_CLASSES
from facetable.operators.history import whole_json
from facetable.operators.logs import eval_sample_id


def last_word(scores: DataFrame, by: list[str]) -> DataFrame:
    """The counting row of each run and `by` key: the largest epoch, then the latest logged,
    then the largest logits. Rows with null or NaN logits don't count. Adds `probs`."""
    usable = scores.where(~F.exists("logits", lambda x: x.isNull() | F.isnan(x)))
    last = usable.groupBy("run_id", *by).agg(F.max(F.struct("epoch", "logged_at", "logits")).alias("last"))
    z = last.select("run_id", *by, A.as_double(F.col("last.logits")).alias("z"))
    z = z.withColumn("lse", A.log_sum_exp(F.col("z"), F.array_max("z")))
    return z.select("run_id", *by, A.argmax(F.col("z")).alias("pred"), A.softmax(F.col("z"), F.col("lse")).alias("probs"))


def ensemble_answers(manifest: DataFrame, scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Per manifest line, the class with the largest mean probability over all runs that
    scored its image; null answers where none did."""
    test = last_word(scores.where(F.col("phase") == "test"), ["sample_id"])
    means = test.groupBy("sample_id").agg(
        F.array(*[F.avg(F.get("probs", F.lit(c))) for c in range(num_classes)]).alias("mean"), F.count(F.lit(1)).alias("n_runs")
    )
    answers = means.select("sample_id", A.argmax(F.col("mean")).alias("ans"), F.array_max("mean").alias("confidence"), "n_runs")
    lines = manifest.select("row_idx", "ImageID", eval_sample_id(F.col("ImageID")).alias("sample_id"))
    return lines.join(answers, "sample_id", "left").select(
        "row_idx", "ImageID", "ans", "confidence", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs")
    )


def persistent_errors(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Validation photos that more than half of the runs get wrong, with the usual wrong
    class and the parts of the label in which it differs."""
    key = ["sample_id", "label"]
    rows = last_word(scores.where((F.col("phase") == "valid") & F.col("label").between(0, num_classes - 1)), key)
    per_pred = rows.groupBy(*key, "pred").agg(F.count(F.lit(1)).alias("n"), F.sum(F.get("probs", F.col("label"))).alias("p"))
    wrong = F.col("pred") != F.col("label")
    out = per_pred.groupBy(*key).agg(
        F.sum("n").alias("n_runs"),
        F.sum(F.when(wrong, F.col("n")).otherwise(0)).alias("n_wrong"),
        F.max(F.when(wrong, F.struct("n", (-F.col("pred")).alias("low")))).alias("usual"),
        (F.sum("p") / F.sum("n")).alias("label_prob"),
    )
    out = out.where(2 * F.col("n_wrong") > F.col("n_runs")).withColumn("usual_pred", (-F.col("usual.low")).cast("int"))

    def part(name: str, code) -> Column:
        return F.when(code(F.col("label")) != code(F.col("usual_pred")), F.lit(name))

    parts = [part("mask", lambda c: F.floor(c / 6)), part("gender", lambda c: F.floor(c % 6 / 3)), part("age", lambda c: c % 3)]
    return out.select(*key, "n_runs", "n_wrong", "usual_pred", "label_prob", F.array_compact(F.array(*parts)).alias("wrong_parts"))


#: Where each setting stands in a run's configuration.
SETTINGS = {
    "arch": "$.arch.type",
    "freeze_layers": "$.arch.args.Freeze_layers",
    "batch_size": "$.data_loader.args.batch_size",
    "loss": "$.loss",
    "lr": "$.optimizer.args.lr",
    "cutmix": "$.cutmix.type",
}


def sweep_report(leaderboard: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Per setting and value, the runs that have it with their mean and best validation F1.
    Numbers are written as plain decimals, so equal numbers are one value; texts stay as
    they are."""
    config = whole_json(F.col("config"))

    def value(path: str) -> Column:
        text = F.get_json_object(config, path)
        typed = F.schema_of_variant(F.try_variant_get(F.try_parse_json(config), path, "variant"))
        number = F.when((typed != "STRING") & text.rlike(r"^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$"), text.try_cast("decimal(38,18)")).cast("string")
        plain = F.regexp_replace(F.regexp_replace(number, r"([.][0-9]*?)0+$", "$1"), r"[.]$", "")
        return F.coalesce(plain, text)

    settings = F.array(*[F.struct(F.lit(name).alias("setting"), value(path).alias("value")) for name, path in SETTINGS.items()])
    rows = leaderboard.join(run_configs.select("run_id", F.explode(settings).alias("s")), "run_id").select("run_id", "val_macro_f1", "s.*")
    # Values equal in exact arithmetic tie whatever the order of summation.
    best = F.min(F.struct((-F.round("val_macro_f1", 12)).alias("low"), "run_id", "val_macro_f1"))
    out = rows.groupBy("setting", "value").agg(F.count(F.lit(1)).alias("n_runs"), F.avg("val_macro_f1").alias("mean_f1"), best.alias("best"))
    return out.select("setting", "value", "n_runs", "mean_f1", F.col("best.val_macro_f1").alias("best_f1"), F.col("best.run_id").alias("best_run_id"))
