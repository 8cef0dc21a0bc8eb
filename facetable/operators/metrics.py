"""Metrics and losses over logged scores.

Scores carry `logits array<float>` (K class logits), a hard `label`, and on mixed
CutMix batches a partner `label_b` with own-label weight `lam`. Every metric is a
partial-plus-final aggregate grouped by `by` (by default run, epoch and phase):
row values are built from native array expressions and summed, so a hot run is
spread over all tasks before the small final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.functions.labels import NUM_CLASSES

GROUP = ["run_id", "epoch", "phase"]
EPS = 1e-7


def clean_scores(scores: DataFrame) -> DataFrame:
    """Labelled rows without NaN logits, exact repeats counted once.

    The NaN filter runs before the de-duplication, which is an aggregate on all
    columns: partial de-duplication happens before the shuffle.
    """
    return scores.where(F.col("label").isNotNull() & ~A.has_nan(F.col("logits"))).dropDuplicates()


def _at(arr: Column, idx: Column) -> Column:
    """arr[idx] (0-based), null when idx is null or out of range."""
    return F.when(idx >= 0, F.try_element_at(arr, idx + 1))


def row_features(scores: DataFrame) -> DataFrame:
    """Per-row logits in double, their max, log-sum-exp and argmax."""
    z = A.as_double(F.col("logits"))
    base = scores.select("*", z.alias("z")).select("*", F.array_max("z").alias("_m"))
    return base.select(
        "*",
        A.log_sum_exp(F.col("z"), F.col("_m")).alias("lse"),
        A.argmax(F.col("z")).alias("pred"),
    )


def accuracy(scores: DataFrame, by=GROUP) -> DataFrame:
    r = row_features(clean_scores(scores))
    return r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy")
    )


def confusion(rows: DataFrame, by=GROUP) -> DataFrame:
    """Counts per (group, label, pred) from rows that have `pred`."""
    return rows.groupBy(*by, "label", "pred").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(scores: DataFrame, by=GROUP) -> DataFrame:
    return confusion(row_features(clean_scores(scores)), by)


def per_class_from_confusion(conf: DataFrame, by=GROUP) -> DataFrame:
    """Support, tp, fp, fn, precision, recall and F1 per class present as a label
    or a prediction, from a confusion table (small: at most K*K rows per group)."""
    # Each cell counts once for its label class and once for its predicted class;
    # one explode keeps this a single pass over the confusion table.
    sides = F.array(
        F.struct(
            F.col("label").alias("class"), F.col("n").alias("_sup"),
            F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("_tp"),
            F.lit(0).cast("long").alias("_prd"),
        ),
        F.struct(
            F.col("pred").alias("class"), F.lit(0).cast("long").alias("_sup"), F.lit(0).cast("long").alias("_tp"),
            F.col("n").alias("_prd"),
        ),
    )
    per_side = conf.select(*by, F.explode(sides).alias("_s")).select(*by, "_s.*")
    sums = per_side.groupBy(*by, "class").agg(
        F.sum("_sup").cast("long").alias("support"), F.sum("_tp").cast("long").alias("tp"), F.sum("_prd").alias("_predicted")
    )
    tp, sup, prd = F.col("tp"), F.col("support"), F.col("_predicted")
    fp, fn = (prd - tp).cast("long"), (sup - tp).cast("long")
    return sums.select(
        *by,
        F.col("class").cast("int").alias("class"),
        "support",
        "tp",
        fp.alias("fp"),
        fn.alias("fn"),
        F.when(prd > 0, tp / prd).alias("precision"),
        F.when(sup > 0, tp / sup).alias("recall"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )


def per_class_f1(scores: DataFrame, by=GROUP) -> DataFrame:
    return per_class_from_confusion(confusion_matrix(scores, by), by)


def macro_from_confusion(conf: DataFrame, by=GROUP) -> DataFrame:
    pc = per_class_from_confusion(conf, by)
    return pc.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"), F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("f1").alias("macro_f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
    )


def macro_f1(scores: DataFrame, by=GROUP) -> DataFrame:
    """Unweighted mean F1 over the classes present as a label or a prediction."""
    return macro_from_confusion(confusion_matrix(scores, by), by).select(*by, "n", "n_classes", "macro_f1")


def top_k_accuracy(scores: DataFrame, ks=(1, 3, 5), by=GROUP) -> DataFrame:
    """Share of rows whose label ranks among the k best classes, one row per k."""
    r = clean_scores(scores).select(*by, A.label_rank(A.as_double(F.col("logits")), F.col("label")).alias("_rank"))
    agg = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum((F.col("_rank") < k).cast("long")).alias(f"_h{k}") for k in ks]
    )
    per_k = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_h{k}").alias("hits")) for k in ks])
    out = agg.select(*by, "n", F.explode(per_k).alias("_k")).select(
        *by, "n", F.col("_k.k").cast("int").alias("k"), (F.col("_k.hits") / F.col("n")).alias("accuracy")
    )
    return out.withColumn("error_pct", F.lit(100.0) * (F.lit(1.0) - F.col("accuracy")))


def ce_row(z: Column, lse: Column, label: Column) -> Column:
    """ln(sum(exp(z))) - z[label], computed from the row's log-sum-exp."""
    return lse - _at(z, label)


def cross_entropy(scores: DataFrame, by=GROUP) -> DataFrame:
    r = row_features(clean_scores(scores))
    return r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ce_row(F.col("z"), F.col("lse"), F.col("label"))).alias("cross_entropy")
    )


def mse_row(z: Column, label: Column, num_classes: int = NUM_CLASSES) -> Column:
    """Mean over K positions of (z_j - onehot(label)_j)^2, without building the one-hot."""
    zy = _at(z, label)
    return (A.sum_squares(z) + F.when(zy.isNotNull(), F.lit(1.0) - 2 * zy).otherwise(0.0)) / F.lit(float(num_classes))


def mse_loss(scores: DataFrame, num_classes: int = NUM_CLASSES, by=GROUP) -> DataFrame:
    r = clean_scores(scores).select(*by, A.as_double(F.col("logits")).alias("z"), "label")
    return r.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(mse_row(F.col("z"), F.col("label"), num_classes)).alias("mse"))


def soft_ce_row(z: Column, lse: Column, label: Column, label_b: Column, lam: Column, weights=None) -> Column:
    """-sum_j t_j w_j logsoftmax(z)_j / sum_j t_j w_j for the target
    t = lam*onehot(label) + (1-lam)*onehot(label_b) (or onehot(label) when unmixed).

    The target has at most two non-zero entries, so the sums reduce to them; no
    K-length arrays are built.
    """
    mixed = lam.isNotNull() & label_b.isNotNull()
    a = F.when(mixed, lam).otherwise(F.lit(1.0))
    b = F.when(mixed, F.lit(1.0) - lam).otherwise(F.lit(0.0))
    if weights is None:
        wy, wb = F.lit(1.0), F.lit(1.0)
    else:
        warr = F.array(*[F.lit(float(w)) for w in weights])
        wy, wb = _at(warr, label), F.coalesce(_at(warr, label_b), F.lit(0.0))
    lpy = _at(z, label) - lse
    lpb = F.coalesce(_at(z, label_b) - lse, F.lit(0.0))
    num = a * wy * lpy + F.when(b != 0, b * wb * lpb).otherwise(F.lit(0.0))
    den = a * wy + b * wb
    return F.when(den != 0, -num / den)


def soft_cross_entropy(scores: DataFrame, weights=None, reduction: str = "mean", by=GROUP) -> DataFrame:
    if reduction not in ("mean", "sum"):
        raise ValueError("reduction must be 'mean' or 'sum'")
    r = row_features(clean_scores(scores))
    row = soft_ce_row(F.col("z"), F.col("lse"), F.col("label"), F.col("label_b"), F.col("lam"), weights)
    red = F.avg(row) if reduction == "mean" else F.sum(row)
    return r.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), red.alias("soft_cross_entropy"))


def probabilities(z: Column, lse: Column) -> Column:
    return A.softmax(z, lse)


def soft_f1_loss(scores: DataFrame, num_classes: int = NUM_CLASSES, eps: float = EPS, by=GROUP) -> DataFrame:
    return group_report(row_features(clean_scores(scores)), by, num_classes, eps).select(*by, "n", F.col("soft_f1").alias("soft_f1_loss"))


def group_report(rows: DataFrame, by, num_classes: int = NUM_CLASSES, eps: float = EPS, extra=None) -> DataFrame:
    """n, accuracy, macro F1, and the three configurable losses (soft F1,
    cross-entropy, MSE) per group; `extra` adds user aggregates {name: Column} over
    the same rows (columns label, pred, z, lse and p).

    Rows are first summed per group and label, so that each row adds to some forty
    sums. The few rows left are turned into one per class: its probability and
    prediction totals come from all labels, its hits from its own. A label outside
    0..K-1 is a class like any other for F1, and has no soft F1.
    """
    extra = extra or {}
    r = rows.select(*by, "label", "pred", "z", "lse", probabilities(F.col("z"), F.col("lse")).alias("p"))
    losses = {"ce": ce_row(F.col("z"), F.col("lse"), F.col("label")), "mse": mse_row(F.col("z"), F.col("label"), num_classes)}
    classes = range(num_classes)
    per_label = r.groupBy(*by, "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("pred") == F.col("label")).cast("long")).alias("hits"),
        F.sum(_at(F.col("p"), F.col("label"))).alias("own"),
        *[f(c).alias(f"{name}_{kind}") for name, c in losses.items() for kind, f in (("sum", F.sum), ("n", F.count))],
        *[F.sum(F.try_element_at("p", F.lit(c + 1))).alias(f"p{c}") for c in classes],
        *[F.sum((F.col("pred") == c).cast("long")).alias(f"predicted{c}") for c in classes],
    )
    own = ["n", "hits", "own", "ce_sum", "ce_n", "mse_sum", "mse_n"]
    none = {c: F.lit(None).cast(per_label.schema[c].dataType).alias(c) for c in own}
    sides = [
        F.struct(F.lit(c).alias("class"), F.col(f"p{c}").alias("p"), F.col(f"predicted{c}").alias("predicted"), *none.values())
        for c in classes
    ]
    zero = [F.lit(0.0).alias("p"), F.lit(0).cast("long").alias("predicted")]
    sides.append(F.struct(F.col("label").cast("int").alias("class"), *zero, *own))
    per_class = per_label.select(*by, F.explode(F.array(*sides)).alias("s")).select(*by, "s.*").groupBy(*by, "class").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("p", "predicted", *own)]
    )
    seen = F.col("n") + F.col("predicted")
    precision, recall = F.col("own") / (F.col("p") + F.lit(eps)), F.col("own") / (F.col("n") + F.lit(eps))
    soft = F.lit(2.0) * precision * recall / (precision + recall + F.lit(eps))
    soft = F.least(F.greatest(soft, F.lit(eps)), F.lit(1.0 - eps))
    f1 = per_class.select(
        "*", F.when(seen > 0, 2 * F.col("hits") / seen).alias("f1"), F.when(F.col("class").between(0, num_classes - 1), soft).alias("soft")
    )
    out = f1.groupBy(*by).agg(
        F.sum("n").cast("long").alias("n"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in losses],
        (F.lit(1.0) - F.sum("soft") / F.lit(float(num_classes))).alias("soft_f1"),
        F.avg("f1").alias("macro_f1"),
        F.count("f1").cast("int").alias("n_classes"),
    )
    if extra:
        more = r.groupBy(*by).agg(*[c.alias(name) for name, c in extra.items()])
        out = out.join(more, by)
    return out


def choose_loss(loss_name: Column) -> Column:
    """The configured loss column for a config 'loss' name; null for other names."""
    return (
        F.when(loss_name == "F1_loss", F.col("soft_f1"))
        .when(loss_name == "CE_loss", F.col("ce"))
        .when(loss_name == "MSE", F.col("mse"))
    )


def evaluate_run(scores: DataFrame, configs: DataFrame, by=GROUP, num_classes: int = NUM_CLASSES,
                 extra=None) -> DataFrame:
    """Per run, epoch and phase: n, the run's configured loss, accuracy and macro F1,
    and user aggregates `extra` ({name: Column} over rows with label, pred, z, lse
    and p), all in one pass over the de-duplicated scores.

    `configs` is the parsed run configuration table (one row per run); it is
    joined after aggregation, when both sides have one row per run or group.
    """
    extra = extra or {}
    rep = group_report(row_features(clean_scores(scores)), by, num_classes, extra=extra)
    cfg = configs.select("run_id", F.col("loss").alias("_loss_name"))
    out = rep.join(cfg, "run_id", "left")
    return out.select(*by, "n", choose_loss(F.col("_loss_name")).alias("loss"), "accuracy", "macro_f1", *extra)


def per_batch_epoch_metrics(scores: DataFrame, by=GROUP) -> DataFrame:
    """Unweighted means over batches of per-batch accuracy and macro F1."""
    batch = [*by, "batch_id"]
    per_batch = macro_from_confusion(confusion_matrix(scores, batch), batch)
    return per_batch.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("accuracy").alias("mean_accuracy"), F.avg("macro_f1").alias("mean_macro_f1")
    )


def run_leaderboard(evaluated: DataFrame, configs: DataFrame) -> DataFrame:
    """Runs ranked by their best validation macro F1 (earliest epoch on ties).

    One row per run after aggregation, so the rank window covers a run list.
    """
    from pyspark.sql import Window

    v = evaluated.where(F.col("phase") == "valid")
    # Scores are compared at 12 decimals, so values equal in exact arithmetic tie
    # whatever the order of floating-point summation.
    key = F.round(F.col("macro_f1"), 12)
    best = v.groupBy("run_id").agg(
        F.min(F.struct((-key).alias("_neg"), F.col("epoch"), "accuracy", "loss", "macro_f1")).alias("_b")
    )
    b = best.select(
        "run_id", F.col("_b.epoch").alias("best_epoch"), F.col("_b.macro_f1").alias("val_macro_f1"),
        F.col("_b.accuracy").alias("val_accuracy"), F.col("_b.loss").alias("val_loss"),
    )
    named = b.join(configs.select("run_id", "name"), "run_id", "left")
    w = Window.partitionBy(F.lit(1)).orderBy(F.round(F.col("val_macro_f1"), 12).desc(), F.col("run_id"))
    return named.select(
        "run_id", "name", F.col("best_epoch").cast("int").alias("best_epoch"), "val_macro_f1", "val_accuracy",
        "val_loss", F.row_number().over(w).cast("int").alias("rank"),
    )


def cutmix_train_rows(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """'train' rows of runs configured with CutMix, without NaN logits and with exact
    repeats counted once. Rows without a label are kept."""
    runs = configs.where(F.coalesce(F.col("cutmix"), F.lit(False))).select("run_id")
    rows = scores.where((F.col("phase") == "train") & ~A.has_nan(F.col("logits"))).dropDuplicates()
    return rows.join(runs, "run_id", "left_semi")


def mixed_loss(scores: DataFrame, configs: DataFrame, num_classes: int = NUM_CLASSES, eps: float = EPS) -> DataFrame:
    """Per CutMix batch: lam * L(label) + (1 - lam) * L(label_b) with the run's
    configured loss over the rows that have that label; L(label) on unmixed batches.
    `n` counts all rows of the batch."""
    by = ["run_id", "epoch", "batch_id"]
    rows = row_features(cutmix_train_rows(scores, configs))
    batches = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.max("lam").alias("lam"))
    sides = F.array(F.struct(F.lit("own").alias("side"), "label"), F.struct(F.lit("partner").alias("side"), F.col("label_b").alias("label")))
    sided = rows.select(*by, "pred", "z", "lse", F.explode(sides).alias("s")).select(*by, "pred", "z", "lse", "s.*")
    report = group_report(sided.where(F.col("label").isNotNull()), [*by, "side"], num_classes, eps)
    report = report.join(configs.select("run_id", F.col("loss").alias("_loss_name")), "run_id", "left")
    loss = choose_loss(F.col("_loss_name"))
    losses = report.groupBy(*by).agg(
        F.max(F.when(F.col("side") == "own", loss)).alias("own"), F.max(F.when(F.col("side") == "partner", loss)).alias("partner")
    )
    lam = F.col("lam")
    mixed = F.when(lam.isNotNull(), lam * F.col("own") + (F.lit(1.0) - lam) * F.col("partner")).otherwise(F.col("own"))
    return batches.join(losses, by, "left").select(*by, "n", "lam", mixed.alias("mixed_loss"))


def mixed_accuracy(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """Accuracy crediting both labels by their weights on CutMix training rows; a
    missing label earns no credit."""
    rows = row_features(cutmix_train_rows(scores, configs))
    hit = lambda label: F.coalesce((F.col("pred") == F.col(label)).cast("double"), F.lit(0.0))
    lam = F.col("lam")
    credit = F.when(lam.isNotNull(), lam * hit("label") + (F.lit(1.0) - lam) * hit("label_b")).otherwise(hit("label"))
    return rows.groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("n"), F.avg(credit).alias("mixed_accuracy"))


# ---------------------------------------------------------------- per-row outputs


def predict_class(scores: DataFrame) -> DataFrame:
    return scores.select("run_id", "epoch", "phase", "sample_id", A.argmax(F.col("logits")).alias("pred"))


def top_k_classes(scores: DataFrame, k: int = 3) -> DataFrame:
    return scores.select("run_id", "epoch", "phase", "sample_id", A.top_k(F.col("logits"), k).alias("top_k"))


def one_hot_labels(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    return scores.select("run_id", "epoch", "phase", "sample_id", A.one_hot(F.col("label"), num_classes).alias("target"))


def softmax_probs(scores: DataFrame, log: bool = False) -> DataFrame:
    """Probabilities (or log-probabilities) per row; null with a NaN logit."""
    z = A.as_double(F.col("logits"))
    base = scores.select("run_id", "epoch", "phase", "sample_id", z.alias("z")).select(
        "*", F.array_max("z").alias("_m")
    ).select("*", A.log_sum_exp(F.col("z"), F.col("_m")).alias("_lse"))
    probs = A.log_softmax(F.col("z"), F.col("_lse")) if log else probabilities(F.col("z"), F.col("_lse"))
    return base.select("run_id", "epoch", "phase", "sample_id", F.when(~A.has_nan(F.col("z")), probs).alias("probs"))


def prediction_log(scores: DataFrame) -> DataFrame:
    """Predicted and true class of every logged training row (exact repeats once)."""
    rows = scores.where(F.col("phase") == "train").dropDuplicates()
    return rows.select("run_id", "epoch", "sample_id", A.argmax(F.col("logits")).alias("ans"), "label")


def split_leakage_check(scores: DataFrame) -> DataFrame:
    """Per run: people seen in training, in validation, in both, and validation
    samples that are not originals. Distinct (run, phase, person) rows are reduced
    first, so the per-run step sees one row per person."""
    s = scores.where(F.col("phase").isin("train", "valid"))
    person = F.try_element_at(F.split(F.col("sample_id"), "/"), F.lit(-2))
    pp = s.select("run_id", "phase", person.alias("person")).distinct()
    per_person = pp.groupBy("run_id", "person").agg(
        F.max((F.col("phase") == "train").cast("int")).alias("_t"), F.max((F.col("phase") == "valid").cast("int")).alias("_v")
    )
    people = per_person.groupBy("run_id").agg(
        F.sum("_t").cast("long").alias("n_train_people"),
        F.sum("_v").cast("long").alias("n_valid_people"),
        F.sum(F.col("_t") * F.col("_v")).cast("long").alias("n_shared"),
    )
    copies = (
        s.where((F.col("phase") == "valid") & ~F.col("sample_id").startswith("train/images/"))
        .select("run_id", "sample_id").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_valid_copies"))
    )
    return people.join(copies, "run_id", "left").select(
        "run_id", "n_train_people", "n_valid_people", "n_shared",
        F.coalesce(F.col("n_valid_copies"), F.lit(0)).cast("long").alias("n_valid_copies"),
    )
