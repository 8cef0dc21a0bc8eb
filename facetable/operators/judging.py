"""Judging logged scores by other standards than the training labels: the competition's
age bands, and how well the mask states are told apart at any threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.functions import labels as L
from facetable.functions.paths import segment
from facetable.operators import metrics as M

# The competition cuts ages at 30 and 60; training labels cut at 26 and 58.
COMPETITION_AGE_CUTS = (30, 60)
# Classes of one mask state lie together, six each.
MASK_STATES = 3
CLASSES_PER_STATE = L.NUM_CLASSES // MASK_STATES
# Slices of the log-odds scale by which scores are ranked.
SLICES_PER_UNIT = 16


def judged_scores(scores: DataFrame) -> DataFrame:
    """Rows with one of the classes as label and only numbers as logits, exact repeats
    counted once."""
    complete = ~F.exists("logits", lambda x: x.isNull() | F.isnan(x))
    return scores.where(F.col("label").between(0, L.NUM_CLASSES - 1) & complete).dropDuplicates()


def competition_score(scores: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of each run's validation epochs, with the age band of each label
    replaced by the competition's band of the person's age, and macro F1 by the label itself.

    Rows whose person folder has no age are left out. Scores are reduced to counts of
    (label, target, prediction) first; everything after works on those few rows."""
    by = ["run_id", "epoch"]
    folder = segment(F.col("sample_id"), -2)
    # As a double, so that no number of digits is too long.
    age = F.get(L.folder_fields(folder), 3).try_cast("double")
    rows = judged_scores(scores.where("phase = 'valid'")).where(L.folder_ok(folder)).select(
        *by, "label",
        (F.col("label") - F.col("label") % 3 + L.age_band(age, COMPETITION_AGE_CUTS)).alias("target"),
        A.argmax(F.col("logits")).alias("pred"),
    )
    cells = rows.groupBy(*by, "label", "target", "pred").agg(F.count(F.lit(1)).alias("n"))
    moved = F.when(F.col("label") != F.col("target"), F.col("n")).otherwise(0)
    totals = cells.groupBy(*by).agg(F.sum("n").alias("n"), F.sum(moved).alias("n_moved"))
    judges = F.array(*[F.struct(F.lit(c).alias("judge"), F.col(c).cast("int").alias("label")) for c in ("target", "label")])
    judged = cells.select(*by, "pred", "n", F.explode(judges).alias("j")).select(*by, "pred", "n", "j.*")
    counts = judged.groupBy(*by, "judge", "label", "pred").agg(F.sum("n").alias("n"))
    macro = M.macro_from_confusion(counts, [*by, "judge"])
    of = lambda judge, value: F.max(F.when(F.col("judge") == judge, F.col(value)))
    quality = macro.groupBy(*by).agg(
        of("target", "accuracy").alias("accuracy"), of("target", "macro_f1").alias("macro_f1"), of("label", "macro_f1").alias("label_f1")
    )
    return totals.join(quality, by).select(*by, "n", "n_moved", "accuracy", "macro_f1", "label_f1")


def _score_slice(score: Column) -> Column:
    """A slice number that never falls when the score rises. Log-odds spread the scores near
    0 and 1, where most lie, over many slices."""
    odds = score / F.greatest(F.lit(1.0) - score, F.lit(1e-17))
    return F.coalesce(F.floor(F.log(F.greatest(odds, F.lit(1e-300))) * SLICES_PER_UNIT), F.lit(0)).cast("int")


def mask_detection_auc(scores: DataFrame) -> DataFrame:
    """The area under the ROC curve of each mask state against the other two, for each run,
    epoch and phase: the share of pairs of a row inside and a row outside the state in which
    the former has the higher probability, ties counting half.

    Pairs are counted by rank. Equal scores are reduced to one row, ranks are taken within
    slices of the score scale, and slices are put together in a last step over a few thousand
    rows a group, so no task sorts all rows of a large run."""
    by = ["run_id", "epoch", "phase"]
    rows = M.row_features(judged_scores(scores)).select(
        *by, F.floor(F.col("label") / CLASSES_PER_STATE).cast("int").alias("own"), A.softmax(F.col("z"), F.col("lse")).alias("p")
    )
    total = lambda s: F.aggregate(F.slice("p", s * CLASSES_PER_STATE + 1, CLASSES_PER_STATE), F.lit(0.0), lambda a, x: a + x)
    states = F.array(*[F.struct(F.lit(s).alias("state"), total(s).alias("score")) for s in range(MASK_STATES)])
    scored = rows.select(*by, "own", F.explode(states).alias("s")).select(*by, "own", "s.*")
    inside = F.col("own") == F.col("state")
    distinct = scored.groupBy(*by, "state", "score").agg(F.count_if(inside).alias("n_in"), F.count_if(~inside).alias("n_out"))
    return _area(distinct.withColumn("slice", _score_slice(F.col("score"))), [*by, "state"])


def _area(counts: DataFrame, by: list[str]) -> DataFrame:
    """The area from the rows inside and outside at each distinct score. Pairs are summed as
    doubles, because their number may pass the range of whole numbers."""

    def outside_below(keys: list[str], order: str) -> Column:
        lower = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n_out").over(lower), F.lit(0))

    sizes = [F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")]
    n_in, n_out = F.col("n_in").cast("double"), F.col("n_out")
    ranked = counts.withColumn("below", outside_below([*by, "slice"], "score"))
    slices = ranked.groupBy(*by, "slice").agg(F.sum(n_in * (F.col("below") + n_out / 2)).alias("won"), *sizes)
    slices = slices.withColumn("below", outside_below(by, "slice"))
    whole = slices.groupBy(*by).agg(F.sum(F.col("won") + n_in * F.col("below")).alias("won"), *sizes)
    return whole.select(*by, "n_in", "n_out", F.when((n_in > 0) & (n_out > 0), F.col("won") / (n_in * n_out)).alias("auc"))
