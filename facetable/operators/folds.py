"""Cross-validation of a linear head over people: folds, one training for all folds at
once, and the prediction of each sample by the head that never saw its person."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.functions.keyed import keyed_hex
from facetable.functions.labels import NUM_CLASSES
from facetable.operators import heads as HD
from facetable.operators.ranking import hash_rank
from facetable.session import ship_package


def person_folds(people: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Deal the people (path, stratum) of each stratum to folds 0 to `folds` - 1 in turn, in a
    random order. People without a stratum are dealt like one more stratum."""
    keyed = people.select("path", "stratum", keyed_hex(seed, "fold", F.col("path")).alias("_h"))
    ranked = hash_rank(keyed, ["stratum"], "_h", "path", "_r")
    return ranked.select(F.col("path").alias("profile"), (F.col("_r") % folds).cast("int").alias("fold"))


def _gradient_sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy gradients of all folds' heads (folds x classes x (dim + 1)) and the rows
    that each fold trains on, from one pass. A row counts as 0 for the head of its own fold."""
    folds, classes, width = weights.shape
    size = folds * classes * width

    def part(batches):
        sums, used = np.zeros((folds * classes, width)), np.zeros(folds)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = np.ones((n, width))
            x[:, :-1] = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(n, width - 1)
            label, fold = batch["label"].to_numpy(), batch["fold"].to_numpy()
            z = np.einsum("nd,fcd->nfc", x, weights, optimize=True)
            p = np.exp(z - z.max(axis=2, keepdims=True))
            p /= p.sum(axis=2, keepdims=True)
            p[np.arange(n), :, label] -= 1.0
            p[np.arange(n), fold] = 0.0
            sums += p.reshape(n, -1).T @ x
            used += n - np.bincount(fold, minlength=folds)
        values = np.concatenate([sums.ravel(), used])
        yield pa.RecordBatch.from_pydict({"idx": np.arange(len(values)), "value": values})

    total = HD._sum_partials(rows.mapInArrow(part, "idx long, value double"), size + folds)
    return total[:size].reshape(weights.shape), total[size:]


def fit_fold_heads(samples: DataFrame, folds: int = 5, steps: int = 20, rate: float = 0.1, num_classes: int = NUM_CLASSES) -> np.ndarray:
    """Train one head for each fold on the rows (vector, label, fold) of all other folds, with
    full-batch Adam steps on the cross-entropy. Returns folds x classes x (dim + 1) weights,
    the bias last. Every step reads the kept rows once, for all heads together."""
    ship_package(samples.sparkSession)
    rows, dim = HD.cached_vectors(samples.select("vector", "label", "fold"))
    weights = np.zeros((folds, num_classes, dim + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    try:
        for t in range(1, steps + 1) if dim else ():
            sums, used = _gradient_sums(rows, weights)
            gradient = sums / np.maximum(used, 1)[:, None, None]
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            weights = weights - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    finally:
        rows.unpersist()
    return weights


def predict_held_out(samples: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `pred`, the class with the largest logit of the head of the row's own fold."""
    ship_package(samples.sparkSession)
    folds, classes, width = weights.shape
    stacked = weights.reshape(folds * classes, width)
    scored = samples.withColumn("_all", HD.linear_logits("vector", stacked[:, :-1], stacked[:, -1]))
    own = F.slice("_all", F.col("fold") * classes + 1, classes)
    return scored.withColumn("pred", A.argmax(own)).drop("_all")
