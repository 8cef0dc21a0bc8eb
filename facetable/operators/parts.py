"""Separate heads for the parts of a label (mask, gender, age band), their combined answer,
and one head for all classes to compare with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.functions import arrays as A
from facetable.functions.labels import NUM_CLASSES
from facetable.operators import heads as HD
from facetable.session import ship_package

# The number of classes of each head.
PARTS = {"mask": 3, "gender": 2, "age_band": 3, "single_pred": NUM_CLASSES}


def part_labels(label: Column) -> dict[str, Column]:
    """What each head has to answer for a label."""
    mask, gender = F.floor(label / 6), F.floor(label % 6 / 3)
    return {"mask": mask.cast("int"), "gender": gender.cast("int"), "age_band": label % 3, "single_pred": label}


def fit_part_heads(samples: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """One cross-entropy head for each part, trained on the 'train' rows with that part alone
    as the label."""
    return {
        name: HD.fit_head_cross_entropy(samples.withColumn("label", part), num_classes=PARTS[name])
        for name, part in part_labels(F.col("label")).items()
    }


def answer_parts(samples: DataFrame, heads: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Add each head's answer, and `pred`, the class that the answers for mask, gender and age
    band make together. Vectors are sent to Python once for all heads."""
    ship_package(samples.sparkSession)
    weights, biases = (np.concatenate([heads[name][i] for name in PARTS]) for i in (0, 1))
    rows = HD.checked_vectors(samples, weights.shape[1])
    rows = rows.withColumn("_all", HD.linear_logits("vector", weights, biases))
    starts = np.cumsum([0, *PARTS.values()])
    answers = {name: A.argmax(F.slice("_all", int(start) + 1, size)) for (name, size), start in zip(PARTS.items(), starts)}
    pred = F.col("mask") * 6 + F.col("gender") * 3 + F.col("age_band")
    return rows.withColumns(answers).withColumn("pred", pred).drop("_all")


def part_accuracy(answered: DataFrame) -> DataFrame:
    """The share of right answers of each head and of the combined class, in one row."""
    wanted = part_labels(F.col("label")) | {"pred": F.col("label")}
    return answered.agg(*[F.avg((F.col(name) == want).cast("double")).alias(name) for name, want in wanted.items()])
