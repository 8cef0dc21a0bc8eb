"""Bounded labelled samples for fitting, and the share of rows that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of all, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most `per_class` labelled documents of each class, none held out, in a
    fixed pseudo-random choice, as (doc_id, text, label, weight). `weight` restores the
    classes' shares. The chosen ids are few by construction, so they are broadcast and
    the documents aren't shuffled."""
    usable = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0) & ~held_out(F.col("doc_id"))
    )
    sizes = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for value, n in sorted(sizes.items()):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(max(1.0, n / per_class)))
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        chosen = usable.withColumn("weight", F.lit(1.0))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
