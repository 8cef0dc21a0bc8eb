"""From raw documents to training tokens, in stages that each work on all that the one
before has kept.

Every stage takes (spark, docs, folder) and returns a DataFrame: the columns of `docs` with
fewer rows or shorter texts, and from the last stage also the token ids. `run` applies all
stages to the folder's `documents` and writes each result to the session's shared folder,
where the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.llm import byte_pairs, near_duplicates, passages, templates, toxicity
from facetable.llm.queries import read_vocabulary
from facetable.llm.texts import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are toxic with a chance of 0.3 or more, by a model learned
    from the folder's `labels`. Documents without text stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_texts(docs, model, score="chance of toxicity").where(F.col("chance of toxicity") < 0.3).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.
    Documents without words stay. Of rows with the same id and text one stays; rows that share
    an id but differ stay or go together."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.where(~F.col("class_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.limit(1).count():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id also has. A
    document that repeats others throughout keeps its row with an empty text."""
    cut = passages.cut_repeated_passages(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain an item of the folder's `benchmark`, also in other
    words for its names, numbers and units."""
    leaks = templates.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and the bytes that they decode to."""
    return byte_pairs.encode_texts(docs, read_vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents that all stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
