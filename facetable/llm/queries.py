"""The registered queries over a folder of tables, each named `<table>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.llm import (
    byte_pairs,
    labelled,
    near_duplicates,
    neighbours,
    passages,
    periodic_runs,
    quality_rules,
    ranking_by_words,
    repeated_bytes,
    shards,
    templates,
    token_counts,
    token_files,
    toxicity,
)
from facetable.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of the folder that TOKENIZER_DIR names, if none is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole document and whether they exceed a context of `limit` tokens."""
    counted = token_counts.with_prefix_tokens(_table(spark, sf_dir, "documents"), read_vocabulary("piece_bpe_32k.model"))
    n_tokens = token_counts.total_tokens(F.col("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every whole document and the text they decode to, as digests."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.encode_texts(docs, read_vocabulary("byte_bpe_multi_50k.tiktoken"), packed=True)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, sf_dir: str, n_shards: int = 16) -> DataFrame:
    """Put all documents into shards by their ids, and say where each would go with one
    more shard."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.place_rows(docs, "doc_id", [1.0] * n_shards)
    grown = shards.rendezvous_shard(F.col("doc_id"), [1.0] * (n_shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def _scored(docs: DataFrame, score: F.Column, least: float) -> DataFrame:
    return docs.select(
        "doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str, per_class: int = 6000) -> DataFrame:
    """The chance that a document is of high quality, by rules learned from labels."""
    docs = _table(spark, sf_dir, "documents")
    sample = labelled.training_sample(docs, _table(spark, sf_dir, "labels"), "quality", per_class)
    model = quality_rules.fit_rules(sample)
    # The statistics are columns of their own, so that every rule reads computed values.
    stats = quality_rules.text_statistics(F.col("text"))
    measured = docs.select("doc_id", *[c.alias(n) for n, c in stats.items()])
    return _scored(measured, model.score({n: F.col(n) for n in stats}), 0.7)


def document_toxicity(spark: SparkSession, sf_dir: str, per_class: int = 6000) -> DataFrame:
    """The chance that a document is toxic, by clause patterns with learned weights."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels"), per_class)
    return _scored(toxicity.score_texts(docs.select("doc_id", "text"), model), F.col("toxicity"), 0.3)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier document also has
    are cut out, as counts and a digest."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    cut = passages.cut_repeated_passages(docs, rewrite_all=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), F.size("removed").alias("n_spans"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once all strings of 200 bytes that occur more than once are
    removed, as counts and a digest."""
    cut = repeated_bytes.cut_repeated_strings(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other names, numbers or units."""
    return templates.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """For each document its number of periodic runs, the longest one, and digests of all
    runs and of the text that is left when each run keeps only its first period."""
    found = periodic_runs.find_runs(docs).select("doc_id", "runs", "collapsed", F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")
    ))).alias("longest"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def token_sequences(spark: SparkSession, sf_dir: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files of equal-length sequences and report
    where each document lies in them, as read back from the files."""
    docs, folder = _table(spark, sf_dir, "documents"), work_dir(spark, "token-sequences")
    files = token_files.write_token_files(docs, folder, read_vocabulary("byte_bpe_50k.json"), end_id)
    return token_files.read_token_files(spark, files)


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    return ranking_by_words.search_texts(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
