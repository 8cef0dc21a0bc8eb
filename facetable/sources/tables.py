"""Readers for the dataset tables and raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The dataset root that listing paths start with, and the same root as the image
# reader writes it.
DATA_ROOT = "file:/mnt/face_mask/input/"


def image_root(root: str) -> str:
    """The image reader writes `file:///…` where the file lister writes `file:/…`."""
    return root.replace("file:/", "file:///", 1) if root.startswith("file:/") and not root.startswith("file:///") else root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """The training profile CSV: one row per person, ids kept as strings (leading
    zeros matter), a non-numeric age read as null. Other columns are dropped."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = {c.lower(): c for c in raw.columns}

    def col(name: str):
        return F.col(f"`{cols[name]}`") if name in cols else F.lit(None).cast("string")

    return raw.select(
        col("id").alias("id"),
        col("gender").alias("gender"),
        col("race").alias("race"),
        col("age").try_cast("int").alias("age"),
        col("path").alias("path"),
    )


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The evaluation CSV with `row_idx`, its line position.

    Splits of a file are numbered in order, so the order of `_metadata` file name and
    `monotonically_increasing_id` is the line order. The rank is
    computed over (file, id) pairs, which Spark sorts in a distributed way.
    """
    raw = (
        spark.read.option("header", True).option("inferSchema", False)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_mid"))
    )
    from facetable.operators.ranking import dense_rank_by

    ranked = dense_rank_by(raw, [], ["_file", "_mid"], rank_col="row_idx")
    out = ranked.drop("_file", "_mid")
    if "ans" in out.columns:
        out = out.withColumn("ans", F.expr("try_cast(ans as int)"))
    return out


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under `root`, recursively, as (path, modificationTime, length).

    The `binaryFile` source is asked for metadata only; file contents are never
    read because `content` is pruned.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "modificationTime", "length")


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images under `root` as the flat image table (origin, height,
    width, nChannels, mode, data). Undecodable files keep a row with -1 sizes."""
    img = (
        spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", "true")
        .load(root)
    )
    return img.select("image.origin", "image.height", "image.width", "image.nChannels", "image.mode", "image.data")
