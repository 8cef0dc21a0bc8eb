"""Writers: ordered CSV output and key-based merges into stored Parquet tables.

A stored table is split into key buckets, and every bucket keeps versions:
`<table>/_bucket=<b>/v=<n>/`. A merge rewrites only the buckets its new rows
touch: it reads the newest version of those buckets, unions the new rows,
re-applies the table's winner rule per key, and appends the next version of each
touched bucket in one write job. Readers take the newest version of every bucket.
A table that has had no rows yet keeps its columns in `<table>/empty/`.
A failed write leaves nothing visible (the commit protocol publishes files only on
success), and re-running a merge with the same rows gives the same table because
the winner rule is a total order.
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key buckets of a stored table; size them so that one bucket version is about a
# file's worth of data (large logs need more).
DEFAULT_BUCKETS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def bucket_versions(spark: SparkSession, table_path: str) -> dict[int, int]:
    """The newest version of each bucket of a stored table (a listing of at most
    buckets x versions folder names)."""
    _jvm, p, fs = _fs(spark, table_path)
    if not fs.exists(p):
        return {}
    out: dict[int, int] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("_bucket=")):
            continue
        b = int(name.split("=", 1)[1])
        for vs in fs.listStatus(st.getPath()):
            vname = vs.getPath().getName()
            if vs.isDirectory() and vname.startswith("v="):
                out[b] = max(out.get(b, -1), int(vname[2:]))
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    _jvm, p, fs = _fs(spark, path)
    return fs.exists(p)


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """The newest version number over all buckets, or None for no table."""
    v = bucket_versions(spark, table_path)
    return max(v.values()) if v else None


def _read_buckets(spark: SparkSession, table_path: str, chosen: dict[int, int]) -> DataFrame:
    paths = [f"{table_path}/_bucket={b}/v={v}" for b, v in sorted(chosen.items())]
    return spark.read.option("basePath", table_path).parquet(*paths).drop("v")


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = bucket_versions(spark, table_path)
    if v:
        return _read_buckets(spark, table_path, v).drop("_bucket")
    empty = f"{table_path}/empty"
    return spark.read.parquet(empty) if path_exists(spark, empty) else None


def merge_by_key(
    spark: SparkSession,
    new_rows: DataFrame,
    table_path: str,
    key: list[str],
    winners: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge `new_rows` into the stored table at `table_path`, rewriting only the
    key buckets they touch.

    `winners` maps any set of rows to one row per key; it must pick by a total
    order so that merging is idempotent and independent of arrival order.
    """

    def bucket_of(df: DataFrame):
        return F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets)).cast("int")

    current = bucket_versions(spark, table_path)
    # The new rows are read twice (touched buckets, then the merge): keep them.
    fresh = new_rows.withColumn("_bucket", bucket_of(new_rows)).persist(StorageLevel.MEMORY_AND_DISK)
    touched = sorted(r["_bucket"] for r in fresh.select("_bucket").distinct().collect())
    old = {b: current[b] for b in touched if b in current}
    rows = fresh.drop("_bucket")
    if old:
        stored = _read_buckets(spark, table_path, old).drop("_bucket")
        rows = stored.unionByName(rows.select(*stored.columns))
    merged = winners(rows)
    if not touched and not current:
        merged.write.mode("append").parquet(f"{table_path}/empty")
    nxt = F.lit(0)
    for b in touched:
        nxt = F.when(F.col("_bucket") == b, F.lit(current.get(b, -1) + 1)).otherwise(nxt)
    # Rows of a bucket lie together, so that each bucket is written by one task, not by all.
    out = merged.withColumn("_bucket", bucket_of(merged)).withColumn("v", nxt).repartition(len(touched) or 1, "_bucket")
    out.write.mode("append").partitionBy("_bucket", "v").parquet(table_path)
    fresh.unpersist()
    return read_current(spark, table_path)


def write_ordered_csv(df: DataFrame, path: str, order_col: str, columns: list[str], single_file: bool = False) -> None:
    """CSV with a header, rows in `order_col` order across the part files (a
    range-partitioned sort); one file only when asked, as it funnels the output
    through one task."""
    ordered = df.orderBy(order_col).select(*columns)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").option("header", True).csv(path)
