"""Exact global ranks without funnelling a partition's rows into one task.

A window ordered over a whole group sends the group to one task. Instead rows are
bucketed on a prefix of the sort key, bucket sizes are counted (a partial
aggregate), running offsets are computed over that small count table, and each
row's rank is its bucket's offset plus its row number inside the bucket. Buckets
of an md5 prefix are balanced whatever the data, so no task holds a hot group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def bucketed_rank(
    df: DataFrame,
    partition_cols: list[str],
    bucket_cols: list[Column],
    order_cols: list[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 0-based rank within `partition_cols` in `order_cols` order.

    `bucket_cols` must be a prefix of the ordering: every row of an earlier bucket
    sorts before every row of a later one. The offsets table has one row per
    (partition value, bucket) and is broadcast; callers keep it bounded (a few
    strata or epochs times a fixed number of hash buckets).
    """
    bnames = [f"_bk{i}" for i in range(len(bucket_cols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, bnames)])
    counts = keyed.groupBy(*partition_cols, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_cols, *bnames, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in partition_cols + bnames], "_off")
    cond = reduce(
        lambda a, b: a & b,
        [keyed[c].eqNullSafe(offsets[f"_o{c}"]) for c in partition_cols + bnames],
    )
    joined = keyed.join(F.broadcast(offsets), cond, "inner").drop(*[f"_o{c}" for c in partition_cols + bnames])
    w2 = Window.partitionBy(*partition_cols, *bnames).orderBy(*order_cols)
    return joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(w2) - 1).cast("long")).drop("_off", *bnames)


def hash_rank(
    df: DataFrame,
    partition_cols: list[str],
    hex_col: str,
    tie_col: str,
    rank_col: str = "rank",
    digits: int = 3,
) -> DataFrame:
    """Rank by (md5 hex, tie key) within partitions, bucketing on `digits` hex digits
    (16**digits buckets per partition value)."""
    return bucketed_rank(df, partition_cols, [F.substring(F.col(hex_col), 1, digits)], [hex_col, tie_col], rank_col)


def dense_rank_by(df: DataFrame, partition_cols: list[str], order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Rank rows in file order: bucket by (file, Spark partition of the id)."""
    file_col, id_col = order_cols
    return bucketed_rank(
        df, partition_cols, [F.col(file_col), F.shiftright(F.col(id_col), 33)], order_cols, rank_col
    )
