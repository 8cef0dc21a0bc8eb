"""Weighted rendezvous sharding.

Every shard gets a score for every key, drawn from a hash of both, and the key goes to
the shard with the best one. Scores don't depend on the other shards, so one more shard
only takes keys for itself, and a change of one weight only moves keys from or to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.operators.ranking import bucketed_rank


def _arrival(key: Column, shard: int, weight: float) -> Column:
    """An exponential time with rate `weight`: the first shard to arrive gets the key."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0 on: shard i gets a share of the keys in proportion to
    `weights[i]`. Null keys share one shard; a weight of 0 closes a shard."""
    arrivals = [F.struct(_arrival(key, i, w).alias("at"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    if not arrivals:
        raise ValueError("at least one shard needs a positive weight")
    return (F.least(*arrivals) if len(arrivals) > 1 else arrivals[0])["shard"]


def place_rows(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add the shard of each row and its slot, which counts the rows of a shard from 0
    without gaps. Repeated rows get slots of their own; an empty table stays empty.
    Columns of `df` named like an added column are replaced."""
    placed = df.drop(*[c for c in (shard, slot) if c != key]).withColumn(shard, rendezvous_shard(F.col(key), weights))
    part = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(256))
    return bucketed_rank(placed, [shard], [part], [key], slot)
