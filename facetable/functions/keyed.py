"""Reproducible randomness from keyed hashes.

Every draw is a function of `md5('<seed>:<purpose>:<key>')`, so it does not depend
on partitioning, row order or retries, and SQL engines agree on it. The first
8 hex digits over 2**32 give a uniform number in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hex(seed, purpose: str, *keys) -> Column:
    """Lower-case md5 hex of '<seed>:<purpose>:<key1>:<key2>…'."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k if isinstance(k, Column) else F.lit(str(k)) for k in keys]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def hex_uniform(hex_col: Column, offset: int = 0) -> Column:
    """A uniform double in [0, 1) from 8 hex digits of a digest, starting at `offset`."""
    return F.conv(F.substring(hex_col, offset + 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_uniform(seed, purpose: str, *keys, offset: int = 0) -> Column:
    return hex_uniform(keyed_hex(seed, purpose, *keys), offset)


def keyed_int(seed, purpose: str, low: Column | int, high: Column | int, *keys, offset: int = 0) -> Column:
    """A uniform integer in [low, high] (inclusive)."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    u = keyed_uniform(seed, purpose, *keys, offset=offset)
    return (lo + F.floor(u * (hi - lo + 1))).cast("int")
