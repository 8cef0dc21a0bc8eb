"""Seeded draws that have no native expression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def _beta(hex_digest: pd.Series, alpha: pd.Series) -> pd.Series:
    return pd.Series(
        [float(np.random.default_rng(int(h[:16], 16)).beta(a, a)) for h, a in zip(hex_digest, alpha)]
    )


def beta_draw(hex_digest: Column, alpha: Column) -> Column:
    """A Beta(alpha, alpha) draw seeded by a row's keyed digest."""
    return _beta(hex_digest, alpha)
