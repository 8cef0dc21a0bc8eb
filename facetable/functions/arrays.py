"""Column expressions over logit and probability arrays.

All are built-in higher-order functions evaluated in the JVM. Shared values such
as the row maximum are projected once, outside the lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(arr: Column) -> Column:
    return arr.cast("array<double>")


def has_nan(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.isnan(x))


def argmax(arr: Column) -> Column:
    """0-based index of the largest element; the lowest index wins a tie; null
    when any element is NaN (or the array is null or empty)."""
    return F.when(~has_nan(arr), (F.array_position(arr, F.array_max(arr)) - 1).cast("int"))


def top_k(arr: Column, k: int) -> Column:
    """Indices of the k largest elements, best first, ties by lower index; null with NaN."""
    pairs = F.transform(arr, lambda x, i: F.struct((-x.cast("double")).alias("nz"), i.alias("idx")))
    best = F.slice(F.array_sort(pairs), 1, k)
    return F.when(~has_nan(arr), F.transform(best, lambda s: s["idx"]))


def log_sum_exp(arr: Column, m: Column) -> Column:
    """ln(sum(exp(x))) given the row maximum m, without overflow."""
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def _with(value: Column, arr: Column, f) -> Column:
    """f(x, value) of every element, where `value` is computed once for the row: as the
    one element of an outer array it can't be moved into the inner function."""
    return F.get(F.transform(F.array(value), lambda v: F.transform(arr, lambda x: f(x, v))), F.lit(0))


def softmax(arr: Column, lse: Column) -> Column:
    """Probabilities exp(x - lse) given the row's log-sum-exp."""
    return _with(lse, arr, lambda x, v: F.exp(x - v))


def log_softmax(arr: Column, lse: Column) -> Column:
    return _with(lse, arr, lambda x, v: x - v)


def one_hot(label: Column, num_classes: int) -> Column:
    """Length-K indicator vector of doubles; null when the label is null."""
    return F.when(
        label.isNotNull(),
        F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda j: F.when(j == label, 1.0).otherwise(0.0)),
    )


def label_rank(arr: Column, label: Column) -> Column:
    """Number of classes ranked above the label: a larger logit, or an equal one at
    a lower index."""
    zl = F.element_at(arr, label + 1)
    return F.size(F.filter(arr, lambda x, i: (x > zl) | ((x == zl) & (i < label))))


def sum_squares(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x)
