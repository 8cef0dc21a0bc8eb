"""Column expressions over file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_SUFFIXES = ("jpg", "jpeg", "png")
# Folder trees of the dataset: originals and the two offline copy trees, with the
# variant name and file-name suffix of each.
TREES = {"train": "orig", "60HFRotatep45": "HRp45", "60HFRotaten45": "HRn45"}


def is_image(path: Column) -> Column:
    """The loader's image test: ends in jpg, jpeg or png (case-sensitive, no dot
    needed) and contains no resource-fork marker '._'."""
    ends = None
    for s in IMAGE_SUFFIXES:
        e = path.endswith(s)
        ends = e if ends is None else (ends | e)
    return ends & ~path.contains("._")


def strip_root(path: Column, root: str) -> Column:
    """Path relative to `root`, null when it is not under it."""
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30))


def segment(path: Column, i: int) -> Column:
    """The i-th '/'-separated segment (negative counts from the end)."""
    parts = F.split(path, "/", -1)
    if i >= 0:
        return F.get(parts, i)
    return F.when(F.size(parts) >= -i, F.element_at(parts, i))


def last_dot_stem(name: Column) -> Column:
    """The file name before its last '.'; the whole name when there is none."""
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def last_dot_ext(name: Column) -> Column:
    """The text after the last '.'; empty when there is none."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
