"""Column expressions for the label space.

label = mask_code * 6 + gender_code * 3 + age_band, with mask 0 worn, 1
`incorrect*`, 2 `normal*`; gender 0 for exactly 'male', else 1; and age bands cut
at 26 and 58, a cut belonging to the upper band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven photo stems of a person, in their fixed order.
STEMS = ["incorrect_mask", "mask1", "mask2", "mask3", "mask4", "mask5", "normal"]
# Age cuts of the label bands, and the age step of the split strata.
LABEL_AGE_CUTS = (26, 58)
STRATUM_AGE_STEP = 30
NUM_CLASSES = 18

_DIGITS = r"^[0-9]+$"


def folder_fields(folder: Column) -> Column:
    """The '_'-separated fields of a person folder name."""
    return F.split(folder, "_", -1)


def folder_ok(folder: Column) -> Column:
    """A folder parses when it has exactly four fields and an all-digit fourth."""
    parts = folder_fields(folder)
    return F.coalesce((F.size(parts) == 4) & F.get(parts, 3).rlike(_DIGITS), F.lit(False))


def folder_field(folder: Column, i: int) -> Column:
    """Field i (0-based) of a parseable folder name, else null."""
    return F.when(folder_ok(folder), F.get(folder_fields(folder), i))


def folder_age(folder: Column) -> Column:
    return F.when(folder_ok(folder), F.get(folder_fields(folder), 3).try_cast("int"))


def gender_code(gender: Column) -> Column:
    """Label gender code: 0 for exactly 'male', 1 for anything else."""
    return F.when(gender == F.lit("male"), 0).otherwise(1).cast("int")


def strict_gender_code(gender: Column) -> Column:
    """Stratum gender code: 0 'male', 1 'female', null otherwise (case and spaces matter)."""
    return F.when(gender == "male", 0).when(gender == "female", 1).cast("int")


def age_band(age: Column, cuts=LABEL_AGE_CUTS) -> Column:
    """Number of cuts at or below the age."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + (age >= F.lit(c)).cast("int")
    return expr.cast("int")


def mask_code(stem: Column) -> Column:
    return F.when(stem.startswith("normal"), 2).when(stem.startswith("incorrect"), 1).otherwise(0).cast("int")


def class_label(mask: Column, gender: Column, band: Column) -> Column:
    return (mask * 6 + gender * 3 + band).cast("int")


def stratum(gender: Column, age: Column, step: int = STRATUM_AGE_STEP) -> Column:
    """gender_code * 3 + floor(age / step); null when either is unknown."""
    return (strict_gender_code(gender) * 3 + F.floor(age / F.lit(float(step)))).cast("int")
