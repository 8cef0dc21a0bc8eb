"""How the dataset grows: one small summary for each day and class, from which reports are
made without the files of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetable.operators.dataset import labelled_files
from facetable.sources.tables import DATA_ROOT

SECONDS_A_DAY = 86_400
# A sketch counts up to 2**14 people exactly; beyond that, estimates are within about 1%.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "day date, label int, n_new bigint, people binary"


def daily_summary(image_files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """The labelled files of each UTC day and class, and a sketch of their people."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modificationTime") / SECONDS_A_DAY).cast("int"))
    files = labelled_files(image_files.withColumn("day", day), root, keep=("day",))
    return files.groupBy("day", "label").agg(
        F.count(F.lit(1)).alias("n_new"), F.theta_sketch_agg("profile", SKETCH_BITS).alias("people")
    )


def growth_report(summary: DataFrame) -> DataFrame:
    """New files, files so far and people so far of each day and class. Sketches are merged
    in the order of days; a person seen on several days counts once."""
    so_far = Window.partitionBy("label").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summary.select(
        "day", "label", "n_new",
        F.sum("n_new").over(so_far).alias("n_images"),
        F.theta_sketch_estimate(F.theta_union_agg("people", SKETCH_BITS).over(so_far)).alias("n_people_approx"),
    )
