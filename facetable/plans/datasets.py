"""Dataset jobs: each reads the tables of a dataset folder and returns the job's
DataFrame. Writers of the jobs' outputs take an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.operators import dataset as D
from facetable.operators import splits as S
from facetable.session import materialize
from facetable.sources.tables import DATA_ROOT, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def filter_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.filter_images(_t(spark, data_dir, "image_files"))


def parse_paths(spark: SparkSession, data_dir: str, on_error: str = "null") -> DataFrame:
    return D.parse_paths(filter_images(spark, data_dir), on_error)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.encode_labels(parse_paths(spark, data_dir))


def parse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_profiles(_t(spark, data_dir, "profiles"))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.age_bands(parse_profiles(spark, data_dir))


def profile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.profile_strata(_t(spark, data_dir, "profiles"))


def select_minority(spark: SparkSession, data_dir: str, min_age: int = 60) -> DataFrame:
    return D.select_minority(parse_profiles(spark, data_dir), min_age)


def variant_paths(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return D.variant_paths(_t(spark, data_dir, "image_files"), select_minority(spark, data_dir), root)


def expected_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.expected_images(_t(spark, data_dir, "profiles"))


def resolve_images(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return D.resolve_images(expected_images(spark, data_dir), _t(spark, data_dir, "image_files"), root)


def missing_images_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.missing_images_report(resolve_images(spark, data_dir))


def images_for_profiles(spark: SparkSession, data_dir: str, tree: str = "train", root: str = DATA_ROOT) -> DataFrame:
    return D.images_for_profiles(_t(spark, data_dir, "image_files"), _t(spark, data_dir, "profiles"), tree, root)


def labelled_files(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return D.labelled_files(_t(spark, data_dir, "image_files"), root)


def labelled_quarantine(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return D.labelled_quarantine(_t(spark, data_dir, "image_files"), root)


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ingest_profiles(_t(spark, data_dir, "profiles"))


def profile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows kept out of the clean table: unparseable folder names and
    folders with conflicting rows."""
    return D.profile_quarantine(_t(spark, data_dir, "profiles"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.label_conflicts(_t(spark, data_dir, "profiles"))


def oversample_plan(spark: SparkSession, data_dir: str, min_age: int = 60, seed: int = 0, root: str = DATA_ROOT,
                    extra_copies: bool = False) -> DataFrame:
    return D.oversample_plan(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "image_files"), min_age, seed, root,
                             extra_copies=extra_copies)


# ---------------------------------------------------------------- splits


def person_split(spark: SparkSession, data_dir: str, size: float = 0.1, seed: int = 0) -> DataFrame:
    """The split assignment. The clean people table is stored once (checkpoint),
    because quotas, bucket counts and ranks all read it."""
    people = materialize(ingest_profiles(spark, data_dir).select("path", "stratum"))
    return S.person_split(people, size, seed)


def training_rows(spark: SparkSession, data_dir: str, size: float = 0.1, seed: int = 0, root: str = DATA_ROOT) -> DataFrame:
    return S.training_rows(labelled_files(spark, data_dir, root), person_split(spark, data_dir, size, seed))


def training_manifest(spark: SparkSession, data_dir: str, size: float = 0.1, seed: int = 0, root: str = DATA_ROOT) -> DataFrame:
    return S.training_manifest(labelled_files(spark, data_dir, root), person_split(spark, data_dir, size, seed))


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a 90/10 person split, people and images per split and class, before
    and after oversampling."""
    return S.split_class_counts(training_manifest(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_distribution(training_rows(spark, data_dir))


def approx_people_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_people_per_class(training_manifest(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, size=0.1, seed: int = 0) -> DataFrame:
    return S.holdout_split(labelled_files(spark, data_dir).select("sample_id"), size, seed)


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 256, epochs: int = 3, shuffle: bool = True, seed: int = 0
) -> DataFrame:
    # Stored once: bucket counts and ranks both read the ids.
    train = materialize(training_manifest(spark, data_dir).where(F.col("split") == "train").select("sample_id"))
    return S.assign_batches(train, batch_size, epochs, shuffle, seed)


def stored_batches(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The batch assignment, stored once for jobs that read it more than once."""
    return materialize(assign_batches(spark, data_dir, **kwargs))


def pair_samples(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return S.pair_samples(stored_batches(spark, data_dir), seed)


def cutmix_plan(spark: SparkSession, data_dir: str, seed: int = 0, prob: float = 0.4, alpha: float = 1.0,
                width: int = 7, height: int = 7) -> DataFrame:
    return S.cutmix_plan(assign_batches(spark, data_dir), seed, prob, alpha, width, height)
