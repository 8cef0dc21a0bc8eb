"""Dataset jobs against their reference SQL, on a scale table and on the odd
table with nulls, repeats and dirty values."""

import pytest
from pyspark.sql import functions as F

from facetable.plans import datasets as D
from facetable.plans import datasets_sql as Q
from facetable.plans import outputs as O

from oracle import assert_same, duck

CASES = [
    ("filter_images", D.filter_images, Q.FILTER_IMAGES_SQL),
    ("parse_paths", D.parse_paths, Q.PARSE_PATHS_SQL),
    ("encode_labels", D.encode_labels, Q.ENCODE_LABELS_SQL),
    ("parse_profiles", D.parse_profiles, Q.PARSE_PROFILES_SQL),
    ("age_bands", D.age_bands, Q.AGE_BANDS_SQL),
    ("profile_strata", D.profile_strata, Q.PROFILE_STRATA_SQL),
    ("select_minority", D.select_minority, Q.SELECT_MINORITY_SQL),
    ("variant_paths", D.variant_paths, Q.VARIANT_PATHS_SQL),
    ("expected_images", D.expected_images, Q.EXPECTED_IMAGES_SQL),
    ("resolve_images", D.resolve_images, Q.RESOLVE_IMAGES_SQL),
    ("missing_images_report", D.missing_images_report, Q.MISSING_IMAGES_REPORT_SQL),
    ("images_for_profiles", D.images_for_profiles, Q.IMAGES_FOR_PROFILES_SQL),
    ("labelled_files", D.labelled_files, Q.LABELLED_FILES_SQL),
    ("ingest_profiles", D.ingest_profiles, Q.INGEST_PROFILES_SQL),
    ("label_conflicts", D.label_conflicts, Q.LABEL_CONFLICTS_SQL),
    ("person_split", D.person_split, Q.PERSON_SPLIT_SQL),
    ("training_manifest", D.training_manifest, Q.TRAINING_MANIFEST_SQL),
    ("split_class_counts", D.split_class_counts, Q.SPLIT_CLASS_COUNTS_SQL),
    ("class_distribution", D.class_distribution, Q.CLASS_DISTRIBUTION_SQL),
    ("approx_people_per_class", D.approx_people_per_class, Q.APPROX_PEOPLE_PER_CLASS_SQL),
    ("holdout_split", D.holdout_split, Q.HOLDOUT_SPLIT_SQL),
    ("assign_batches", D.assign_batches, Q.ASSIGN_BATCHES_SQL),
    ("oversample_plan", D.oversample_plan, Q.OVERSAMPLE_PLAN_SQL),
    ("labelled_quarantine", D.labelled_quarantine, Q.LABELLED_QUARANTINE_SQL),
    ("dataset_growth", O.dataset_growth, Q.DATASET_GROWTH_SQL),
    ("profile_quarantine", D.profile_quarantine, Q.PROFILE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_growth_adds_days_without_reading_earlier_ones(spark, sf001, tmp_path):
    """Days arrive one listing at a time, and the second listing holds only its own day and the
    last stored one. The report equals that of all files at once."""
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    days = [r[0] for r in files.select(F.to_date("modificationTime")).distinct().orderBy(F.to_date("modificationTime")).collect()]
    assert len(days) > 2
    day = F.to_date("modificationTime")
    middle = days[len(days) // 2]
    files.where(day <= middle).write.parquet(str(tmp_path / "first/image_files.parquet"))
    files.where(day >= middle).write.parquet(str(tmp_path / "second/image_files.parquet"))
    table = str(tmp_path / "growth")
    early = O.dataset_growth(spark, str(tmp_path / "first"), table).collect()
    grown = O.dataset_growth(spark, str(tmp_path / "second"), table).collect()
    again = O.dataset_growth(spark, str(tmp_path / "second"), table).collect()
    assert set(early) <= set(grown) and sorted(grown) == sorted(again)
    assert sorted(grown) == sorted(O.dataset_growth(spark, sf001).collect())
