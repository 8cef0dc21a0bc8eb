"""Listing, parsing and labelling: from a file listing and a profile table to
labelled samples.

Every function takes DataFrames and returns a DataFrame; nothing here runs Python
per row. Person folders are named `<id>_<gender>_<race>_<age>`; image files sit at
`<root><tree>/images/<folder>/<file>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.functions import labels as L
from facetable.functions import paths as P
from facetable.functions.keyed import keyed_uniform
from facetable.sources.tables import DATA_ROOT


# ---------------------------------------------------------------- files


def filter_images(files: DataFrame) -> DataFrame:
    """Listed files the loader treats as images (empty files included)."""
    return files.where(P.is_image(F.col("path"))).select("path", "length")


def parse_paths(images: DataFrame, on_error: str = "null") -> DataFrame:
    """Gender, age and stem from the last folder and file name of each path.

    on_error: 'null' keeps failing rows with nulls and ok=false, 'drop' removes
    them, 'raise' fails the job when any path does not parse.
    """
    folder = P.segment(F.col("path"), -2)
    file = P.segment(F.col("path"), -1)
    ok = F.coalesce(L.folder_ok(folder) & file.contains("."), F.lit(False))
    out = images.select(
        "path",
        F.when(ok, L.folder_field(folder, 1)).alias("gender"),
        F.when(ok, L.folder_age(folder)).alias("age"),
        F.when(ok, P.last_dot_stem(file)).alias("stem"),
        ok.alias("ok"),
    )
    if on_error == "drop":
        return out.where("ok")
    if on_error == "raise":
        return out.withColumn(
            "ok", F.when(F.col("ok"), F.col("ok")).otherwise(F.raise_error(F.concat(F.lit("unparseable image path: "), F.col("path"))))
        )
    if on_error != "null":
        raise ValueError(f"on_error must be 'null', 'drop' or 'raise', not {on_error!r}")
    return out


def encode_labels(parsed: DataFrame, cuts=L.LABEL_AGE_CUTS) -> DataFrame:
    """Gender, mask and age-band codes and the class of each parsed path."""
    g = L.gender_code(F.col("gender"))
    m = L.mask_code(F.col("stem"))
    b = L.age_band(F.col("age"), cuts)
    return parsed.where("ok").select(
        "path", g.alias("gender_code"), m.alias("mask_code"), b.alias("age_band"), L.class_label(m, g, b).alias("label")
    )


def _rel_parts(files: DataFrame, root: str) -> DataFrame:
    rel = P.strip_root(F.col("path"), root)
    parts = F.split(rel, "/", -1)
    return files.select(
        "*",
        rel.alias("_rel"),
        F.when(F.size(parts) == 4, F.get(parts, 0)).alias("_tree"),
        F.when(F.size(parts) == 4, F.get(parts, 1)).alias("_images"),
        F.when(F.size(parts) == 4, F.get(parts, 2)).alias("_folder"),
        F.when(F.size(parts) == 4, F.get(parts, 3)).alias("_file"),
    )


def _tree_variant(tree):
    expr = None
    for t, v in P.TREES.items():
        expr = F.when(tree == t, v) if expr is None else expr.when(tree == t, v)
    return expr


def labelled_candidates(image_files: DataFrame, root: str = DATA_ROOT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listed, non-empty image files of the original and copy trees, with the
    parse status of their person folder and the columns named in `keep`."""
    parts = _rel_parts(image_files, root)
    cand = parts.where(
        F.col("_tree").isin(list(P.TREES))
        & (F.col("_images") == "images")
        & (F.col("length") > 0)
        & P.is_image(F.col("_rel"))
    )
    return cand.select(
        F.col("path"),
        F.col("_rel").alias("sample_id"),
        F.col("_folder").alias("profile"),
        _tree_variant(F.col("_tree")).alias("variant"),
        P.last_dot_stem(F.col("_file")).alias("stem"),
        L.folder_ok(F.col("_folder")).alias("folder_ok"),
        F.contains(F.col("_file"), F.lit(".")).alias("file_ok"),
        *keep,
    ).withColumn("ok", F.col("folder_ok") & F.col("file_ok"))


def labelled_files(image_files: DataFrame, root: str = DATA_ROOT, cuts=L.LABEL_AGE_CUTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One labelled row per original or copy image whose folder parses, with the listing's
    columns named in `keep`."""
    return label_candidates(labelled_candidates(image_files, root, keep).where("ok"), cuts, keep)


def label_candidates(cand: DataFrame, cuts=L.LABEL_AGE_CUTS, keep: tuple[str, ...] = ()) -> DataFrame:
    folder = F.col("profile")
    age = L.folder_age(folder)
    g = L.gender_code(L.folder_field(folder, 1))
    b = L.age_band(age, cuts)
    m = L.mask_code(F.col("stem"))
    return cand.select(
        "sample_id",
        "profile",
        "variant",
        "stem",
        age.alias("age"),
        g.alias("gender_code"),
        b.alias("age_band"),
        m.alias("mask_code"),
        L.class_label(m, g, b).alias("label"),
        *keep,
    )


def labelled_quarantine(image_files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Candidate image files whose person folder does not parse or whose name has no
    extension, with a reason."""
    reason = F.when(~F.col("folder_ok"), "unparseable person folder").otherwise("file name without extension")
    return labelled_candidates(image_files, root).where(~F.col("ok")).select("path", "sample_id", reason.alias("reason"))


def images_for_profiles(
    image_files: DataFrame, profile_paths: DataFrame, tree: str = "train", root: str = DATA_ROOT
) -> DataFrame:
    """Filtered image files directly inside the folders of the listed people, in one
    tree. A left-semi join on the folder name: absent folders give no rows."""
    parts = _rel_parts(filter_images(image_files), root)
    files = parts.where((F.col("_tree") == tree) & (F.col("_images") == "images")).select(
        "path", F.col("_folder").alias("profile")
    )
    people = profile_paths.select(F.col("path").alias("profile")).where(F.col("profile").isNotNull()).distinct()
    return files.join(people, "profile", "left_semi").select("path", "profile")


# ---------------------------------------------------------------- profiles


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """One row per distinct folder name, split into its four fields."""
    p = F.col("path")
    ok = L.folder_ok(p)
    return (
        profiles.select("path")
        .distinct()
        .select(
            "path",
            L.folder_field(p, 0).alias("id"),
            L.folder_field(p, 1).alias("gender"),
            L.folder_field(p, 2).alias("race"),
            L.folder_age(p).alias("age"),
            ok.alias("ok"),
        )
    )


def age_bands(parsed_profiles: DataFrame, cuts=L.LABEL_AGE_CUTS) -> DataFrame:
    return parsed_profiles.where("ok").select("path", "age", L.age_band(F.col("age"), cuts).alias("age_band"))


def profile_strata(profiles: DataFrame, step: int = L.STRATUM_AGE_STEP) -> DataFrame:
    """Split stratum of each distinct (path, gender, age) CSV row."""
    return (
        profiles.select("path", "gender", "age")
        .distinct()
        .select("path", "gender", "age", L.stratum(F.col("gender"), F.col("age"), step).alias("stratum"))
    )


def select_minority(parsed_profiles: DataFrame, min_age: int = 60) -> DataFrame:
    """People to oversample: folder age at least `min_age` (the CSV age is not used)."""
    return parsed_profiles.where(F.col("ok") & (F.col("age") >= min_age)).select("path", "age")


def _profile_rows(profiles: DataFrame) -> DataFrame:
    return profiles.select("id", "gender", "race", "age", "path").distinct()


def ingest_profiles(profiles: DataFrame, step: int = L.STRATUM_AGE_STEP) -> DataFrame:
    """One clean row per parseable person folder.

    Exact repeated rows count once; a folder with two or more different rows is
    quarantined. The id is the folder's first field, because the CSV id may have
    lost its leading zeros.
    """
    rows = _profile_rows(profiles).where(L.folder_ok(F.col("path")))
    per_path = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.first("gender", ignorenulls=False).alias("gender"),
        F.first("age", ignorenulls=False).alias("age"),
    )
    p = F.col("path")
    clean = per_path.where(F.col("_variants") == 1)
    return clean.select(
        "path",
        L.folder_field(p, 0).alias("id"),
        "gender",
        "age",
        L.stratum(F.col("gender"), F.col("age"), step).alias("stratum"),
        F.coalesce(
            (F.col("gender") == L.folder_field(p, 1)) & (F.col("age") == L.folder_age(p)), F.lit(False)
        ).alias("consistent"),
    )


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Profile rows left out of the clean table, with the reason."""
    rows = _profile_rows(profiles)
    bad = rows.where(~L.folder_ok(F.col("path"))).withColumn("reason", F.lit("unparseable path"))
    good = rows.where(L.folder_ok(F.col("path")))
    n = good.groupBy("path").agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    conflicting = good.join(n, "path", "left_semi").withColumn("reason", F.lit("conflicting rows for one path"))
    return bad.unionByName(conflicting)


def label_conflicts(profiles: DataFrame) -> DataFrame:
    """Distinct profile rows whose CSV gender or age disagree with the folder name."""
    folder = parse_profiles(profiles).where("ok").select(
        "path", F.col("gender").alias("folder_gender"), F.col("age").alias("folder_age")
    )
    rows = profiles.distinct().join(folder, "path")
    gc = F.coalesce(F.col("gender") != F.col("folder_gender"), F.lit(True))
    ac = F.coalesce(F.col("age") != F.col("folder_age"), F.lit(True))
    return rows.where(gc | ac).select(
        "path",
        F.col("gender").alias("csv_gender"),
        "folder_gender",
        F.col("age").alias("csv_age"),
        "folder_age",
        gc.alias("gender_conflict"),
        ac.alias("age_conflict"),
    )


# ---------------------------------------------------------------- expected photos


def expected_images(profiles: DataFrame, stems=L.STEMS) -> DataFrame:
    """Each distinct person folder with the seven expected stems and positions
    (an explode of a literal array, not a cross join)."""
    arr = F.array(*[F.lit(s) for s in stems])
    return (
        profiles.select("path")
        .where(F.col("path").isNotNull())
        .distinct()
        .select("path", F.posexplode(arr).alias("stem_pos", "stem"))
        .select("path", "stem", F.col("stem_pos").cast("int").alias("stem_pos"))
    )


def _train_folder_files(image_files: DataFrame, root: str, tree: str = "train") -> DataFrame:
    parts = _rel_parts(image_files, root)
    return parts.where((F.col("_tree") == tree) & (F.col("_images") == "images")).select(
        F.col("_folder").alias("path"), F.col("_file").alias("file_name"), "length", F.col("path").alias("file_path")
    )


def _stem_candidates(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Files of each person's folder whose name starts with an expected stem.

    An inner equi-join on the folder with a `startswith` residual: a person has a
    handful of files, and when one folder holds a huge number of them the inner
    join lets adaptive execution split that folder's partition across tasks.
    """
    return expected.alias("e").join(
        files.alias("f"), (F.col("e.path") == F.col("f.path")) & F.col("f.file_name").startswith(F.col("e.stem"))
    )


def resolve_images(expected: DataFrame, image_files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """The first file (byte order) in the person's folder whose name starts with
    each expected stem, and the number of such candidates; expected photos with
    no candidate keep a row with a null file and a zero count."""
    files = _train_folder_files(image_files, root).select("path", "file_name")
    found = _stem_candidates(expected, files).groupBy(F.col("e.path").alias("path"), F.col("e.stem").alias("stem")).agg(
        F.min("f.file_name").alias("file_name"), F.count(F.lit(1)).alias("n_candidates")
    )
    return expected.select("path", "stem").join(found, ["path", "stem"], "left").select(
        "path", "stem", "file_name", F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates")
    )


def missing_images_report(resolved: DataFrame, stems=L.STEMS) -> DataFrame:
    """People with a missing or ambiguous stem."""
    pos = F.array_position(F.array(*[F.lit(s) for s in stems]), F.col("stem"))
    g = resolved.select("path", "stem", "n_candidates", pos.alias("_pos")).groupBy("path").agg(
        F.sum(F.when(F.col("n_candidates") >= 1, 1).otherwise(0)).cast("int").alias("n_resolved"),
        F.sum(F.when(F.col("n_candidates") != 1, 1).otherwise(0)).alias("_bad"),
        F.array_sort(F.collect_list(F.when(F.col("n_candidates") == 0, F.struct("_pos", "stem")))).alias("_missing"),
        F.array_sort(F.collect_list(F.when(F.col("n_candidates") >= 2, F.struct("_pos", "stem")))).alias("_amb"),
    )
    return g.where("_bad > 0").select(
        "path",
        "n_resolved",
        F.transform("_missing", lambda s: s["stem"]).alias("missing_stems"),
        F.transform("_amb", lambda s: s["stem"]).alias("ambiguous_stems"),
    )


# ---------------------------------------------------------------- offline copies

# Offline copy trees: (variant suffix, folder tree).
COPY_VARIANTS = [("HRp45", "60HFRotatep45"), ("HRn45", "60HFRotaten45")]

# How each offline copy is made: (variant suffix, folder tree, pixel operation,
# lowest angle, highest angle). The first two are the default oversampling copies;
# the last three are optional extra copies.
COPY_RECIPES = [
    ("HRp45", "60HFRotatep45", "rotate_mirror", 15.0, 45.0),
    ("HRn45", "60HFRotaten45", "rotate_mirror", -45.0, -45.0),
]
EXTRA_COPY_RECIPES = [
    ("HF", "60HFlip", "mirror", 0.0, 0.0),
    ("Rn", "60Rotaten", "rotate", -45.0, -15.0),
    ("Rp", "60Rotatep", "rotate", 15.0, 45.0),
]


def variant_paths(
    image_files: DataFrame, minority: DataFrame, root: str = DATA_ROOT, variants=COPY_VARIANTS
) -> DataFrame:
    """Names of the offline copies of each original image of the selected people."""
    parts = _rel_parts(filter_images(image_files), root)
    orig = parts.where((F.col("_tree") == "train") & (F.col("_images") == "images")).select(
        "path", F.col("_folder").alias("folder"), F.col("_file").alias("file")
    )
    orig = orig.join(minority.select(F.col("path").alias("folder")), "folder", "left_semi")
    vs = F.array(*[F.struct(F.lit(s).alias("variant"), F.lit(t).alias("tree")) for s, t in variants])
    named = orig.select("path", "folder", "file", F.explode(vs).alias("v")).select(
        "path",
        F.col("v.variant").alias("variant"),
        F.concat(
            F.lit(root), F.col("v.tree"), F.lit("/images/"), F.col("folder"), F.lit("/"),
            P.last_dot_stem(F.col("file")), F.col("v.variant"), F.lit("."), P.last_dot_ext(F.col("file")),
        ).alias("out_path"),
    )
    listed = image_files.select(F.col("path").alias("out_path"), F.lit(True).alias("exists"))
    return named.join(listed, "out_path", "left").select(
        "path", "variant", "out_path", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )


def oversample_plan(
    profiles: DataFrame,
    image_files: DataFrame,
    min_age: int = 60,
    seed: int = 0,
    root: str = DATA_ROOT,
    stems=L.STEMS,
    extra_copies: bool = False,
) -> DataFrame:
    """For each stem of each person aged `min_age`+, the rotated-and-mirrored
    copies: a random angle in [15, 45] into the HRp45 tree, exactly -45 into HRn45
    (and, with `extra_copies`, a mirror and two plain rotations)."""
    recipes = COPY_RECIPES + (EXTRA_COPY_RECIPES if extra_copies else [])
    people = select_minority(parse_profiles(profiles), min_age).select("path")
    exp = expected_images(people, stems)
    files = _train_folder_files(image_files, root).where(F.col("length") > 0)
    found = _stem_candidates(exp, files).groupBy(F.col("e.path").alias("profile"), F.col("e.stem").alias("stem")).agg(
        F.min(F.struct(F.col("f.file_path"), F.col("f.file_name"))).alias("_s")
    )
    src = exp.select(F.col("path").alias("profile"), "stem").join(found, ["profile", "stem"], "left")
    vs = F.array(*[
        F.struct(F.lit(s).alias("variant"), F.lit(t).alias("tree"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
        for s, t, _op, lo, hi in recipes
    ])
    rows = src.select("profile", "stem", F.col("_s.file_path").alias("source_path"), F.col("_s.file_name").alias("_name"), F.explode(vs).alias("v"))
    has = F.col("source_path").isNotNull()
    draw = keyed_uniform(seed, "rotate", F.col("source_path"))
    angle = F.col("v.lo") + (F.col("v.hi") - F.col("v.lo")) * F.when(F.col("v.variant") == "HRp45", draw).otherwise(
        keyed_uniform(seed, "rotate", F.col("v.variant"), F.col("source_path"))
    )
    planned = rows.select(
        "profile",
        "stem",
        F.col("v.variant").alias("variant"),
        "source_path",
        F.when(
            has,
            F.concat(
                F.lit(root), F.col("v.tree"), F.lit("/images/"), F.col("profile"), F.lit("/"),
                F.col("stem"), F.col("v.variant"), F.lit("."), P.last_dot_ext(F.col("_name")),
            ),
        ).alias("out_path"),
        F.when(has, angle).alias("angle"),
    )
    listed = image_files.select(F.col("path").alias("out_path"), F.lit(True).alias("_listed"))
    return planned.join(listed, "out_path", "left").select(
        "profile", "stem", "variant", "source_path", "out_path", "angle",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("exists"),
    )


def copy_operation(variant):
    """The pixel operation that makes a copy variant."""
    expr = None
    for s, _t, op, _lo, _hi in COPY_RECIPES + EXTRA_COPY_RECIPES:
        expr = F.when(variant == s, op) if expr is None else expr.when(variant == s, op)
    return expr
