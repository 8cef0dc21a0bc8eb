"""Person-level splits, training manifests, dataset counts, batches and pairs.

Randomness comes from keyed md5 digests (`functions.keyed`), so every result is
reproducible and independent of partitioning. Exact ranks use the bucketed rank of
`operators.ranking`, which never sends a whole stratum or epoch to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetable.functions.keyed import hex_uniform, keyed_hex
from facetable.operators.ranking import bucketed_rank, hash_rank


def stratum_quotas(people: DataFrame, size: float = 0.1) -> DataFrame:
    """Largest-remainder quotas per stratum: v = ceil(n * size) people in total,
    floor(n_s * v / n) each, the rest to the largest remainders, lower stratum
    first and the null stratum last.

    The count table has one row per stratum, so its whole-table windows are tiny.
    """
    counts = people.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_s"))
    everything = Window.partitionBy(F.lit(1))
    n = F.sum("n_s").over(everything)
    with_v = counts.select("stratum", "n_s", n.alias("n"), F.ceil(n * F.lit(float(size))).alias("v"))
    # Whole numbers, so that equal remainders tie.
    places = F.col("n_s") * F.col("v")
    with_base = with_v.select("*", (places % F.col("n")).alias("rem")).withColumn("base", F.expr("(n_s * v) div n"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("rem").desc(), F.col("stratum").asc_nulls_last())
    extra = F.col("v") - F.sum("base").over(everything)
    return with_base.select(
        "stratum", (F.col("base") + F.when(F.row_number().over(order) <= extra, 1).otherwise(0)).cast("long").alias("quota")
    )


def person_split(people: DataFrame, size: float = 0.1, seed: int = 0) -> DataFrame:
    """Assign every person (path, stratum) to 'train' or 'valid', holding out each
    stratum's quota: the first people in md5('<seed>:split:<path>') order."""
    quotas = stratum_quotas(people, size).select(F.col("stratum").alias("_qs"), "quota")
    keyed = people.select("path", "stratum", keyed_hex(seed, "split", F.col("path")).alias("_h"))
    ranked = hash_rank(keyed, ["stratum"], "_h", "path", "_r")
    # One row per stratum: always small, broadcast explicitly.
    joined = ranked.join(F.broadcast(quotas), ranked["stratum"].eqNullSafe(quotas["_qs"]))
    return joined.select(
        "path", "stratum", F.when(F.col("_r") < F.col("quota"), "valid").otherwise("train").alias("split")
    )


def holdout_split(samples: DataFrame, size=0.1, seed: int = 0, key: str = "sample_id") -> DataFrame:
    """Hold out an exact number of samples: floor(n * size) for a fraction, `size`
    itself for an integer (0 < size < n), none for 0. The first k in
    md5('<seed>:holdout:<key>') order are 'valid'."""
    if isinstance(size, bool) or not isinstance(size, (int, float)):
        raise TypeError("size must be a number")
    if size == 0:
        k = 0
    elif isinstance(size, int):
        # One count reaches the driver to check the requested size.
        n = samples.count()
        if not 0 < size < n:
            raise ValueError(f"holdout size {size} must be above 0 and below the sample count {n}")
        k = size
    elif 0 < size < 1:
        k = math.floor(samples.count() * float(size))
    else:
        raise ValueError("a fractional holdout size must lie in (0, 1)")
    keyed = samples.select(F.col(key), keyed_hex(seed, "holdout", F.col(key)).alias("_h"))
    ranked = hash_rank(keyed, [], "_h", key, "_r")
    return ranked.select(key, F.when(F.col("_r") < F.lit(k), "valid").otherwise("train").alias("split"))


def training_rows(labelled: DataFrame, split: DataFrame) -> DataFrame:
    """Labelled files of split people, all labelled columns kept: every variant of
    'train' people, originals only of 'valid' people."""
    s = split.select(F.col("path").alias("profile"), "split")
    rows = labelled.join(s, "profile")
    return rows.where((F.col("split") == "train") | (F.col("variant") == "orig"))


def training_manifest(labelled: DataFrame, split: DataFrame) -> DataFrame:
    return training_rows(labelled, split).select("sample_id", "profile", "variant", "split", "label")


def split_class_counts(manifest: DataFrame) -> DataFrame:
    """People and images per split and class, before and after oversampling.

    Two partial aggregations (per person, then per class) instead of a distinct
    count, so no step needs all of a class's rows in one place.
    """
    per_person = manifest.groupBy("split", "label", "profile").agg(
        F.count(F.when(F.col("variant") == "orig", 1)).alias("_orig"), F.count(F.lit(1)).alias("_all")
    )
    return per_person.groupBy("split", "label").agg(
        F.count(F.when(F.col("_orig") > 0, 1)).alias("n_people"),
        F.sum("_orig").cast("long").alias("n_images"),
        F.sum("_all").cast("long").alias("n_images_oversampled"),
    )


def class_distribution(rows: DataFrame) -> DataFrame:
    """People and images per split by age, age band, gender, gender and band (all
    from originals) and by class (originals and copies). Images are counted per person
    and class first, so only those few rows are repeated for each grouping."""
    person = ["split", "profile", "age", "age_band", "gender_code", "label"]
    counts = rows.groupBy(*person).agg(
        F.sum((F.col("variant") == "orig").cast("long")).alias("originals"), F.count(F.lit(1)).alias("images")
    )
    band = F.col("gender_code") * 3 + F.col("age_band")
    groupings = {"age": F.col("age"), "age_band": F.col("age_band"), "gender": F.col("gender_code"), "gender_band": band}
    keys = [F.struct(F.lit(g).alias("grouping"), v.cast("int").alias("value"), F.col("originals").alias("n")) for g, v in groupings.items()]
    keys.append(F.struct(F.lit("label").alias("grouping"), F.col("label").cast("int").alias("value"), F.col("images").alias("n")))
    exploded = counts.select("split", "profile", F.explode(F.array(*keys)).alias("k")).select("split", "profile", "k.*").where("n > 0")
    per_person = exploded.groupBy("split", "grouping", "value", "profile").agg(F.sum("n").alias("n"))
    return per_person.groupBy("split", "grouping", "value").agg(
        F.count(F.lit(1)).alias("n_people"), F.sum("n").cast("long").alias("n_images")
    )


def approx_people_per_class(manifest: DataFrame) -> DataFrame:
    """Approximate distinct people per split and class, from one theta sketch of 2**14
    values for each group: exact up to that many people, then within about 1%."""
    return manifest.groupBy("split", "label").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("profile", 14)).cast("long").alias("n_people_approx"),
        F.count(F.lit(1)).alias("n_images"),
    )


def assign_batches(
    samples: DataFrame, batch_size: int = 256, epochs: int = 3, shuffle: bool = True, seed: int = 0
) -> DataFrame:
    """A fresh order of the samples in each epoch, cut into batches of
    `batch_size`; the last short batch is kept."""
    per_epoch = samples.select("sample_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    if shuffle:
        keyed = per_epoch.withColumn(
            "_h", keyed_hex(seed, "batch", F.col("epoch"), F.col("sample_id"))
        )
        ranked = hash_rank(keyed, ["epoch"], "_h", "sample_id", "_r")
    else:
        n_parts = max(1, samples.sparkSession.sparkContext.defaultParallelism)
        ranged = per_epoch.repartitionByRange(n_parts, "epoch", "sample_id").withColumn("_p", F.spark_partition_id())
        ranked = bucketed_rank(ranged, ["epoch"], [F.col("_p")], ["sample_id"], "_r").drop("_p")
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"),
        "sample_id",
        F.floor(F.col("_r") / F.lit(batch_size)).cast("long").alias("batch_id"),
        (F.col("_r") % F.lit(batch_size)).cast("int").alias("pos"),
    )


def pair_samples(batches: DataFrame, seed: int = 0) -> DataFrame:
    """A partner for each sample from a permutation of its own batch.

    Each sample draws a second position q from a keyed order within its batch; its
    partner is the member at position q. Both ranks are bijections onto the batch's
    positions, so each member is drawn exactly once. Windows cover one batch.
    """
    w = Window.partitionBy("epoch", "batch_id").orderBy("_h", "sample_id")
    drawn = batches.select(
        "epoch", "batch_id", "sample_id", keyed_hex(seed, "pair", F.col("epoch"), F.col("sample_id")).alias("_h")
    ).select("epoch", "batch_id", "sample_id", (F.row_number().over(w) - 1).cast("int").alias("_q"))
    members = batches.select(
        F.col("epoch").alias("_e"), F.col("batch_id").alias("_b"), F.col("pos").alias("_pos"), F.col("sample_id").alias("partner_id")
    )
    return drawn.join(
        members,
        (drawn["epoch"] == members["_e"]) & (drawn["batch_id"] == members["_b"]) & (drawn["_q"] == members["_pos"]),
    ).select("epoch", "batch_id", "sample_id", "partner_id")


def cutmix_plan(
    batches: DataFrame,
    seed: int = 0,
    prob: float = 0.4,
    alpha: float = 1.0,
    width: int = 7,
    height: int = 7,
    clip=(0.3, 0.4),
) -> DataFrame:
    """Per (epoch, batch): whether CutMix applies, its box and the own-label weight.

    lam0 is a Beta(alpha, alpha) draw clipped to `clip` (uniform when alpha = 1,
    drawn natively); the box is centred on a uniform pixel, its half-sides are
    floor(side * sqrt(1 - lam0)) div 2, and lam is corrected for clipping at the
    image edge.
    """
    keys = batches.select("epoch", "batch_id").distinct()
    h = keyed_hex(seed, "cutmix", F.col("epoch"), F.col("batch_id"))
    drawn = keys.select("epoch", "batch_id", h.alias("_h"))
    if alpha == 1.0:
        beta = hex_uniform(F.col("_h"), 8)
    else:
        from facetable.operators.sampling import beta_draw

        beta = beta_draw(F.col("_h"), F.lit(float(alpha)))
    lam0 = F.least(F.greatest(beta, F.lit(clip[0])), F.lit(clip[1]))
    cx = F.floor(hex_uniform(F.col("_h"), 16) * width).cast("int")
    cy = F.floor(hex_uniform(F.col("_h"), 24) * height).cast("int")
    applied = hex_uniform(F.col("_h"), 0) < F.lit(prob)
    base = drawn.select("epoch", "batch_id", applied.alias("applied"), lam0.alias("lam0"), cx.alias("cx"), cy.alias("cy"))
    boxed = base.select("*", cutmix_box(F.col("lam0"), F.col("cx"), F.col("cy"), width, height).alias("_box")).select(
        "*", *[F.col(f"_box.{c}").alias(c) for c in ("x1", "y1", "x2", "y2", "lam")]
    )
    on = F.col("applied")
    return boxed.select(
        F.col("epoch").cast("int").alias("epoch"),
        F.col("batch_id").cast("long").alias("batch_id"),
        "applied",
        F.when(on, F.col("lam0")).alias("lam0"),
        *[F.when(on, F.col(c)).cast("int").alias(c) for c in ("cx", "cy", "x1", "y1", "x2", "y2")],
        F.when(on, F.col("lam")).alias("lam"),
    )


def cutmix_box(lam0, cx, cy, width: int, height: int):
    """The CutMix box around centre (cx, cy) for a mixing draw lam0, clipped to the
    image, and lam = 1 - box area / image area (the own-label weight)."""
    r = F.sqrt(F.lit(1.0) - lam0)
    hw = F.floor(F.floor(F.lit(width) * r) / 2).cast("int")
    hh = F.floor(F.floor(F.lit(height) * r) / 2).cast("int")
    x1 = F.greatest(cx - hw, F.lit(0))
    y1 = F.greatest(cy - hh, F.lit(0))
    x2 = F.least(cx + hw, F.lit(width))
    y2 = F.least(cy + hh, F.lit(height))
    lam = F.lit(1.0) - (x2 - x1) * (y2 - y1) / F.lit(float(width * height))
    return F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"), lam.alias("lam"))
