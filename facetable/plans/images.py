"""Image jobs over the decoded image table. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetable.functions.keyed import hex_uniform, keyed_hex
from facetable.functions.labels import folder_age
from facetable.functions.paths import segment, strip_root
from facetable.operators import images as IM
from facetable.operators import splits as S
from facetable.operators.features import SeededConvNet, load_networks, network_logits, network_maps
from facetable.operators.features import extract_features as _extract
from facetable.operators.ranking import hash_rank
from facetable.plans import datasets as DS
from facetable.session import materialize, spread
from facetable.sources.tables import DATA_ROOT, image_root, read_table


def _images(spark, data_dir):
    return read_table(spark, data_dir, "images")


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.load_images(_images(spark, data_dir))


def _spread_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.load_images(spread(_images(spark, data_dir)))


def image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.image_quarantine(_images(spark, data_dir))


def image_format_report(spark: SparkSession, data_dir: str, root: str = DATA_ROOT) -> DataFrame:
    return IM.image_format_report(_images(spark, data_dir), root)


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.preprocess_images(_spread_images(spark, data_dir))


_KEEP = ["path", "epoch"]


def augment_cutout(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1) -> DataFrame:
    planned = IM.cutout_plan(_spread_images(spark, data_dir), seed, epochs)
    return IM.apply_plan(planned, "cutout", ["applied", "holes", "side"], _KEEP + ["applied"])


def augment_random_crop(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1) -> DataFrame:
    planned = IM.random_crop_plan(_spread_images(spark, data_dir), seed, epochs)
    return IM.apply_plan(planned, "random_crop", ["applied", "top", "left", "win_h", "win_w"], _KEEP + ["applied"])


def augment_clahe_od(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1) -> DataFrame:
    planned = IM.clahe_od_plan(_spread_images(spark, data_dir), seed, epochs)
    cols = ["clahe_applied", "clip", "distort_applied", "k"]
    return IM.apply_plan(planned, "clahe_od", cols, _KEEP + cols)


def augment_clahe_cc(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1) -> DataFrame:
    planned = IM.clahe_cc_plan(_spread_images(spark, data_dir), seed, epochs)
    cols = ["clahe_applied", "clip", "crop_applied", "win_h", "win_w"]
    return IM.apply_plan(planned, "clahe_cc", cols, _KEEP + ["clahe_applied", "clip", "crop_applied"])


def augment_grid_perspective(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1) -> DataFrame:
    planned = IM.grid_perspective_plan(_spread_images(spark, data_dir), seed, epochs)
    cols = ["grid_applied", "x_stretch", "y_stretch", "perspective_applied", "offsets"]
    return IM.apply_plan(planned, "grid_perspective", cols, _KEEP + ["grid_applied", "perspective_applied"])


def make_variants(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return IM.make_variants(_spread_images(spark, data_dir), seed)


def _copy_sources(spark: SparkSession, data_dir: str, min_age: int, root: str) -> DataFrame:
    """Original images of people aged `min_age`+, found by a row-local test of their path, so
    that no other pixels are shuffled."""
    originals = F.col("origin").startswith(image_root(root) + "train/images/")
    aged = folder_age(segment(F.col("origin"), -2)) >= F.lit(min_age)
    return IM.load_images(spread(_images(spark, data_dir).where(originals & aged)))


def oversample_images(spark: SparkSession, data_dir: str, seed: int = 0, extra_copies: bool = False,
                      min_age: int = 60, root: str = DATA_ROOT) -> DataFrame:
    """The copies of every original image of people aged `min_age`+."""
    plan = DS.oversample_plan(spark, data_dir, min_age=min_age, seed=seed, root=root, extra_copies=extra_copies)
    return IM.oversample_images(plan, _copy_sources(spark, data_dir, min_age, root))


def missing_copies(spark: SparkSession, data_dir: str, missing: DataFrame, min_age: int = 60, root: str = DATA_ROOT) -> DataFrame:
    """The copies of the given rows of the oversampling plan."""
    return IM.oversample_images(missing, _copy_sources(spark, data_dir, min_age, root))


def sample_tensors(spark: SparkSession, data_dir: str, root: str = DATA_ROOT, training_only: bool = False) -> DataFrame:
    """Preprocessed tensors keyed by sample_id (the path under the data root). With
    `training_only`, images outside the original and copy trees (evaluation
    images) are dropped by a row-local path test before any pixel work."""
    raw = _images(spark, data_dir)
    if training_only:
        iroot = image_root(root)
        raw = raw.where(F.col("origin").startswith(iroot + "train/images/")
                        | F.col("origin").startswith(iroot + "60HFRotatep45/images/")
                        | F.col("origin").startswith(iroot + "60HFRotaten45/images/"))
    t = IM.preprocess_images(IM.load_images(spread(raw)))
    return t.select(strip_root(F.col("path"), root).alias("sample_id"), "size", "tensor").where(F.col("sample_id").isNotNull())


def cutmix_images(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    batches = DS.stored_batches(spark, data_dir)
    pairs = S.pair_samples(batches, seed)
    plan = S.cutmix_plan(batches, seed)
    labels = DS.training_manifest(spark, data_dir).select("sample_id", "label")
    tensors = materialize(sample_tensors(spark, data_dir, training_only=True).withColumnRenamed("sample_id", "path"))
    return IM.cutmix_images(batches, pairs, plan, labels, tensors)


def cutmix_soft(spark: SparkSession, data_dir: str, num_mix: int = 1, beta: float = 1.0, prob: float = 1.0,
                seed: int = 0, num_classes: int = 18) -> DataFrame:
    """Per-sample CutMix over the whole training set: in each round a partner is
    drawn uniformly from all training samples (by an exact global rank), its box is
    pasted, and the soft target is blended by the share of kept pixels."""
    manifest = DS.training_manifest(spark, data_dir).where(F.col("split") == "train").select("sample_id", "label")
    tensors = sample_tensors(spark, data_dir, training_only=True)
    base = materialize(manifest.join(tensors, "sample_id"))
    keyed = base.select("sample_id", keyed_hex(seed, "soft_rank", F.col("sample_id")).alias("_h"))
    ranked = hash_rank(keyed, [], "_h", "sample_id", "idx").select("sample_id", "idx")
    n = base.count()
    pool = base.join(ranked, "sample_id").select(
        F.col("idx").alias("_pidx"), F.col("label").alias("_plabel"), F.col("tensor").alias("_ptensor")
    )
    cur = base.select(
        "sample_id", "label", "size", "tensor",
        F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                    lambda j: F.when(j == F.col("label"), 1.0).otherwise(0.0)).alias("target"),
    )
    for r in range(1, num_mix + 1):
        if beta <= 0:
            break
        h = keyed_hex(seed, "soft_mix", F.lit(r), F.col("sample_id"))
        drawn = cur.select(
            "*",
            (hex_uniform(h, 0) < F.lit(prob)).alias("_gate"),
            F.floor(hex_uniform(h, 8) * F.lit(n)).cast("long").alias("_pidx"),
            hex_uniform(h, 16).alias("_lam0"),
            F.floor(hex_uniform(h, 24) * F.col("size")).cast("int").alias("_cx"),
            F.floor(hex_uniform(keyed_hex(seed, "soft_cy", F.lit(r), F.col("sample_id")), 0) * F.col("size")).cast("int").alias("_cy"),
        )
        if beta != 1.0:
            from facetable.operators.sampling import beta_draw

            drawn = drawn.withColumn("_lam0", beta_draw(h, F.lit(float(beta))))
        half = F.floor(F.floor(F.col("size") * F.sqrt(F.lit(1.0) - F.col("_lam0"))) / 2).cast("int")
        boxed = drawn.join(pool, "_pidx", "left").select(
            "*",
            F.greatest(F.col("_cx") - half, F.lit(0)).alias("x1"), F.greatest(F.col("_cy") - half, F.lit(0)).alias("y1"),
            F.least(F.col("_cx") + half, F.col("size")).alias("x2"), F.least(F.col("_cy") + half, F.col("size")).alias("y2"),
        )
        on = F.col("_gate") & F.col("_ptensor").isNotNull()
        lam = F.lit(1.0) - (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1")) / (F.col("size") * F.col("size"))
        box = F.struct(*[F.when(on, F.col(c)).alias(c) for c in ("x1", "y1", "x2", "y2")])
        cur = boxed.select(
            "sample_id", "label", "size",
            IM._paste_udf("tensor", "_ptensor", "size", box).alias("tensor"),
            F.when(on, F.transform("target", lambda t, j: lam * t + (F.lit(1.0) - lam) * F.when(j == F.col("_plabel"), 1.0).otherwise(0.0)))
            .otherwise(F.col("target")).alias("target"),
        )
    return cur.select("sample_id", "label", "target", "tensor")


def extract_features(spark: SparkSession, data_dir: str, network=None, model_id: str = "seeded-conv-0") -> DataFrame:
    """Pooled features of every decoded image under a supplied frozen network
    (by default a small seeded convolutional network)."""
    net = network if network is not None else SeededConvNet(0)
    return _extract(sample_tensors(spark, data_dir), net, model_id)


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and predicted class of every decoded image under each supplied network."""
    return network_logits(sample_tensors(spark, data_dir), load_networks(read_table(spark, data_dir, "networks")))


def image_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map after each reduction of every decoded image under each supplied network."""
    return network_maps(sample_tensors(spark, data_dir), load_networks(read_table(spark, data_dir, "networks")))


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = 256, epochs: int = 3, seed: int = 0,
                     root: str = DATA_ROOT) -> DataFrame:
    """Each sample of both splits in every epoch, with its batch, place, label and tensor.
    Training tensors are augmented anew in each epoch (local contrast equalisation and lens
    distortion, each on about 30%), validation tensors are plain. Samples without a usable
    image are left out before batches are cut.

    Tensors are made where the pixels lie and stored once; only they are shuffled."""
    loaded = IM.load_images(spread(_images(spark, data_dir))).withColumn("sample_id", strip_root(F.col("path"), root))
    manifest = DS.training_manifest(spark, data_dir).select("split", "sample_id", "label")
    samples = materialize(manifest.join(IM.load_images(_images(spark, data_dir)).select(strip_root(F.col("path"), root).alias("sample_id")), "sample_id"))
    batches = None
    for split in ("train", "valid"):
        part = S.assign_batches(samples.where(F.col("split") == split), batch_size, epochs, seed=seed).withColumn("split", F.lit(split))
        batches = part if batches is None else batches.unionByName(part)
    pixels = loaded.join(samples.select("sample_id", "split"), "sample_id")
    planned = IM.clahe_od_plan(pixels.where("split = 'train'"), seed, epochs)
    size = F.round(F.lit(224.0) * F.col("height") / F.lit(512.0)).cast("int").alias("size")
    augmented = IM.apply_plan(planned, "clahe_od", ["clahe_applied", "clip", "distort_applied", "k"], ["sample_id", "epoch", size])
    plain = IM.preprocess_images(pixels.where("split = 'valid'")).withColumn("sample_id", strip_root(F.col("path"), root))
    plain = plain.select("sample_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), "size", "tensor")
    tensors = materialize(augmented.unionByName(plain))
    rows = batches.join(samples.select("sample_id", "label"), "sample_id").join(tensors, ["epoch", "sample_id"])
    return rows.select("split", "epoch", "batch_id", "pos", "sample_id", "label", "size", "tensor")
