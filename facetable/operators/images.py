"""Image-table jobs: checked three-channel tables, preprocessing, augmentations,
offline copies, CutMix and feature extraction.

Each job has two stages. The plan stage draws every gate and parameter into
columns with native expressions over keyed hashes, so plans are reproducible,
auditable and independent of partitioning. The apply stage is one Arrow-batched
Python function per job that runs the pixel steps with NumPy, with no shuffle;
only rows that need pixel work reach Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetable.functions.keyed import hex_uniform, keyed_hex
from facetable.operators import kernels as K
from facetable.session import ship_package
from facetable.sources.tables import DATA_ROOT, image_root


def _round(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("int")


def image_path(origin: Column) -> Column:
    """The listing path of an image reader origin: 'file:///' as 'file:/', '%20' as a space."""
    return F.replace(F.regexp_replace(origin, r"^file:///", "file:/"), F.lit("%20"), F.lit(" "))


def _valid(df: DataFrame) -> Column:
    return (
        (F.col("height") > 0) & (F.col("width") > 0) & F.col("nChannels").isin(1, 3, 4)
        & (F.length("data") == F.col("height") * F.col("width") * F.col("nChannels"))
    )


@F.pandas_udf(T.BinaryType())
def _to_bgr(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    return pd.Series(
        [None if d is None else K.to_bgr3(d, int(h), int(w), int(c)).tobytes() for d, h, w, c in zip(data, height, width, channels)]
    )


def load_images(images: DataFrame) -> DataFrame:
    """Valid decoded images as (path, height, width, bgr) with three B, G, R bytes
    per pixel, in one pass over the table. Only the bytes of grey and BGRA images
    are sent to the Arrow conversion."""
    ship_package(images.sparkSession)
    other = F.when(F.col("nChannels") != 3, F.col("data"))
    return images.where(_valid(images)).select(
        image_path(F.col("origin")).alias("path"), "height", "width",
        F.coalesce(_to_bgr(other, "height", "width", "nChannels"), "data").alias("bgr"),
    )


def image_quarantine(images: DataFrame) -> DataFrame:
    return images.where(~F.coalesce(_valid(images), F.lit(False))).select(
        "origin", "height", "width", "nChannels", "mode", F.lit("undecodable or inconsistent image").alias("reason")
    )


def image_format_report(images: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    iroot = image_root(root)
    rel = F.when(F.col("origin").startswith(iroot), F.substring("origin", len(iroot) + 1, 1 << 30))
    tree = F.get(F.split(rel, "/"), 0)
    return images.select(tree.alias("tree"), "mode", "nChannels", "height", "width").groupBy(
        "tree", "mode", "nChannels", "height", "width"
    ).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- apply stage


def _pipeline(kind: str, img: np.ndarray, plan) -> np.ndarray:
    """The pixel steps of one job after the fixed crop, before the resize."""
    if kind == "cutout":
        if plan["applied"]:
            img = K.cutout(img, [(h["x"], h["y"]) for h in plan["holes"]], int(plan["side"]))
    elif kind == "random_crop":
        if plan["applied"]:
            t, l = int(plan["top"]), int(plan["left"])
            img = img[t:t + int(plan["win_h"]), l:l + int(plan["win_w"])]
    elif kind == "clahe_od":
        if plan["clahe_applied"]:
            img = K.clahe(img, float(plan["clip"]))
        if plan["distort_applied"]:
            img = K.optical_distortion(img, float(plan["k"]))
    elif kind == "clahe_cc":
        if plan["clahe_applied"]:
            img = K.clahe(img, float(plan["clip"]))
        if plan["crop_applied"]:
            img = K.centre_crop(img, int(plan["win_h"]), int(plan["win_w"]))
    elif kind == "grid_perspective":
        if plan["grid_applied"]:
            img = K.grid_distortion(img, list(plan["x_stretch"]), list(plan["y_stretch"]))
        if plan["perspective_applied"]:
            img = K.perspective(img, list(plan["offsets"]))
    elif kind != "none":
        raise ValueError(f"unknown pipeline {kind!r}")
    return img


def _tensor_udf(kind: str):
    """An Arrow UDF: (bgr, height, width, plan) -> channels-first RGB tensor of the
    cropped, transformed and resized image."""

    @F.pandas_udf(T.BinaryType())
    def apply(bgr: pd.Series, height: pd.Series, width: pd.Series, plan: pd.DataFrame) -> pd.Series:
        out = []
        for i, (data, h, w) in enumerate(zip(bgr, height, width)):
            h, w = int(h), int(w)
            img = K.crop(K.from_bytes(data, h, w), K.face_box(h, w))
            img = _pipeline(kind, img, plan.iloc[i])
            s = K.model_side(h)
            out.append(K.to_chw_rgb(K.resize_bilinear(img, s, s)))
        return pd.Series(out)

    return apply


def _with_epochs(images: DataFrame, epochs: int) -> DataFrame:
    return images.select("*", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))


def _crop_dims():
    y0 = _round(F.lit(50.0) * F.col("height") / F.lit(512.0))
    return (F.col("height") - y0).alias("crop_h"), F.col("width").alias("crop_w")


def preprocess_images(loaded: DataFrame) -> DataFrame:
    """Crop to the face box, resize to the square model input, channels-first RGB."""
    ship_package(loaded.sparkSession)
    plan = F.struct(F.lit(0).alias("unused"))
    return loaded.select(
        "path",
        _round(F.lit(224.0) * F.col("height") / F.lit(512.0)).alias("size"),
        _tensor_udf("none")("bgr", "height", "width", plan).alias("tensor"),
    )


def _u(h: Column, offset: int) -> Column:
    return hex_uniform(h, offset)


def cutout_plan(loaded: DataFrame, seed: int = 0, epochs: int = 1, p: float = 0.5, holes: int = 8) -> DataFrame:
    """Per image and epoch: the gate and `holes` square holes inside the crop."""
    df = _with_epochs(loaded, epochs).select("*", *_crop_dims())
    side = F.greatest(F.lit(1), _round(F.lit(8.0) * F.col("height") / F.lit(512.0)))
    df = df.select("*", keyed_hex(seed, "cutout", F.col("epoch"), F.col("path")).alias("_h"), side.alias("side"))

    def hole(i):
        hh = keyed_hex(seed, "hole", F.col("epoch"), F.col("path"), i)
        return F.struct(
            F.floor(_u(hh, 0) * (F.col("crop_w") - F.col("side") + 1)).cast("int").alias("x"),
            F.floor(_u(hh, 8) * (F.col("crop_h") - F.col("side") + 1)).cast("int").alias("y"),
        )

    return df.select(
        "*", (_u(F.col("_h"), 0) < F.lit(p)).alias("applied"),
        F.transform(F.sequence(F.lit(0), F.lit(holes - 1)), hole).alias("holes"),
    ).drop("_h")


def random_crop_plan(loaded: DataFrame, seed: int = 0, epochs: int = 1, p: float = 0.5) -> DataFrame:
    """Per image and epoch: the gate and a window 350 x 200 (scaled) inside the crop."""
    df = _with_epochs(loaded, epochs).select("*", *_crop_dims())
    wh = F.least(_round(F.lit(350.0) * F.col("height") / F.lit(512.0)), F.col("crop_h"))
    ww = F.least(_round(F.lit(200.0) * F.col("width") / F.lit(384.0)), F.col("crop_w"))
    df = df.select("*", keyed_hex(seed, "random_crop", F.col("epoch"), F.col("path")).alias("_h"),
                   wh.alias("win_h"), ww.alias("win_w"))
    return df.select(
        "*", (_u(F.col("_h"), 0) < F.lit(p)).alias("applied"),
        F.floor(_u(F.col("_h"), 8) * (F.col("crop_h") - F.col("win_h") + 1)).cast("int").alias("top"),
        F.floor(_u(F.col("_h"), 16) * (F.col("crop_w") - F.col("win_w") + 1)).cast("int").alias("left"),
    ).drop("_h")


def clahe_od_plan(loaded: DataFrame, seed: int = 0, epochs: int = 1, p: float = 0.3,
                  clip=(5.0, 15.0), distort: float = 0.65) -> DataFrame:
    """Gates, CLAHE clip and lens distortion coefficient per image and epoch."""
    df = _with_epochs(loaded, epochs).select("*", keyed_hex(seed, "clahe_od", F.col("epoch"), F.col("path")).alias("_h"))
    return df.select(
        "*",
        (_u(F.col("_h"), 0) < F.lit(p)).alias("clahe_applied"),
        (F.lit(clip[0]) + F.lit(clip[1] - clip[0]) * _u(F.col("_h"), 8)).alias("clip"),
        (_u(F.col("_h"), 16) < F.lit(p)).alias("distort_applied"),
        (F.lit(-distort) + F.lit(2 * distort) * _u(F.col("_h"), 24)).alias("k"),
    ).drop("_h")


def clahe_cc_plan(loaded: DataFrame, seed: int = 0, epochs: int = 1, p: float = 0.5, clip=(5.0, 15.0)) -> DataFrame:
    """Gates, CLAHE clip and the fixed centre window (300 x 160, scaled)."""
    df = _with_epochs(loaded, epochs).select("*", keyed_hex(seed, "clahe_cc", F.col("epoch"), F.col("path")).alias("_h"))
    return df.select(
        "*",
        (_u(F.col("_h"), 0) < F.lit(p)).alias("clahe_applied"),
        (F.lit(clip[0]) + F.lit(clip[1] - clip[0]) * _u(F.col("_h"), 8)).alias("clip"),
        (_u(F.col("_h"), 16) < F.lit(p)).alias("crop_applied"),
        _round(F.lit(300.0) * F.col("height") / F.lit(512.0)).alias("win_h"),
        _round(F.lit(160.0) * F.col("width") / F.lit(384.0)).alias("win_w"),
    ).drop("_h")


def _normal(h: Column, offset: int) -> Column:
    """A standard normal draw from two uniforms of a digest (Box-Muller)."""
    u1 = F.greatest(_u(h, offset), F.lit(1e-12))
    u2 = _u(h, offset + 8)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)


def grid_perspective_plan(loaded: DataFrame, seed: int = 0, epochs: int = 1, p: float = 0.5, steps: int = 5,
                          limit: float = 0.3, scale=(0.05, 0.1)) -> DataFrame:
    """Gates, per-cell stretches of the grid distortion and corner offsets of the
    perspective warp (|N(0, sigma)|, sigma uniform in `scale`)."""
    df = _with_epochs(loaded, epochs).select("*", keyed_hex(seed, "grid_persp", F.col("epoch"), F.col("path")).alias("_h"))

    def stretch(axis):
        def draw(i):
            return F.lit(1.0) + F.lit(-limit) + F.lit(2 * limit) * _u(keyed_hex(seed, axis, F.col("epoch"), F.col("path"), i), 0)
        return F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), draw)

    sigma = F.lit(scale[0]) + F.lit(scale[1] - scale[0]) * _u(F.col("_h"), 16)

    def offset(i):
        return F.abs(_normal(keyed_hex(seed, "corner", F.col("epoch"), F.col("path"), i), 0)) * sigma

    return df.select(
        "*",
        (_u(F.col("_h"), 0) < F.lit(p)).alias("grid_applied"),
        stretch("grid_x").alias("x_stretch"),
        stretch("grid_y").alias("y_stretch"),
        (_u(F.col("_h"), 8) < F.lit(p)).alias("perspective_applied"),
        F.transform(F.sequence(F.lit(0), F.lit(7)), offset).alias("offsets"),
    ).drop("_h")


def apply_plan(planned: DataFrame, kind: str, plan_cols: list[str], keep: list[str]) -> DataFrame:
    """Run one job's pixel pipeline on planned rows: crop, steps, resize, layout."""
    ship_package(planned.sparkSession)
    plan = F.struct(*[F.col(c) for c in plan_cols])
    return planned.select(*keep, _tensor_udf(kind)("bgr", "height", "width", plan).alias("tensor"))


# ---------------------------------------------------------------- full-image copies

# Offline copy variants: mirrored, median-blurred, rotated.
VARIANTS = ["mirror", "blur", "rotate"]


@F.pandas_udf(T.BinaryType())
def _copy_udf(bgr: pd.Series, height: pd.Series, width: pd.Series, plan: pd.DataFrame) -> pd.Series:
    out = []
    for i, (data, h, w) in enumerate(zip(bgr, height, width)):
        img = K.from_bytes(data, int(h), int(w))
        op = plan["op"].iloc[i]
        if op == "mirror":
            img = K.mirror(img)
        elif op == "blur":
            img = K.median_blur(img, int(plan["kernel"].iloc[i]))
        elif op == "rotate":
            img = K.rotate(img, float(plan["angle"].iloc[i]))
        elif op == "rotate_mirror":
            img = K.mirror(K.rotate(img, float(plan["angle"].iloc[i])))
        else:
            raise ValueError(f"unknown copy {op!r}")
        out.append(np.ascontiguousarray(img).tobytes())
    return pd.Series(out)


def make_variants(loaded: DataFrame, seed: int = 0, max_angle: float = 30.0) -> DataFrame:
    """Three copies per image: mirrored, median-blurred with kernel 3 or 5, and
    rotated by a uniform angle in [-max_angle, max_angle]."""
    ship_package(loaded.sparkSession)
    v = loaded.select("*", F.explode(F.array(*[F.lit(x) for x in VARIANTS])).alias("variant"))
    h = keyed_hex(seed, "variant", F.col("variant"), F.col("path"))
    planned = v.select(
        "*",
        F.when(_u(h, 0) < 0.5, F.lit(3)).otherwise(F.lit(5)).alias("kernel"),
        (F.lit(-max_angle) + F.lit(2 * max_angle) * _u(h, 8)).alias("angle"),
    )
    plan = F.struct(F.col("variant").alias("op"), "kernel", "angle")
    return planned.select(
        "path", "variant",
        F.when(F.col("variant") == "blur", F.col("kernel").cast("double"))
        .when(F.col("variant") == "rotate", F.col("angle")).alias("param"),
        "height", "width",
        _copy_udf("bgr", "height", "width", plan).alias("bgr"),
    )


def oversample_images(plan: DataFrame, loaded: DataFrame) -> DataFrame:
    """The planned copies of each source image (rotate-then-mirror by default),
    named by the plan."""
    ship_package(loaded.sparkSession)
    src = plan.where(F.col("source_path").isNotNull()).join(
        loaded.withColumnRenamed("path", "source_path"), "source_path"
    )
    from facetable.operators.dataset import copy_operation

    p = F.struct(copy_operation(F.col("variant")).alias("op"), F.lit(0).alias("kernel"), F.col("angle"))
    return src.select(
        "profile", "stem", "variant", "source_path", "out_path", "angle", "height", "width",
        _copy_udf("bgr", "height", "width", p).alias("bgr"),
    )


# ---------------------------------------------------------------- CutMix


@F.pandas_udf(T.BinaryType())
def _paste_udf(own: pd.Series, partner: pd.Series, size: pd.Series, box: pd.DataFrame) -> pd.Series:
    out = []
    for i, (a, b, s) in enumerate(zip(own, partner, size)):
        bx = box.iloc[i]
        if b is None or pd.isna(bx["x1"]):
            out.append(a)
        else:
            out.append(K.paste_box(a, b, int(s), (int(bx["x1"]), int(bx["y1"]), int(bx["x2"]), int(bx["y2"]))))
    return pd.Series(out)


def cutmix_images(batches: DataFrame, pairs: DataFrame, plan: DataFrame, labels: DataFrame, tensors: DataFrame,
                  grid: int | None = None) -> DataFrame:
    """Paste each partner's box into the samples of applied batches. The plan's box counts
    pixels. With `grid` it lies on a grid of so many cells a side and is scaled to each
    tensor, so that tensors of all sizes get the same share of the partner.

    Two joins bring the own and the partner tensor to each (epoch, sample) row;
    the batch plan has one row per batch and joins on (epoch, batch_id).
    """
    ship_package(tensors.sparkSession)
    own = tensors.select(F.col("path").alias("_own_path"), F.col("size"), F.col("tensor").alias("_own"))
    other = tensors.select(F.col("path").alias("_partner_path"), F.col("tensor").alias("_partner"))
    lab = labels.select("sample_id", "label")
    plab = labels.select(F.col("sample_id").alias("partner_id"), F.col("label").alias("_plabel"))
    rows = (
        pairs.join(plan, ["epoch", "batch_id"])
        .join(lab, "sample_id")
        .join(plab, "partner_id", "left")
        .join(own, F.col("sample_id") == F.col("_own_path"))
        .join(other, F.col("partner_id") == F.col("_partner_path"), "left")
    )
    on = F.col("applied") & F.col("_partner").isNotNull()
    scaled = lambda c: _round(F.col(c) * F.col("size") / F.lit(float(grid))) if grid else F.col(c)
    box = F.struct(*[F.when(on, scaled(c)).alias(c) for c in ("x1", "y1", "x2", "y2")])
    return rows.select(
        "epoch", "sample_id", "batch_id", "label",
        F.when(on, F.col("_plabel")).alias("label_b"),
        F.when(on, F.col("lam")).alias("lam"),
        _paste_udf("_own", "_partner", "size", box).alias("tensor"),
    )
