"""Pixel jobs: exact steps checked against slow scalar versions written here,
identities of the geometric steps, and the laws of the augmentation plans."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetable.operators import images as IM
from facetable.operators import kernels as K
from facetable.plans import images as PI


def _slow_bilinear(img, out_h, out_w):
    """Pixel-by-pixel bilinear resize with half-pixel centres and clamped edges."""
    h, w, c = img.shape
    out = np.zeros((out_h, out_w, c))
    for oy in range(out_h):
        sy = min(max((oy + 0.5) * h / out_h - 0.5, 0), h - 1)
        y0 = int(np.floor(sy))
        y1 = min(y0 + 1, h - 1)
        for ox in range(out_w):
            sx = min(max((ox + 0.5) * w / out_w - 0.5, 0), w - 1)
            x0 = int(np.floor(sx))
            x1 = min(x0 + 1, w - 1)
            for ch in range(c):
                top = img[y0, x0, ch] * (1 - (sx - x0)) + img[y0, x1, ch] * (sx - x0)
                bot = img[y1, x0, ch] * (1 - (sx - x0)) + img[y1, x1, ch] * (sx - x0)
                out[oy, ox, ch] = top * (1 - (sy - y0)) + bot * (sy - y0)
    return out


def test_preprocess_matches_slow_bilinear(spark, sf001):
    loaded = PI.load_images(spark, sf001).limit(20).collect()
    tensors = {r["path"]: r for r in PI.preprocess_images(spark, sf001).collect()}
    for r in loaded:
        h, w = r["height"], r["width"]
        img = np.frombuffer(r["bgr"], np.uint8).reshape(h, w, 3).astype(np.float64)
        y0 = int(np.floor(50 * h / 512 + 0.5))
        s = int(np.floor(224 * h / 512 + 0.5))
        want = _slow_bilinear(img[y0:, :], s, s)[:, :, ::-1].transpose(2, 0, 1)
        t = tensors[r["path"]]
        got = np.frombuffer(t["tensor"], np.uint8).reshape(3, s, s).astype(np.float64)
        assert t["size"] == s
        assert np.abs(got - want).max() <= 1.0


def test_constant_colour_stays(spark):
    img = np.zeros((32, 24, 3), np.uint8)
    img[:] = (10, 20, 30)
    df = spark.createDataFrame([("p", 32, 24, img.tobytes())], "path string, height int, width int, bgr binary")
    t = IM.preprocess_images(df).first()
    out = np.frombuffer(t["tensor"], np.uint8).reshape(3, 14, 14)
    assert (out[0] == 30).all() and (out[1] == 20).all() and (out[2] == 10).all()


def test_geometric_identities():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, (16, 12, 3)).astype(np.uint8)
    assert (K.mirror(K.mirror(img)) == img).all()
    assert (K.rotate(img, 0.0) == img).all()
    assert (K.optical_distortion(img, 0.0) == img).all()
    assert (K.grid_distortion(img, [1.0] * 5, [1.0] * 5) == img).all()
    assert (K.perspective(img, [0.0] * 8) == img).all()
    assert (K.resize_bilinear(img, 16, 12) == img).all()
    assert (K.median_blur(np.full((5, 5, 3), 7, np.uint8), 3) == 7).all()


def test_cutout_only_touches_holes():
    rng = np.random.default_rng(1)
    img = rng.integers(1, 256, (14, 12, 3)).astype(np.uint8)
    out = K.cutout(img, [(0, 0), (5, 7)], 2)
    mask = np.zeros((14, 12), bool)
    mask[0:2, 0:2] = True
    mask[7:9, 5:7] = True
    assert (out[mask] == 0).all()
    assert (out[~mask] == img[~mask]).all()


def test_cutout_gate_and_identity(spark, sf001):
    cut = PI.augment_cutout(spark, sf001)
    pre = PI.preprocess_images(spark, sf001).select("path", F.col("tensor").alias("plain"))
    rows = cut.join(pre, "path").collect()
    share = np.mean([r["applied"] for r in rows])
    assert 0.4 < share < 0.6
    assert all(r["tensor"] == r["plain"] for r in rows if not r["applied"])
    again = {r["path"]: r["tensor"] for r in PI.augment_cutout(spark, sf001).collect()}
    assert all(again[r["path"]] == r["tensor"] for r in rows)


def test_random_crop_window_inside(spark, sf001):
    plan = IM.random_crop_plan(PI.load_images(spark, sf001)).collect()
    for r in plan:
        assert 0 <= r["top"] <= r["crop_h"] - r["win_h"]
        assert 0 <= r["left"] <= r["crop_w"] - r["win_w"]


def test_load_images_three_channels(spark):
    grey = bytes([5, 6, 7, 8])
    bgra = bytes([1, 2, 3, 255] * 4)
    df = spark.createDataFrame(
        [
            ("file:///r/a%20b.png", 2, 2, 1, 0, grey),
            ("file:///r/c.png", 2, 2, 4, 24, bgra),
            ("file:///r/bad.jpg", -1, -1, -1, -1, b""),
        ],
        "origin string, height int, width int, nChannels int, mode int, data binary",
    )
    got = {r["path"]: r["bgr"] for r in IM.load_images(df).collect()}
    assert got["file:/r/a b.png"] == bytes([5, 5, 5, 6, 6, 6, 7, 7, 7, 8, 8, 8])
    assert got["file:/r/c.png"] == bytes([1, 2, 3] * 4)
    assert IM.image_quarantine(df).count() == 1


def test_paste_box_uses_partner_inside_box():
    own = bytes(range(3 * 4 * 4))
    partner = bytes([200] * 48)
    out = np.frombuffer(K.paste_box(own, partner, 4, (1, 2, 3, 4)), np.uint8).reshape(3, 4, 4)
    ref = np.frombuffer(own, np.uint8).reshape(3, 4, 4)
    assert (out[:, 2:4, 1:3] == 200).all()
    mask = np.ones((4, 4), bool)
    mask[2:4, 1:3] = False
    assert (out[:, mask] == ref[:, mask]).all()


def test_cutmix_images_laws(spark, sf001):
    rows = PI.cutmix_images(spark, sf001).collect()
    mixed = [r for r in rows if r["lam"] is not None]
    assert mixed and all(r["label_b"] is not None for r in mixed)
    assert all(r["label_b"] is None for r in rows if r["lam"] is None)


def test_make_variants_copies(spark, sf001):
    rows = PI.make_variants(spark, sf001).limit(30).collect()
    loaded = {r["path"]: r for r in PI.load_images(spark, sf001).collect()}
    for r in rows:
        src = loaded[r["path"]]
        img = np.frombuffer(src["bgr"], np.uint8).reshape(src["height"], src["width"], 3)
        out = np.frombuffer(r["bgr"], np.uint8).reshape(src["height"], src["width"], 3)
        if r["variant"] == "mirror":
            assert (out == img[:, ::-1]).all()
        elif r["variant"] == "blur":
            assert r["param"] in (3.0, 5.0)
        else:
            assert -30 <= r["param"] <= 30


def test_random_crop_matches_window_resize(spark, sf001):
    loaded = {r["path"]: r for r in PI.load_images(spark, sf001).collect()}
    plan = {(r["path"], r["epoch"]): r for r in IM.random_crop_plan(PI.load_images(spark, sf001)).collect()}
    out = PI.augment_random_crop(spark, sf001).where("applied").limit(15).collect()
    assert out
    for r in out:
        src = loaded[r["path"]]
        p = plan[(r["path"], r["epoch"])]
        h, w = src["height"], src["width"]
        img = np.frombuffer(src["bgr"], np.uint8).reshape(h, w, 3).astype(np.float64)
        crop = img[int(np.floor(50 * h / 512 + 0.5)):, :]
        win = crop[p["top"]:p["top"] + p["win_h"], p["left"]:p["left"] + p["win_w"]]
        s = int(np.floor(224 * h / 512 + 0.5))
        want = _slow_bilinear(win, s, s)[:, :, ::-1].transpose(2, 0, 1)
        got = np.frombuffer(r["tensor"], np.uint8).reshape(3, s, s).astype(np.float64)
        assert np.abs(got - want).max() <= 1.0


def test_clahe_raises_local_contrast():
    rng = np.random.default_rng(4)
    base = np.full((64, 48, 3), 120, np.uint8)
    img = np.clip(base.astype(int) + rng.integers(-6, 7, base.shape), 0, 255).astype(np.uint8)
    out = K.clahe(img, 10.0)
    assert out.shape == img.shape and out.dtype == np.uint8
    lum = lambda a: K.bgr_to_lab(a)[..., 0]
    assert lum(out).std() > lum(img).std()


def test_lab_round_trip():
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, (8, 8, 3)).astype(np.uint8)
    assert np.abs(K.lab_to_bgr(K.bgr_to_lab(img)).astype(int) - img).max() <= 1


def test_oversample_copies(spark, sf001):
    from facetable.plans import datasets as DS

    plan = DS.oversample_plan(spark, sf001, extra_copies=True).where("source_path IS NOT NULL").collect()
    by_variant = {}
    for r in plan:
        by_variant.setdefault(r["variant"], []).append(r["angle"])
    assert set(by_variant) == {"HRp45", "HRn45", "HF", "Rn", "Rp"}
    assert all(15 <= a <= 45 for a in by_variant["HRp45"] + by_variant["Rp"])
    assert all(a == -45 for a in by_variant["HRn45"]) and all(-45 <= a <= -15 for a in by_variant["Rn"])
    loaded = {r["path"]: r for r in PI.load_images(spark, sf001).collect()}
    copies = PI.oversample_images(spark, sf001, extra_copies=True).where("variant IN ('HF', 'HRn45')").limit(20).collect()
    for r in copies:
        src = loaded[r["source_path"]]
        img = np.frombuffer(src["bgr"], np.uint8).reshape(src["height"], src["width"], 3)
        out = np.frombuffer(r["bgr"], np.uint8).reshape(src["height"], src["width"], 3)
        want = K.mirror(img) if r["variant"] == "HF" else K.mirror(K.rotate(img, -45.0))
        assert (out == want).all()


def test_training_batches_hold_whole_batches_in_one_file(spark, sf001):
    from facetable.plans import outputs

    rows = outputs.training_batches(spark, sf001, batch_size=40, epochs=2)
    batches = rows.withColumn("file", F.input_file_name()).groupBy("split", "epoch", "batch_id").agg(
        F.count("*").alias("n"), F.min("pos").alias("low"), F.max("pos").alias("high"), F.countDistinct("file").alias("files")
    ).collect()
    assert all(b.files == 1 and b.low == 0 and b.high == b.n - 1 for b in batches)
    assert {(b.split, b.epoch) for b in batches} == {(s, e) for s in ("train", "valid") for e in (1, 2)}
    for split in ("train", "valid"):
        sizes = [b.n for b in sorted(batches, key=lambda b: b.batch_id) if b.split == split and b.epoch == 1]
        assert set(sizes[:-1]) <= {40}
    plain = PI.sample_tensors(spark, sf001).select("sample_id", F.col("tensor").alias("plain"))
    same = rows.join(plain, "sample_id").groupBy("split").agg(F.avg((F.col("tensor") == F.col("plain")).cast("double")).alias("same"), F.count("*").alias("n"))
    same = {r.split: r for r in same.collect()}
    assert same["valid"].same == 1 and abs(same["train"].same - 0.49) < 0.08
    assert sum(r.n for r in same.values()) == rows.count() == rows.select("split", "epoch", "sample_id").distinct().count()


def test_missing_copies_are_made_once(spark, sf001, tmp_path):
    from facetable.plans import datasets as DS
    from facetable.plans import outputs

    # The listing lacks the copies of one tree.
    for name in ("profiles", "images"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    listing = spark.read.parquet(f"{sf001}/image_files.parquet")
    listing.where("NOT contains(path, '60HFRotaten45')").write.parquet(str(tmp_path / "image_files.parquet"))
    folder, trees = str(tmp_path), str(tmp_path / "trees")
    plan = {r.out_path: r for r in DS.oversample_plan(spark, folder).where("source_path IS NOT NULL").collect()}
    loaded = {r.path: r for r in PI.load_images(spark, folder).collect()}
    first = {r.out_path: r for r in outputs.refresh_copies(spark, folder, trees).collect()}
    assert set(first) == set(plan)
    for path, r in first.items():
        source = loaded.get(r.source_path)
        assert r.action == ("kept" if plan[path].exists else "written" if source else "unreadable")
        assert r.variant == plan[path].variant and r.source_path == plan[path].source_path
        if r.action != "written":
            assert r.height is None and r.width is None and r.bgr is None
    written = [r for r in first.values() if r.action == "written"]
    assert written
    for r in written[:10]:
        source = loaded[r.source_path]
        image = np.frombuffer(source.bgr, np.uint8).reshape(source.height, source.width, 3)
        assert bytes(r.bgr) == K.mirror(K.rotate(image, plan[r.out_path].angle)).tobytes()
    again = outputs.refresh_copies(spark, folder, trees).groupBy("action").count().collect()
    assert "written" not in {r.action for r in again} and sum(r["count"] for r in again) == len(plan)
