"""Readers and writers over real files made in a temporary folder."""

import os
import struct
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from facetable.operators import images as IM
from facetable.sources import sinks, tables


def _png(path, width, height, color_type, pixels):
    """Write a minimal PNG; pixels is a flat bytes object, rows without filters."""
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    raw = b"".join(b"\x00" + pixels[y * width * channels:(y + 1) * width * channels] for y in range(height))

    def chunk(kind, data):
        c = struct.pack(">I", len(data)) + kind + data
        return c + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def image_dir():
    d = tempfile.mkdtemp(prefix="imgs-")
    person = os.path.join(d, "train", "images", "000001_female_Asian_45")
    os.makedirs(person)
    _png(os.path.join(person, "mask1.png"), 2, 2, 2, bytes([10, 20, 30] * 4))
    _png(os.path.join(person, "mask2.png"), 2, 2, 6, bytes([1, 2, 3, 255] * 4))
    _png(os.path.join(person, "normal.png"), 2, 2, 0, bytes([9, 8, 7, 6]))
    _png(os.path.join(person, "a b.png"), 1, 1, 2, bytes([1, 1, 1]))
    with open(os.path.join(person, "bad.jpg"), "w") as f:
        f.write("made-up text that is not an image")
    for hidden in ("._mask1.png", ".h.png", "_x.png"):
        _png(os.path.join(person, hidden), 1, 1, 2, bytes([0, 0, 0]))
    open(os.path.join(person, "empty.png"), "wb").close()
    return d


def test_listing_skips_hidden_and_empty(spark, image_dir):
    names = {os.path.basename(r["path"]) for r in tables.list_files(spark, image_dir).collect()}
    assert names == {"mask1.png", "mask2.png", "normal.png", "a b.png", "bad.jpg"}


def test_image_reader_and_checked_table(spark, image_dir):
    raw = tables.read_images(spark, image_dir)
    by_name = {r["origin"].rsplit("/", 1)[1]: r for r in raw.collect()}
    assert by_name["mask1.png"]["mode"] == 16 and bytes(by_name["mask1.png"]["data"][:3]) == bytes([30, 20, 10])
    assert by_name["mask2.png"]["nChannels"] == 4
    assert by_name["normal.png"]["nChannels"] == 1
    assert by_name["bad.jpg"]["height"] == -1
    assert "a%20b.png" in by_name
    loaded = {r["path"]: r for r in IM.load_images(raw).collect()}
    listed = {r["path"] for r in tables.list_files(spark, image_dir).collect()}
    assert set(loaded) <= listed
    assert len(loaded) == 4
    assert IM.image_quarantine(raw).count() == 1


def test_profile_csv(spark, tmp_path):
    p = tmp_path / "train.csv"
    p.write_text("id,gender,race,age,path\n000001,female,Asian,45,000001_female_Asian_45\n2,male,Asian,x,000002_male_Asian_30\n")
    rows = tables.read_profiles_csv(spark, str(p)).orderBy("path").collect()
    assert rows[0]["id"] == "000001" and rows[0]["age"] == 45
    assert rows[1]["age"] is None


def test_manifest_csv_keeps_line_order(spark, tmp_path):
    p = tmp_path / "info.csv"
    ids = [f"{i:04d}.jpg" for i in range(200)][::-1]
    p.write_text("ImageID,ans\n" + "".join(f"{x},0\n" for x in ids))
    rows = tables.read_manifest_csv(spark, str(p)).orderBy("row_idx").collect()
    assert [r["ImageID"] for r in rows] == ids
    assert [r["row_idx"] for r in rows] == list(range(200))


def test_submission_csv_order(spark, tmp_path):
    sub = spark.createDataFrame([(0, "c.jpg", 9), (1, "a.jpg", 4), (2, "b.jpg", 17)], "row_idx long, ImageID string, ans int")
    out = str(tmp_path / "sub")
    sinks.write_ordered_csv(sub.repartition(3), out, "row_idx", ["ImageID", "ans"], single_file=True)
    files = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as f:
        assert f.read().splitlines() == ["ImageID,ans", "c.jpg,9", "a.jpg,4", "b.jpg,17"]


def test_merge_by_key_is_idempotent_and_order_free(spark, sf001, tmp_path):
    from facetable.operators import logs as LG

    scores = tables.read_table(spark, sf001, "scores")
    a, b = scores.randomSplit([0.5, 0.5], seed=3)
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    key = LG.SCORE_KEY
    sinks.merge_by_key(spark, a, t1, key, LG.compact_score_log)
    sinks.merge_by_key(spark, b, t1, key, LG.compact_score_log)
    sinks.merge_by_key(spark, b, t1, key, LG.compact_score_log)
    sinks.merge_by_key(spark, scores, t2, key, LG.compact_score_log)
    x = sinks.read_current(spark, t1)
    y = sinks.read_current(spark, t2)
    assert x.count() == y.count() == LG.compact_score_log(scores).count()
    assert x.exceptAll(y).count() == 0
