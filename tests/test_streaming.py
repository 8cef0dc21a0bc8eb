"""Streams fed in shuffled parts over two runs (a stop and a restart) end with
the same table as the batch job over the whole input."""

import json
import os
import tempfile
from datetime import datetime, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from facetable.operators import history as H
from facetable.plans import datasets as DS
from facetable.plans import models as MD
from facetable.plans import runs as R
from facetable.sources.tables import read_table
from facetable.streaming import jobs as J

from oracle import _close, _key, rows_of_spark


def _land(src_dir, name, landing, parts, seed=0):
    """Write the table's rows, shuffled, as `parts` files under landing/name."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    idx = np.random.default_rng(seed).permutation(t.num_rows)
    os.makedirs(os.path.join(landing, name), exist_ok=True)
    chunks = np.array_split(idx, parts)
    return [t.take(c) for c in chunks]


def _write(landing, name, i, table):
    pq.write_table(table, os.path.join(landing, name, f"part-{i:03d}.parquet"))


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    assert len(ra) == len(rb)
    for x, y in zip(sorted(ra, key=_key), sorted(rb, key=_key)):
        assert _close(x, y), f"{x} != {y}"


@pytest.mark.parametrize("name,table", [
    ("labelled_files", "image_files"),
    ("epoch_history", "batch_metrics"),
    ("run_monitor", "batch_metrics"),
    ("score_metrics", "scores"),
    ("eval_predictions", "features"),
])
def test_stream_restart_matches_batch(spark, odd, name, table):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = _land(odd, table, landing, 4, seed=len(name))
    configs = H.run_config_table(read_table(spark, odd, "run_configs"))

    def run():
        if name == "labelled_files":
            J.label_files_stream(spark, landing, out, max_files=1)
        elif name == "epoch_history":
            J.epoch_history_stream(spark, landing, out, max_files=1)
        elif name == "run_monitor":
            J.early_stop_stream(spark, landing, out, configs, max_files=1)
        elif name == "score_metrics":
            J.score_metrics_stream(spark, landing, out, max_files=1)
        else:
            J.eval_predictions_stream(spark, landing, out, read_table(spark, odd, "eval_manifest"),
                                      read_table(spark, odd, "heads"), max_files=1)

    for i in range(2):
        _write(landing, table, i, parts[i])
    run()
    for i in range(2, 4):
        _write(landing, table, i, parts[i])
    run()
    run()
    if name == "labelled_files":
        _same(DS.labelled_files(spark, odd), J.labelled_table(spark, out))
    elif name == "epoch_history":
        _same(R.epoch_history(spark, odd), J.read_result(spark, out))
    elif name == "run_monitor":
        _same(R.run_monitor(spark, odd), J.read_result(spark, out))
    elif name == "score_metrics":
        acc = R.accuracy(spark, odd)
        ce = R.cross_entropy(spark, odd).select("run_id", "epoch", "phase", "cross_entropy")
        _same(acc.join(ce, ["run_id", "epoch", "phase"]), J.read_result(spark, out))
    else:
        _same(MD.eval_submission(spark, odd), J.read_result(spark, out))


def _store(spark, folder, name, rows, schema):
    """Store made-up rows as a folder `<name>.parquet` of three files."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


METRICS = "run_id string, epoch int, phase string, batch_id long, metric string, value double, n long, logged_at timestamp"


def _metric_rows():
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    return [
        (run, epoch, phase, b, "loss", 1.0 / (epoch + b + len(phase)), 4 + b, at)
        for run in ("a", "b") for epoch in (1, 2, 3) for phase in ("train", "valid") for b in range(2)
    ]


def test_early_stop_streams_a_table_of_several_files(spark, tmp_path):
    _store(spark, tmp_path, "batch_metrics", _metric_rows(), METRICS)
    config = json.dumps({"trainer": {"epochs": 3, "save_period": 1, "monitor": "min val_loss", "early_stop": 2}})
    runs = [(run, datetime(2026, 2, 1, tzinfo=timezone.utc), config) for run in ("a", "b")]
    _store(spark, tmp_path, "run_configs", runs, "run_id string, started_at timestamp, config string")
    found = J.stream_early_stop(spark, str(tmp_path))
    assert found.count() == 2
    _same(R.run_monitor(spark, str(tmp_path)), found)


def test_epoch_history_streams_a_table_of_several_files(spark, tmp_path):
    _store(spark, tmp_path, "batch_metrics", _metric_rows(), METRICS)
    found = J.stream_epoch_history(spark, str(tmp_path))
    assert found.count() == 6
    _same(R.epoch_history(spark, str(tmp_path)), found)


def test_epoch_history_takes_a_file_without_rows_and_tells_equal_batches_apart(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = [("a", 1, "train", b, "loss", value, 4, at) for b, value in enumerate((1.0, 1.0, 4.0))]
    table = str(tmp_path / "batch_metrics.parquet")
    for landed in ([], rows):
        spark.createDataFrame(landed, METRICS).coalesce(1).write.mode("append").parquet(table)
        J.epoch_history_stream(spark, str(tmp_path), str(tmp_path / "out"))
    found = J.read_result(spark, str(tmp_path / "out"))
    assert [(r.run_id, r.epoch, r.Train_loss) for r in found.collect()] == [("a", 1, 2.0)]
    _same(R.epoch_history(spark, str(tmp_path)), found)


def test_labelled_files_streams_a_table_of_several_files(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    folder = "file:/mnt/face_mask/input/train/images"
    rows = [(f"{folder}/00000{i}_male_Asian_{20 + i}/mask{k}.jpg", at, 9) for i in range(4) for k in (1, 2)]
    _store(spark, tmp_path, "image_files", rows, "path string, modificationTime timestamp, length long")
    found = J.stream_labelled_files(spark, str(tmp_path))
    assert found.count() == 8
    _same(DS.labelled_files(spark, str(tmp_path)), found)


def test_labelled_files_streams_a_single_file_beside_partitioned_tables(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    folder = "file:/mnt/face_mask/input/train/images"
    rows = [(f"{folder}/00000{i}_male_Asian_{20 + i}/mask1.jpg", at, 9) for i in range(4)]
    _store(spark, tmp_path / "made", "image_files", rows, "path string, modificationTime timestamp, length long")
    table = pq.read_table(tmp_path / "made" / "image_files.parquet")
    pq.write_table(table, tmp_path / "image_files.parquet", coerce_timestamps="us")
    for name in ("visits", "uploads"):
        spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{tmp_path}/{name}.parquet")
    found = J.stream_labelled_files(spark, str(tmp_path))
    assert found.count() == 4
    _same(DS.labelled_files(spark, str(tmp_path)), found)


SCORES = ("run_id string, epoch int, phase string, batch_id long, sample_id string, label int, logits array<float>, "
          "label_b int, lam double, logged_at timestamp")


def test_score_metrics_of_photos_without_labels_are_an_empty_table(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = [("a", 1, "test", 0, f"photo{i}", None, [float(i)] * 18, None, None, at) for i in range(3)]
    _store(spark, tmp_path, "scores", rows, SCORES)
    found = J.stream_score_metrics(spark, str(tmp_path))
    assert found.columns == ["run_id", "epoch", "phase", "n", "accuracy", "cross_entropy"]
    assert found.count() == 0


def test_score_metrics_follow_labels_that_come_later(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    # The same photo is scored in two batches, with equal answers.
    later = [("a", 1, "valid", b, s, 0, [float(k == c) for k in range(18)], None, None, at) for b, s, c in ((0, "x", 0), (1, "x", 0), (1, "y", 3))]
    table = str(tmp_path / "scores.parquet")
    for landed in ([("a", 1, "valid", 0, "z", None, [0.0] * 18, None, None, at)], later):
        spark.createDataFrame(landed, SCORES).write.mode("append").parquet(table)
        J.score_metrics_stream(spark, str(tmp_path), str(tmp_path / "out"))
    found = J.read_result(spark, str(tmp_path / "out"))
    assert [(r.n, round(r.accuracy, 6)) for r in found.collect()] == [(3, 0.666667)]


def test_score_metrics_streams_a_table_of_several_files(spark, tmp_path):
    at = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = [
        ("a", epoch, "valid", 0, f"photo{i}", i, [float(k == i * epoch) for k in range(18)], None, None, at)
        for epoch in (1, 2) for i in range(9)
    ]
    _store(spark, tmp_path, "scores", rows, SCORES)
    found = J.stream_score_metrics(spark, str(tmp_path))
    assert found.count() == 2
    ce = R.cross_entropy(spark, str(tmp_path)).select("run_id", "epoch", "phase", "cross_entropy")
    _same(R.accuracy(spark, str(tmp_path)).join(ce, ["run_id", "epoch", "phase"]), found)
