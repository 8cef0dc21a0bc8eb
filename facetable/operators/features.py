"""Feature extraction with a supplied frozen image network.

A network is any picklable callable from a float32 batch N x 3 x S x S (RGB,
0..255) to an N x D array. It is broadcast once, so each executor holds one
copy, and applied to whole Arrow batches of preprocessed tensors.
"""

from __future__ import annotations

import pickle
import uuid
from typing import Callable, Iterator

from pyspark import cloudpickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetable.session import ship_package

_MODELS: dict = {}


def _loaded(token: str, broadcast):
    """The network of a broadcast, unpickled once per Python worker."""
    if token not in _MODELS:
        _MODELS[token] = pickle.loads(broadcast.value)
    return _MODELS[token]


class SeededConvNet:
    """A small frozen convolutional network with weights drawn from a seed:
    3x3 convolution (3 -> c1) and ReLU, 3x3 stride-2 convolution (c1 -> c2) and
    ReLU, then average pooling over the last feature map."""

    def __init__(self, seed: int = 0, c1: int = 16, c2: int = 32):
        rng = np.random.default_rng(seed)
        self.w1 = rng.normal(0, (2.0 / 27) ** 0.5, (c1, 3, 3, 3)).astype(np.float32)
        self.w2 = rng.normal(0, (2.0 / (9 * c1)) ** 0.5, (c2, c1, 3, 3)).astype(np.float32)

    @staticmethod
    def _conv(x: np.ndarray, w: np.ndarray, stride: int) -> np.ndarray:
        xp = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
        win = np.lib.stride_tricks.sliding_window_view(xp, (3, 3), axis=(2, 3))[:, :, ::stride, ::stride]
        return np.einsum("nchwij,ocij->nohw", win, w, optimize=True)

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        x = batch.astype(np.float32) / 255.0
        x = np.maximum(self._conv(x, self.w1, 1), 0)
        x = np.maximum(self._conv(x, self.w2, 2), 0)
        return x.mean(axis=(2, 3))


def extract_features(tensors: DataFrame, network: Callable[[np.ndarray], np.ndarray], model_id: str,
                     key: str = "sample_id") -> DataFrame:
    """One pooled feature vector per tensor row: (key, model_id, vector array<float>)."""
    return apply_network(tensors, network, model_id, "vector", key)


def score_images(tensors: DataFrame, network: Callable[[np.ndarray], np.ndarray], model_id: str,
                 key: str = "sample_id") -> DataFrame:
    """Logits of a supplied classifier network for every tensor row, in inference
    mode, with the predicted class: (key, model_id, logits, pred)."""
    from facetable.functions.arrays import argmax

    out = apply_network(tensors, network, model_id, "logits", key)
    return out.select("*", argmax(F.col("logits")).alias("pred"))


def apply_network(tensors: DataFrame, network: Callable[[np.ndarray], np.ndarray], model_id: str,
                  out_col: str, key: str = "sample_id") -> DataFrame:
    """Run a broadcast network over Arrow batches of (key, size, tensor) rows.

    Rows of one batch are grouped by tensor side and run through the network
    together; the output is (key, model_id, out_col array<float>).
    """
    spark = tensors.sparkSession
    ship_package(spark)
    net = spark.sparkContext.broadcast(cloudpickle.dumps(network))
    token = uuid.uuid4().hex

    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _loaded(token, net)
        for pdf in it:
            if pdf.empty:
                continue
            vectors = [None] * len(pdf)
            for side, idx in pdf.groupby("size").indices.items():
                side = int(side)
                batch = np.stack(
                    [np.frombuffer(pdf["tensor"].iloc[i], dtype=np.uint8).reshape(3, side, side) for i in idx]
                )
                out = np.asarray(model(batch), dtype=np.float32)
                for j, i in enumerate(idx):
                    vectors[i] = out[j].tolist()
            yield pd.DataFrame({key: pdf[key].to_numpy(), "model_id": model_id, out_col: vectors})

    return tensors.select(key, "size", "tensor").mapInPandas(run, f"{key} string, model_id string, {out_col} array<float>")


# ---------------------------------------------------------------- networks given as tables


def load_networks(networks: DataFrame, max_bytes: int = 256 << 20) -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """Read a table of layers into {model_id: [(weights, biases), …]} in layer order: 3 x 3
    convolutions as (out, in, 3, 3), and last the linear layer as (classes, in). Rows equal
    in model and layer are copies. The weights are collected if they take `max_bytes` at most."""
    rows = networks.dropDuplicates(["model_id", "layer"])
    size = rows.agg(F.sum(F.size("weights") + F.size("biases")) * 8).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the networks' weights take {size} bytes, over the limit of {max_bytes}")
    models: dict = {}
    for r in sorted(rows.collect(), key=lambda r: r["layer"]):
        models.setdefault(r["model_id"], []).append((np.array(r["weights"], float), np.array(r["biases"], float)))
    return {
        name: [(w.reshape(len(b), -1, 3, 3), b) for w, b in layers[:-1]] + [(layers[-1][0].reshape(len(layers[-1][1]), -1), layers[-1][1])]
        for name, layers in models.items()
    }


def run_network(batch: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """The map after each convolution (stride 2, zero padding 1, then v * sigmoid(v)), and the
    logits, for images N x 3 x S x S."""
    maps, x = [], batch.astype(float)
    for weights, biases in layers[:-1]:
        padded = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(2, 3))[:, :, ::2, ::2]
        v = np.einsum("nchwij,ocij->nohw", windows, weights, optimize=True) + biases[:, None, None]
        x = v * 0.5 * (1.0 + np.tanh(v / 2))
        maps.append(x)
    weights, biases = layers[-1]
    return maps, x.mean(axis=(2, 3)) @ weights.T + biases


def _each_output(tensors: DataFrame, networks: dict, schema: str, rows_of: Callable) -> DataFrame:
    """Run every network over (sample_id, size, tensor) rows, 32 images of one size at a
    time; `rows_of` turns the ids, maps and logits of a network into output columns."""
    spark = tensors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(networks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for side, group in pdf.groupby("size"):
                for start in range(0, len(group), 32):
                    part = group.iloc[start : start + 32]
                    images = np.stack([np.frombuffer(t, np.uint8).reshape(3, int(side), int(side)) for t in part["tensor"]])
                    for name, layers in shared.value.items():
                        yield from rows_of(part["sample_id"].tolist(), name, *run_network(images, layers))

    return tensors.select("sample_id", "size", "tensor").mapInPandas(run, schema)


def network_logits(tensors: DataFrame, networks: dict) -> DataFrame:
    """Logits and predicted class of every image under every network."""
    from facetable.functions.arrays import argmax

    def rows_of(ids, name, maps, logits):
        yield pd.DataFrame({"sample_id": ids, "model_id": name, "logits": list(logits)})

    out = _each_output(tensors, networks, "sample_id string, model_id string, logits array<double>", rows_of)
    return out.select("*", argmax(F.col("logits")).alias("pred"))


def network_maps(tensors: DataFrame, networks: dict) -> DataFrame:
    """Every intermediate map of every image under every network, named reduction_1 and so on."""

    def rows_of(ids, name, maps, logits):
        for n, layer in enumerate(maps, 1):
            values = list(layer.reshape(len(ids), -1))
            yield pd.DataFrame({"sample_id": ids, "model_id": name, "name": f"reduction_{n}", "shape": [list(layer.shape[1:])] * len(ids), "values": values})

    return _each_output(tensors, networks, "sample_id string, model_id string, name string, shape array<int>, values array<double>", rows_of)
