"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are cut in two halves and each half is quantised by a codebook of its own, so two
small codebooks name many cells. A query visits cells in the order of the summed distances
of its halves to the cells' centroids, taken from a heap, until the visited cells hold a set
share of all vectors. Their vectors are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetable.llm.texts import stored
from facetable.session import ship_package


def _matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells (i, j), numbered i * len(second) + j, by first[i] + second[j] until they hold
    `wanted` vectors. The heap has at most one open cell for each centroid."""
    by_first, by_second = np.argsort(first), np.argsort(second)
    heap, cells, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(second) + int(by_second[j])
        held += sizes[cell]
        if sizes[cell]:
            cells.append(cell)
        if j + 1 < len(second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return cells


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str, keep: int) -> DataFrame:
    """Distinct vectors of the commonest length, with unit vectors beside them and the
    `keep` smallest ids that have each: no more can be among a query's nearest. Vectors that
    are null, zero or hold null or non-finite components are left out."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull() & finite).where(norm > 0)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length["n"] if length else 0)).withColumn("same", F.xxhash64("vector"))
    # A vector that very many rows have is cut down in parts first.
    for part in ([F.pmod(F.xxhash64("id"), F.lit(64))], []):
        order = Window.partitionBy("same", "vector", *part).orderBy("id")
        rows = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= keep).drop("nth")
    ids = rows.groupBy("same", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return ids.select("ids", "vector", F.transform("vector", lambda x: x / norm).alias("unit"))


def fit_codebooks(units: DataFrame, centroids: int, sample: int) -> list[np.ndarray]:
    """A codebook for each half, fitted on at most `sample` vectors."""
    size = F.size("unit")
    rows = stored(units.orderBy(F.xxhash64("ids")).limit(sample).select("unit"), "codebook-sample")
    halves = [F.slice("unit", F.lit(1), F.floor(size / 2).cast("int")), F.slice("unit", F.floor(size / 2).cast("int") + 1, size)]
    model = lambda half: KMeans(k=centroids, maxIter=10, seed=5).fit(rows.select(array_to_vector(half).alias("features")))
    return [np.array(model(half).clusterCenters()) for half in halves]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    share: float = 0.6,
    centroids: int = 32,
    sample: int = 20_000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The `k` nearest vectors of each query (rows of `vectors` chosen by the table `queries`
    of ids) as (query_id, rank, vec_id, score), ties to the smaller id.

    A query visits cells that hold `share` of all vectors, and enough for `k` neighbours if
    there are as many. Vectors without structure, as at
    random directions, need a share of over one half to find nine of ten neighbours; clustered
    ones need far less. Every vector is indexed; the codebooks are fitted on at most `sample`.
    Repeated rows count once. Without usable vectors the result is empty.
    """
    ship_package(vectors.sparkSession)
    units = stored(usable_vectors(vectors, vec_id, vector, k + 1), "unit-vectors")
    if not units.limit(2).count():
        return units.select(F.lit(0).cast("long").alias("query_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    books = fit_codebooks(units, centroids, sample)
    half, width = books[0].shape[1], len(books[1])

    @F.arrow_udf("int")
    def cell_of(unit: pa.Array) -> pa.Array:
        points = _matrix(unit)
        i, j = _distances(points[:, :half], books[0]).argmin(axis=1), _distances(points[:, half:], books[1]).argmin(axis=1)
        return pa.array((i * width + j).astype(np.int32))

    indexed = stored(units.withColumn("cell", cell_of("unit")), "cells")
    counts = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}
    sizes = np.array([counts.get(c, 0) for c in range(len(books[0]) * width)])

    @F.arrow_udf("array<int>")
    def cells_for(unit: pa.Array) -> pa.Array:
        points = _matrix(unit)
        first, second = _distances(points[:, :half], books[0]), _distances(points[:, half:], books[1])
        return pa.array([visited_cells(a, b, sizes, max(k + 1, share * sizes.sum())) for a, b in zip(first, second)], pa.list_(pa.int32()))

    asked = queries.select(F.col(vec_id).cast("long").alias("query")).distinct()
    all_ids = vectors.select(F.col(vec_id).cast("long").alias("query"), F.col(vector).cast("array<double>").alias("vector")).dropDuplicates(["query"])
    asked = all_ids.join(asked, "query").join(indexed.select("vector", "unit"), "vector").select("query", "unit")
    # Lists and queries of a cell meet in blocks of bounded size.
    blocks = lambda rows, key, n: F.pmod(F.xxhash64(key), F.lit(max(1, int(n))))
    lists = indexed.select("cell", F.struct("ids", "unit").alias("row"), blocks(indexed, "ids", sizes.max() // 2000 + 1).alias("block"))
    lists = lists.groupBy("cell", "block").agg(F.collect_list("row").alias("rows")).drop("block")
    asking = asked.select("query", "unit", F.explode(cells_for("unit")).alias("cell"))
    asking = asking.withColumn("block", blocks(asked, "query", asked.count() // 1000 + 1))
    asking = asking.groupBy("cell", "block").agg(F.collect_list(F.struct("query", "unit")).alias("queries")).drop("block")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, queries = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "queries"))
                scores = _matrix(queries.field("unit")) @ _matrix(rows.field("unit")).T
                # One more than asked for, as a query may find itself.
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                least = np.take_along_axis(scores, best[:, -1:], axis=1)
                query, row = np.nonzero(scores >= least)
                yield pa.RecordBatch.from_arrays(
                    [queries.field("query").take(pa.array(query)), rows.field("ids").take(pa.array(row)), pa.array(scores[query, row])],
                    names=["query_id", "ids", "score"],
                )

    met = lists.join(asking, "cell").select("rows", "queries").mapInArrow(rank, "query_id long, ids array<long>, score double")
    found = met.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
