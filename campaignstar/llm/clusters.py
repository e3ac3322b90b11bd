"""Centroid clustering of vectors in exact integer arithmetic.

Comparing every vector with every centroid is mostly wasted work. Each vector's
distances to a few fixed vectors, the pivots, are computed once and kept. With
the pivots as the base of a simplex, these distances place the vector at its
apex: a short list of coordinates. The Euclidean distance of two apexes never
exceeds that of the vectors themselves, and with the last coordinate of one of
them mirrored it never falls below. A centroid whose lower bound lies over
another one's upper bound can't be the nearest; only the others are compared
component by component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.sources.storage import store

# Components beyond this, after scaling, would overflow a 64-bit squared distance.
LARGEST = 1 << 26
# Share of a squared length by which rounding may move a bound.
SLACK = 1e-5


class Simplex:
    """Apex coordinates of vectors over a base of pivots.

    Pivots are taken from `candidates`, at most `most`. One that lies close to
    the flat through the ones before it adds nothing and is passed over.
    """

    def __init__(self, candidates: np.ndarray, most: int):
        chosen, base = [0], np.zeros((0, 0))
        for i in range(1, len(candidates)):
            if len(chosen) == most:
                break
            apex = self._place(candidates[i:i + 1], candidates[chosen], base)[0]
            if apex[-1] > 0.1 * np.linalg.norm(apex):
                base = np.pad(base, ((0, 1), (0, 1)))
                base[-1] = apex
                chosen.append(i)
        self.pivots, self.base = candidates[chosen], base

    @staticmethod
    def _place(vectors: np.ndarray, pivots: np.ndarray, base: np.ndarray) -> np.ndarray:
        """The first pivot is the origin; `base` holds the others' coordinates,
        a lower triangle. Each gives one linear equation for the apex."""
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots], axis=1).astype(float)
        sides = (squares[:, :1] + (base ** 2).sum(axis=1) - squares[:, 1:]) / 2
        inside = np.linalg.solve(base, sides.T).T
        height = np.sqrt(np.maximum(0, squares[:, 0] - (inside ** 2).sum(axis=1)))
        return np.column_stack([inside, height])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        return self._place(vectors, self.pivots, self.base)


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centres may be nearest to each vector, from apex coordinates."""
    lengths, others = (apexes ** 2).sum(axis=1)[:, None], (centres ** 2).sum(axis=1)
    lower = lengths + others - 2 * apexes @ centres.T
    upper = lower + 4 * np.outer(apexes[:, -1], centres[:, -1])
    return lower <= upper.min(axis=1, keepdims=True) + SLACK * (lengths + others.max())


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest of equals, and
    its squared distance."""
    left = possible(apexes, simplex.apexes(centroids))
    cluster, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(left[:, number])
        found = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(rows: DataFrame, simplex: Simplex, width: int) -> DataFrame:
    """Add the apex coordinates to each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), width).astype(np.int64))
            column = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1], apexes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["vec_id", "parts", "apex"])

    return rows.mapInArrow(run, "vec_id long, parts array<int>, apex array<double>")


def _assigned(placed: DataFrame, centroids: np.ndarray, simplex: Simplex, schema: str,
              report: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """`report` of each batch with its vectors, their clusters and distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1), centroids.shape[1]).astype(np.int64)
                apexes = _matrix(batch.column(2), len(simplex.pivots))
                yield report(batch, vectors, *nearest(vectors, apexes, centroids, simplex))

    return placed.mapInArrow(run, schema)


def _sums(batch: pa.RecordBatch, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    """Sum of each component over each cluster's vectors, and their number."""
    found, member = np.unique(cluster, return_inverse=True)
    totals = np.zeros((len(found), vectors.shape[1]), np.int64)
    np.add.at(totals, member, vectors)
    width = vectors.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(found, width)), pa.array(np.tile(np.arange(width, dtype=np.int32), len(found))),
         pa.array(totals.ravel()), pa.array(np.repeat(np.bincount(member), width).astype(np.int64))],
        names=["cluster", "place", "total", "n"])


def _assignment(batch: pa.RecordBatch, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)],
                                      names=["vec_id", "cluster", "distance"])


OUTPUT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, scale: int = 64,
                    clusters: int = 16, rounds: int = 3, pivots: int = 12, seed: int = 1) -> DataFrame:
    """One row per vector: vec_id, cluster, squared distance to its centroid,
    that distance summed over the cluster and over all vectors, and the
    centroid.

    Components are scaled and rounded down to integers. The first centroids
    are the vectors whose `<seed>:<key>` has the smallest SHA-256. Each round
    moves every centroid to the mean of its vectors, rounded down; one without
    vectors stays.

    Vectors of another width, with a NULL, infinite or undefined component, or
    with one that is beyond `LARGEST` after scaling, have no row. Repeated rows
    are vectors of their own, as are rows without a key. Fewer vectors than
    `clusters` make as many clusters as there are vectors; an empty table gives
    an empty result. Other columns are not read.

    Only the centroids, `clusters` times `width` numbers, reach the caller.
    """
    spark = table.sparkSession
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
                      & ~F.isnan(x.cast("double")))
    kept = (table.where((F.size(vector) == width) & usable)
            .select(F.col(key).cast("long").alias("vec_id"), scaled.cast("array<int>").alias("parts")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "parts").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], OUTPUT)
    centroids = np.array([row["parts"] for row in first], np.int64)
    simplex = Simplex(centroids, pivots)
    placed = store(_placed(kept, simplex, width), "placed-vectors")
    for _ in range(rounds):
        sums = _assigned(placed, centroids, simplex, "cluster int, place int, total long, n long", _sums)
        centroids = centroids.copy()
        for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            centroids[row["cluster"], row["place"]] = row["total"] // row["n"]
    found = store(_assigned(placed, centroids, simplex, "vec_id long, cluster int, distance long", _assignment), "clustered-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(named), "cluster")  # one row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
