"""Exact k-means over integer vectors, with a cheap test that rules out most centroids.

Distances between vectors and a few fixed pivots are measured once.  They place each vector as the apex of a simplex
whose base is made of the pivots.  The Euclidean distance between two apexes is never above the distance of the
vectors, and with one apex mirrored at the base it is never below.  Each vector is thus compared exactly only with the
centroids whose lower bound does not exceed the best upper bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import arrow_map, prepared, stored
from sparkelt.sources.tables import read_table

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
# Components are held within this size, so that a squared distance always fits 64 bits.
LARGEST = 2 ** 26


def scaled_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(vec_id, vector): floor(SCALE * x) of each component, of the rows whose vector is whole and finite."""
    vectors = batch["embedding"]
    whole = np.asarray(vectors.value_lengths().fill_null(0)) == DIMENSIONS
    rows = batch.filter(pa.array(whole))
    values = rows["embedding"].flatten()
    numbers = np.asarray(values.cast(pa.float64()).fill_null(np.nan), np.float64).reshape(-1, DIMENSIONS)
    finite = np.isfinite(numbers).all(axis=1)
    scaled = np.clip(np.floor(SCALE * numbers[finite]), -LARGEST, LARGEST).astype(np.int32)
    return pa.record_batch({"vec_id": rows["vec_id"].filter(pa.array(finite)), "vector": lists(scaled)})


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices of equal shape."""
    gap = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", gap, gap)


class Simplex:
    """Turns distances to pivots into apex coordinates.  Pivots that add no dimension are left out."""

    def __init__(self, candidates: np.ndarray):
        self.pivots, self._base = candidates[:1], np.zeros((0, 0))
        for pivot in candidates[1:]:
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > 1e-3 * (1 + np.abs(apex).max()):
                base = np.zeros((len(apex), len(apex)))
                base[:-1, :-1], base[-1] = self._base, apex
                self.pivots, self._base = np.vstack([self.pivots, pivot]), base

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of coordinates a vector, as many as there are pivots; the last is its height over the base."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(np.float64)
        # The first pivot is the origin; the others are the rows of the triangular base.
        known = (squares[:, :1] - squares[:, 1:] + (self._base ** 2).sum(axis=1)) / 2
        flat = np.linalg.solve(self._base, known.T).T if len(self._base) else known
        height = np.sqrt(np.maximum(squares[:, 0] - (flat ** 2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller of equals, and its squared distance."""
    lower = ((apexes[:, None] - centroid_apexes[None]) ** 2).sum(axis=2)
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    # Room for rounding: far more than double precision loses, far less than what separates most centroids.
    slack = 1e-6 * (1 + (apexes ** 2).sum(axis=1, keepdims=True) + (centroid_apexes ** 2).sum(axis=1).max())
    possible = lower <= upper.min(axis=1, keepdims=True) + slack
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        distance = squared_distances(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose numbers have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector", order.alias("order")).orderBy("order", "vector").limit(clusters).collect()
    return np.array([row.vector for row in rows], np.int64).reshape(-1, DIMENSIONS)


def moved(placed: DataFrame, centroids: np.ndarray, assign) -> np.ndarray:
    """The centroids after each has moved to the floored mean of its vectors; empty ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors, cluster, _ = assign(batch, centroids)
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                sums[k] += own.sum(axis=0, dtype=np.int64)
                counts[k] += len(own)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": pa.array(used), "n": pa.array(counts[used]), "sums": lists(sums[used])})

    parts = placed.mapInArrow(totals, "cluster bigint, n bigint, sums array<bigint>")
    wide = parts.select("cluster", F.posexplode(F.array_append("sums", F.col("n"))).alias("i", "value"))
    out = centroids.copy()
    values = {(r.cluster, r.i): int(r.total) for r in wide.groupBy("cluster", "i").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()}
    for k in {k for k, _ in values}:
        out[k] = [values[k, i] // values[k, DIMENSIONS] for i in range(DIMENSIONS)]
    return out


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, pivots: int = PIVOTS,
              ) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each vector of ``embeddings`` (vec_id, embedding), and the final centroids.

    Vectors count if they have DIMENSIONS components, none null or not finite; others give no row.  Repeated rows count
    each.  A null vec_id is allowed.  With fewer vectors than ``clusters`` there are as many clusters as vectors; without
    vectors the result is empty.  ``distance`` is the squared distance of the scaled integer vectors.
    """
    vectors = stored(arrow_map(prepared(embeddings.select("vec_id", "embedding")), scaled_vectors,
                               "vec_id bigint, vector array<int>"), "vectors")
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    simplex = Simplex(centroids[:pivots])
    width = len(simplex.pivots)

    def with_apexes(batch: pa.RecordBatch) -> pa.RecordBatch:
        apexes = simplex.apexes(matrix(batch["vector"], DIMENSIONS))
        return pa.record_batch({"vec_id": batch["vec_id"], "vector": batch["vector"], "apex": lists(apexes)})

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = matrix(batch["vector"], DIMENSIONS)
        return vectors, *nearest(vectors, matrix(batch["apex"], width), centroids, simplex.apexes(centroids))

    placed = stored(arrow_map(vectors, with_apexes, "vec_id bigint, vector array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        centroids = moved(placed, centroids, assign)

    def final(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, cluster, distance = assign(batch, centroids)
        return pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster), "distance": pa.array(distance)})

    return arrow_map(placed, final, "vec_id bigint, cluster int, distance bigint"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of the cluster and of all, and a digest of its centroid."""
    found, centroids = clustered(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row a cluster.
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(digests), "cluster")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", found.select(F.sum("distance")).scalar().alias("inertia"),
        "centroid_sha256")
