"""K-means against a version in plain Python.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from sparkelt.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector int"


def vector(rng: random.Random, centre: int) -> list[float]:
    return [float(np.float32(rng.gauss(math.sin(centre * 7 + i), 0.4))) for i in range(clustering.DIMENSIONS)]


def brute_force(rows, clusters=16, rounds=3):
    scaled = [(i, tuple(math.floor(64 * x) for x in v)) for i, v, *_ in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(scaled, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in scaled:
            groups.setdefault(place(v)[1], []).append(v)
        for k, own in groups.items():
            centroids[k] = tuple(sum(column) // len(own) for column in zip(*own))
    return sorted(((i, place(v)[1], place(v)[0]) for i, v in scaled), key=str), centroids


@pytest.mark.parametrize("pivots", [1, 8, 16])
def test_clusters_equal_brute_force(table, pivots):
    rng = random.Random(pivots)
    rows = [(i, vector(rng, i % 5), None, 1) for i in range(300)]
    rows += [(1000 + i, rows[0][1], "x", None) for i in range(150)]  # copies of one vector
    rows += [(None, rows[1][1], "x", 2), (5, rows[2][1], "x", 2), (2000, None, None, None), (2001, [], None, None),
             (2002, [1.0] * 63, None, None), (2003, [None] + [1.0] * 63, None, None),
             (2004, [math.nan] + [1.0] * 63, None, None), (2005, [math.inf] + [1.0] * 63, None, None)]
    random.Random(1).shuffle(rows)
    found, centroids = clustering.clustered(table(rows, SCHEMA), pivots=pivots)
    expected, expected_centroids = brute_force(rows)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert [tuple(c) for c in centroids.tolist()] == expected_centroids


def test_few_equal_and_huge_vectors(table):
    assert clustering.clustered(table([], SCHEMA))[0].count() == 0
    rows = [(i, [1.0] * 64, None, None) for i in range(3)] + [(9, [3e38] + [0.0] * 63, None, None)]
    found = {r.vec_id: r for r in clustering.clustered(table(rows, SCHEMA))[0].collect()}
    assert len({found[i].cluster for i in range(3)}) == 1 and found[9].cluster != found[0].cluster
    assert all(r.distance == 0 for r in found.values())


def test_bounds_enclose_the_distance():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (200, 64))
    simplex = clustering.Simplex(vectors[:8])
    apexes = simplex.apexes(vectors)
    lower = ((apexes[:100] - apexes[100:]) ** 2).sum(axis=1)
    upper = lower + 4 * apexes[:100, -1] * apexes[100:, -1]
    exact = clustering.squared_distances(vectors[:100], vectors[100:])
    assert (lower <= exact + 1e-6 * exact).all() and (exact <= upper + 1e-6 * exact).all()


def test_inertia_and_digests(spark, small_dir):
    rows = clustering.vector_clusters(spark, small_dir).collect()
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, centroids = brute_force(list(map(tuple, vectors)))
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == expected
    for r in rows:
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
