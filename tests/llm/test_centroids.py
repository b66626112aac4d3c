import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from leasegrid.llm.centroids import clusters, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, point string"


def brute(rows, k, rounds):
    """Plain k-means over Python integers."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v, *_ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [p for _, p in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for _, p in kept]

    for _ in range(rounds):
        own = defaultdict(list)
        for (_, n), (_, p) in zip(assign(), kept):
            own[n].append(p)
        for n, members in own.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    inertia = defaultdict(int)
    for d, n in assign():
        inertia[n] += d
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (d, n), (i, _) in zip(assign(), kept))


def made_up(n):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(5, 64)) / 4
    rows = [(centres[i % 5] + rng.normal(size=64) / 8).astype(np.float32).tolist() for i in range(n)]
    odd = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("-inf")] * 64]
    rows += odd + [[0.0] * 64] * 9 + rows[:4]
    return [(i * 3, v, None, 4, "clash") for i, v in enumerate(rows)]


@pytest.mark.parametrize("n,k", [(300, 16), (5, 16), (40, 3)])
def test_clusters_equal_brute_force(spark, n, k):
    rows = made_up(n)
    got = clusters(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k)
    assert sorted(map(tuple, got.collect())) == brute(rows, k, 3)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)]
    got = clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=2).collect()
    # Both centroids start at the repeated vector; the first one also takes the other vector and moves away.
    assert sorted((r.vec_id or 0, r.cluster) for r in got) == [(0, 0), (1, 1), (1, 1)]


def test_very_large_components_do_not_overflow(spark):
    rows = [(i, [x] * 64) for i, x in enumerate([3e38, -3e38, 0.0])]
    got = clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.distance for r in got} == {0} and len({r.cluster for r in got}) == 3


def test_empty_table(spark):
    got = clusters(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_search_finds_ties_at_twice_the_distance():
    centroids = np.array([[9, 0], [2, 0], [0, 0]])
    points = np.array([[1, 0], [5, 0], [-4, 3], [9, 1]])
    best, least = nearest(points, centroids)
    assert best.tolist() == [1, 1, 2, 0] and least.tolist() == [1, 9, 25, 1]
    rng = np.random.default_rng(3)
    centroids, points = rng.integers(-4, 5, (40, 2)), rng.integers(-9, 10, (2000, 2))
    every = ((points[:, None] - centroids) ** 2).sum(2)
    best, least = nearest(points, centroids)
    assert (best == every.argmin(1)).all() and (least == every.min(1)).all()
