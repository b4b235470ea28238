import hashlib
import math

import numpy as np

from ordermart.llm import clustering
from ordermart.llm.clustering import Heaps, cluster, squared_distances, with_inertia

SHAPE = "vec_id long, embedding array<double>, cluster string"


def by_brute_force(rows, k, rounds, d):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v is not None and len(v) == d and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + 0.3 * rng.normal(size=8)).tolist(), "x") for i in range(900)]
    rows += [(900 + i, rows[7][1], "x") for i in range(300)]
    got, centroids = cluster(spark.createDataFrame(rows, SHAPE).repartition(5), 12, 5, dimensions=8)
    want, final = by_brute_force(rows, 12, 5, 8)
    assert sorted(map(tuple, got.collect())) == want
    assert centroids == final
    summed = with_inertia(got, centroids).collect()
    assert {r["inertia"] for r in summed} == {sum(d for _, _, d in want)}
    for r in summed:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, final[r["cluster"]])).encode()).hexdigest()


def test_rescans_only_vectors_in_doubt():
    rng = np.random.default_rng(2)
    centroids = np.array([[0, 0], [1000, 0]])
    vectors = np.concatenate([rng.integers(-20, 20, (500, 2)), [[499, 0]]])
    heaps = Heaps(501, 2)
    heaps.put(heaps.expired(np.zeros(2)), squared_distances(vectors, centroids), np.zeros(2))
    heaps = Heaps(501, 2, heaps.stored())
    assert heaps.expired(np.array([10.0, 10.0])).tolist() == [500]


def test_distances_are_exact_for_large_components():
    v, c = np.array([[2**25, -(2**25)]]), np.array([[-(2**25), 2**25 - 1]])
    assert squared_distances(v, c).tolist() == [[(2**26) ** 2 + (2**26 - 1) ** 2]]


def test_odd_rows(spark):
    rows = [(1, [0.5, 0.25], "a"), (1, [0.5, 0.25], "a"), (2, None, "a"), (3, [None, 1.0], "a"), (4, [float("nan"), 0.0], "a")]
    rows += [(5, [float("inf"), 0.0], "a"), (6, [1.0], "a"), (7, [], "a"), (8, [-0.001, 3.0], "a")]
    got, centroids = cluster(spark.createDataFrame(rows, SHAPE), 40, 5, dimensions=2)
    want, final = by_brute_force(rows, 40, 5, 2)
    assert sorted(map(tuple, got.collect())) == want and centroids == final
    got, centroids = cluster(spark.createDataFrame([], SHAPE), 40, 5, dimensions=2)
    assert got.collect() == [] and centroids == [] and with_inertia(got, centroids).collect() == []


def test_vectors_lie_in_more_than_one_block_per_task(spark, monkeypatch):
    rows = [(i, [math.sin(i), math.cos(3 * i)], "a") for i in range(clustering.BLOCK + 500)]
    got, _ = cluster(spark.createDataFrame(rows, SHAPE).coalesce(1), 5, 3, dimensions=2)
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, 5, 3, 2)[0]
