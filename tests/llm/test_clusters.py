"""Centroid clustering against plain integer arithmetic, on small made-up vectors with odd rows."""

import hashlib
import math

import numpy as np

from lanecast.llm.clusters import bisectors, clustered, nearest


def plain(rows, k, rounds, length):
    """The same clustering with Python integers and all distances."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    best = lambda v: min(range(len(centroids)), key=lambda i: (apart(v, centroids[i]), i))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[best(v)].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, best(v), apart(v, centroids[best(v)])) for i, v in kept]
    inertia = {c: sum(d for _, b, d in found if b == c) for _, c, _ in found}
    return [(i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, c, d in found]


def test_clusters_match_plain_arithmetic(spark):
    values = np.round(np.random.default_rng(0).normal(size=(400, 4)), 1)
    values[:60] = values[60:120]
    values[200:210] = 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("-inf")] * 4), (905, []), (None, [0.1] * 4), (7, rows[7][1]), (7, [9.0] * 4)]
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, point string")
    key = lambda r: (r[0] is None, r)
    for k, rounds in ((12, 5), (1, 2), (1000, 1)):
        found = [tuple(r) for r in clustered(vectors, k, rounds, 4).collect()]
        assert sorted(found, key=key) == sorted(plain(rows, k, rounds, 4), key=key)
    assert clustered(vectors.limit(0), 3, 2, 4).count() == 0
    assert clustered(vectors.where("vec_id > 899"), 3, 2, 4).count() == 0


def test_equally_near_centroids_give_the_smaller_number():
    centroids = np.array([[2, 0], [-2, 0], [0, 2], [2, 0]])
    points = np.array([[0, 0], [2, 0], [-1, 1], [1, 1], [-5, 4]])
    assert nearest(points, *bisectors(centroids)).tolist() == [0, 0, 1, 0, 1]
