"""Centroid clusters against a plain version in Python numbers. All vectors are made up."""

import hashlib
import math
import random

from authlens.llm.clusters import centroid_clusters


def _plain(rows, clusters, rounds, size):
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted((hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, g in groups.items():
            centroids_k = [sum(c) // len(g) for c in zip(*g)]
            groups[k] = centroids_k
        centroids = [groups.get(k, c) for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    within = {}
    for _, k, d in found:
        within[k] = within.get(k, 0) + d
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted(((i, k, d, within[k], sum(within.values()), digest(k)) for i, k, d in found), key=str)


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(200)]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4]
    rows += [(300 + i, v) for i, v in enumerate(odd)] + [rows[0], (5, [9.0] * 4), (None, [0.5] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for clusters in (1, 7, 500):
        got = sorted((tuple(r) for r in centroid_clusters(table, clusters, 3, 4).collect()), key=str)
        assert got == _plain(rows, clusters, 3, 4)
    assert centroid_clusters(table.limit(0), 5, 3, 4).count() == 0


def test_huge_components_do_not_overflow(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [-1e300, 1e300])], "vec_id long, embedding array<double>")
    got = centroid_clusters(table, 1, 1, 2).collect()
    assert len(got) == 2 and all(0 < r.distance < 2**62 for r in got)
