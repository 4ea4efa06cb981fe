"""Clusters and exact distances against a plain search over all centroids."""

import hashlib
import math

import numpy as np

from sweepkit.llm import centroids


def expected(rows, clusters=16, rounds=3):
    kept = {k: [math.floor(64 * float(np.float32(x))) for x in v] for k, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centers = [kept[k] for k in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centers)]
    return {k: (*nearest(v)[::-1], centers[nearest(v)[1]]) for k, v in kept.items()}


def made_rows():
    rng = np.random.default_rng(8)
    rows = [(k, [float(x) for x in rng.choice([-0.4, 0.0, 0.1, 0.7], 64)]) for k in range(200)]
    rows += [(k, rows[0][1]) for k in range(200, 300)]             # one large group of copies
    return rows + [(300, None), (301, []), (302, [0.1] * 63), (303, [float("nan")] * 64), (304, [0.0] * 64),
                   (305, [math.inf] + [0.0] * 63), (306, [None] + [0.0] * 63)]


def test_clusters_match_a_plain_search(spark):
    rows = made_rows()
    table = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, cluster int")
    got = {r.vec_id: (r.cluster, r.distance, r.centroid) for r in centroids.cluster_vectors(table).collect()}
    assert got == expected(rows)


def test_tree_finds_the_smallest_of_equally_near_centroids():
    rng = np.random.default_rng(2)
    points, vectors = rng.integers(-3, 4, (300, 5)), rng.integers(-4, 5, (2000, 5))
    points[150:] = points[:150]
    far = ((vectors[:, None] - points) ** 2).sum(axis=2)
    chosen, best = centroids.VantagePointTree(points).nearest(vectors)
    assert (chosen == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.0] * 64), (None, [0.01] * 64)], "vec_id long, embedding array<float>")
    assert sorted((repr(r.vec_id), r.cluster, r.distance) for r in centroids.cluster_vectors(table).collect())[0][0] == "1"
    assert centroids.cluster_vectors(table).count() == 4
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
