"""Clusters against plain integer arithmetic over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerlint.llm.centroids import SIZE, centroid_clusters, embedding_clusters, nearest
from ledgerlint.sources.catalog import read_table


def _plain(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * c) for c in v]) for i, v in rows if v and len(v) == SIZE and all(c is not None and math.isfinite(c) for c in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v)[1], []).append(v)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    return {i: closest(v)[::-1] for i, v in kept}, centroids


def test_clusters_equal_plain_arithmetic(spark):
    # Made-up vectors: loose groups, one copied a hundred times, and rows that cannot be used.
    rng = random.Random(4)
    middles = [[rng.gauss(0, 0.2) for _ in range(SIZE)] for _ in range(9)]
    rows = [(k, [m + rng.gauss(0, 0.05) for m in rng.choice(middles)]) for k in range(300)] + [(1000 + k, middles[0]) for k in range(100)]
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [0.5] * 65), (2004, [None] + [0.5] * 63), (2005, [math.nan] * SIZE),
             (2006, [math.inf] * SIZE), (2007, [0.0] * SIZE), (2008, [-1000.5] * SIZE)]
    got, centroids = centroid_clusters(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5))
    want, plain = _plain(rows)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in got.collect()} == want
    assert centroids.tolist() == plain


def test_equally_near_centroids_give_the_first_one():
    centroids = np.zeros((5, SIZE), np.int64)
    centroids[0], centroids[1:3, 0], centroids[3:, 1] = 100, 2, 2
    cluster, distance = nearest(np.array([[1] + [0] * 63, [0, 1] + [0] * 62, [100] * 64]), centroids)
    assert cluster.tolist() == [1, 3, 0] and distance.tolist() == [1, 1, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embedding_clusters_equal_plain_arithmetic(spark, data_root, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, f"{data_root}/{folder}", "embeddings").collect()]
    want, centroids = _plain(rows)
    got = embedding_clusters(spark, f"{data_root}/{folder}").collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_no_vectors(spark):
    clusters, centroids = centroid_clusters(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>"))
    assert clusters.count() == 0 and len(centroids) == 0
