"""Clustering vectors around centroids, by a progressive search over their Walsh-Hadamard transforms.

Vectors are rounded to whole numbers, so sums and distances are exact. The transform keeps
distances up to a constant factor and gathers what differs between vectors in its coarse
coefficients, those with few changes of sign. A search adds up squared differences from coarse to fine and
drops a centroid as soon as it is strictly worse than one whose distance is complete. Those that are
left have gone through every coefficient.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.catalog import read_table
from ledgerlint.sources.intermediate import discard, stored

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# After so many coefficients the search drops centroids that are out of reach.
STEPS = (4, 8, 16, 32, 64)
# Components below this size keep every distance within 64 bits.
LARGEST = 2**18
# Vectors searched at once.
ROWS = 4096


def _transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, in natural order."""
    out = rows.astype(np.int64)
    width = 1
    while width < rows.shape[1]:
        halves = out.reshape(len(out), -1, 2, width)
        out = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2).reshape(rows.shape)
        width *= 2
    return out


# Coefficients by their number of sign changes, coarse ones first.
_COARSE_FIRST = np.argsort((np.diff(_transform(np.eye(SIZE, dtype=np.int64)), axis=0) != 0).sum(axis=0), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; the first of equally near ones."""
    x, c = (_transform(v)[:, _COARSE_FIRST] for v in (vectors, centroids))
    every = np.arange(len(x))

    def part(row: np.ndarray, centroid: np.ndarray, start: int, stop: int) -> np.ndarray:
        gap = x[row, start:stop] - c[centroid, start:stop]
        return np.einsum("ij,ij->i", gap, gap)

    row, centroid = np.repeat(every, len(c)), np.tile(np.arange(len(c)), len(x))
    total = part(row, centroid, 0, STEPS[0])
    # The distance to the best centroid so far, in full, is the one to beat.
    leader = total.reshape(len(x), -1).argmin(axis=1)
    reach = part(every, leader, 0, SIZE)
    for start, stop in zip(STEPS, STEPS[1:]):
        alive = total <= reach[row]
        row, centroid, total = row[alive], centroid[alive], total[alive]
        total = total + part(row, centroid, start, stop)
    order = np.lexsort((centroid, total, row))
    first = order[np.searchsorted(row[order], every)]
    return centroid[first], total[first] // SIZE


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE).astype(np.int64)


def _sum_clusters(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cluster of a task: the number of vectors and their sum."""
    sums, counts = np.zeros((len(centroids), SIZE), np.int64), np.zeros(len(centroids), np.int64)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            x = _matrix(batch["x"].slice(start, ROWS))
            cluster, _ = nearest(x, centroids)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=len(counts))
    some = np.flatnonzero(counts)
    total = pa.FixedSizeListArray.from_arrays(pa.array(sums[some].ravel()), SIZE).cast(pa.list_(pa.int64()))
    yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(counts[some]), total], ["cluster", "n", "total"])


def _assign(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            cluster, distance = nearest(_matrix(part["x"]), centroids)
            yield pa.record_batch([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def _whole(vector: Column) -> Column:
    """The vector in whole numbers, or null if it cannot be used."""
    double = vector.cast("array<double>")
    usable = (F.size(vector) == SIZE) & F.forall(double, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return F.when(usable, F.transform(double, lambda v: F.floor(v * SCALE).cast("int")))


def centroid_clusters(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors of ``SIZE`` components into at most ``CLUSTERS`` groups, in ``ROUNDS`` rounds.

    Every component becomes the largest whole number not above ``SCALE`` times itself. The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<id>``; each round moves every centroid that has vectors to their mean, rounded down.
    Returns ``(id, cluster, distance)`` per vector, with the squared distance, and the centroids in rows. Vectors that
    are null, of another length, or hold a null, a non-finite number or one from ``LARGEST`` on, whose distances would
    not fit 64 bits, are left out. Rows that repeat an id or a vector count each. A null id hashes as an empty one.
    """
    rows = vectors.select(F.col(id).alias("id"), _whole(F.col(vector)).alias("x")).where("x is not null")
    rows = stored(rows, "whole_vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(place, "id", "x").limit(CLUSTERS).select("x").collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, SIZE)
    if not len(centroids):
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(ROUNDS):
        sums = rows.select("x").mapInArrow(partial(_sum_clusters, centroids), "cluster int, n bigint, total array<bigint>")
        places = (F.sum(F.get("total", F.lit(k))).alias(f"s{k}") for k in range(SIZE))
        for r in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *places).collect():
            centroids[r["cluster"]] = [r[f"s{k}"] // r["n"] for k in range(SIZE)]
    kind = f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance bigint"
    assigned = stored(rows.mapInArrow(partial(_assign, centroids), kind), "clusters")
    discard(rows)
    return assigned, centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    clusters = [(k, spread.get(k, 0), sum(spread.values()), d) for k, d in enumerate(digests)]
    described = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
