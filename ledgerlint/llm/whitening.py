"""Whitening vectors: uncorrelated components of variance one, by distributed block matrices.

Centred vectors become the rows of a block matrix. Its transpose times itself gives the scatter between
dimensions, small enough to be taken apart locally, and multiplying by the whitening matrix projects
every row. Vectors are rounded to whole numbers first, so that sums are exact and a large common offset
costs no precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.catalog import read_table
from ledgerlint.sources.intermediate import stored

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
ROWS_PER_BLOCK = 4096
# Row blocks that one task multiplies.
BLOCKS_A_TASK = 8
# Entries below this size keep exact sums within 64 bits.
LARGEST = 2**30


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: the number of distinct vectors, their sums per dimension, and the result.

    ``variances`` are the components' variances, falling; ``total_variance`` is that of all dimensions together.
    ``identity_error`` is the largest difference between the whitened vectors' covariance and the identity.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _numbered(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The stored vectors with consecutive numbers in ``index``, and how many there are."""
    rows = stored(vectors.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())
    starts, n = [], 0
    for k, size in sizes:
        starts.append((k, n))
        n += size
    starts = rows.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("start")
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("index", place).drop("part", "at", "start"), n


def _blocks(rows: DataFrame, n: int, whitening_of: tuple[int, list[int]]) -> BlockMatrix:
    """The vectors ``x``, less their mean, as a block matrix with one row each."""
    count, sums = whitening_of
    # Exact up to the division.
    centred = F.transform(F.arrays_zip("x", F.array(*map(F.lit, sums)).alias("s")), lambda v: (v["x"] * F.lit(count) - v["s"]) / F.lit(float(count)))
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, len(sums))
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, len(sums))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. The long side is split, so that no task gets all blocks."""
    splits = -(-rows.numRows() // (ROWS_PER_BLOCK * BLOCKS_A_TASK))
    left, right = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper._java_model
    return BlockMatrix(left.call("multiply", right, splits), rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Project vectors on at most ``COMPONENTS`` principal components, each scaled to variance one.

    Every entry becomes the largest whole number not above ``SCALE`` times itself, plus ``OFFSET``. Mean and covariance are those
    of the distinct vectors, each counted once. Returns ``(id, x, whitened)`` per vector, with the whole
    numbers and one number per component, and what was learned. Components without variance are left out. Vectors that
    are null, empty, or hold a null, a non-finite number or one from ``LARGEST`` on are dropped, and so are those whose length
    is not the most frequent one. Without any vector, nothing is learned and the result is empty.
    """
    double = F.col(vector).cast("array<double>")
    whole = F.transform(double, lambda v: F.floor(v * SCALE).cast("bigint") + OFFSET)
    rows = vectors.select(F.col(id).alias("id"), F.when(_usable(double), whole).alias("x")).where("x is not null")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    size = common["size"]
    rows, n_rows = _numbered(rows.where(F.size("x") == size), "whole_vectors")
    fit, n = _numbered(rows.select("x").distinct(), "distinct_vectors")
    sums = list(fit.agg(*(F.sum(F.get("x", F.lit(k))) for k in range(size))).first())

    fitted = _blocks(fit, n, (n, sums))
    variances, directions = np.linalg.eigh(_scatter(fitted) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    some = np.flatnonzero(variances > size * np.finfo(float).eps * variances[0])[:COMPONENTS]
    if not len(some):
        return rows.select("id", "x", F.array().cast("array<double>").alias("whitened")), Whitening(n, sums, variances[:0], 0.0, 0.0)
    scaled = directions[:, some] / np.sqrt(variances[some])
    block = Matrices.dense(size, len(some), scaled.ravel(order="F"))
    projection = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), size, len(some))
    error = np.abs(_scatter(fitted.multiply(projection)) / n - np.eye(len(some))).max()

    projected = _blocks(rows, n_rows, (n, sums)).multiply(projection).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    projected = stored(projected.select("index", vector_to_array("vector").alias("whitened")), "whitened_vectors")
    learned = Whitening(n, sums, variances[some], float(variances.sum()), float(error))
    return rows.join(projected, "index").select("id", "x", "whitened"), learned


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component, with the embedding's exact deviation from the mean.

    ``deviation`` is the squared distance to the sums, after multiplying the vector by the number of distinct ones; it
    is null where that does not fit 64 bits.
    """
    rows, learned = whiten(read_table(spark, data_dir, "embeddings"))
    learned = learned or Whitening(0, [], np.zeros(0), 0.0, 0.0)
    exact = "decimal(38,0)"
    gaps = F.zip_with("x", F.array(*map(F.lit, learned.sums)), lambda x, s: (x * F.lit(learned.n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast(exact), lambda total, gap: (total + gap * gap).cast(exact)).try_cast("bigint")
    explained = F.array(*(F.lit(float(v / learned.total_variance)) for v in learned.variances)).cast("array<double>")
    rows = rows.select("id", deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.lit(learned.n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("k")).alias("explained"), F.lit(learned.identity_error).alias("identity_error"),
    )
