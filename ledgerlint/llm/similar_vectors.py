"""Near copies among embeddings: vectors of one label that point almost the same way.

Random hyperplanes give each vector one bit per plane, and vectors that agree in all bits of a
table meet in one of its buckets. There every pair is compared exactly. Large buckets are cut
into blocks and every two blocks are compared in a task of their own, so no task holds more
than two blocks. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.components import components
from ledgerlint.sources.intermediate import stored
from ledgerlint.sources.catalog import read_table

COSINE = 0.98
# Two vectors at that cosine agree in one plane with probability 0.936, in all planes of a table
# with 0.45, and in some table with 0.99999.
PLANES = 12
TABLES = 20
BLOCK = 1000


@lru_cache(maxsize=8)
def _planes(size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(size)).standard_normal((size, TABLES * PLANES))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _buckets(vectors: pa.Array) -> pa.Array:
    """The bucket of each vector in every table."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), TABLES), np.int32)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        bits = _matrix(vectors.take(pa.array(own))) @ _planes(int(size)) > 0
        out[own] = bits.reshape(len(own), TABLES, PLANES) @ (1 << np.arange(PLANES))
    return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), TABLES).cast(pa.list_(pa.int32()))


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For every row, the first row it reaches over links."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(group: pa.Table) -> pa.Table:
    """Links of each vector in one pair of blocks, and the smallest vector it reaches there.

    A pair that meets in several tables counts in the first. Pairs within a block count only
    where the block is paired with itself.
    """
    group = group.combine_chunks().sort_by("id")
    table, i, j = (group[c][0].as_py() for c in ("table", "i", "j"))
    rows = _matrix(group["vector"].combine_chunks())
    block = group["block"].to_numpy()
    buckets = group["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), TABLES)
    linked = rows @ rows.T >= COSINE
    np.fill_diagonal(linked, False)
    if i != j:
        linked &= block[:, None] != block
    x, y = np.nonzero(linked)
    first = (buckets[x, :table] != buckets[y, :table]).all(axis=1)
    n = np.bincount(x[first], group["copies"].to_numpy()[y[first]], minlength=len(rows)).astype(np.int64)
    ids, some = group["id"].to_numpy(), np.unique(x)
    return pa.table({"id": ids[some], "n": n[some], "reached": ids[_smallest_reachable(linked)[some]]})


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return finite & F.exists(vector, lambda v: v != 0)


def similar_vector_groups(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``COSINE``.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row: the number of other rows
    linked to it, the smallest id reachable over links, and whether that is its own. Rows with
    a null label, or whose vector is null, empty, zero or holds a null or non-finite number, link
    with nothing, and neither do vectors of different lengths. Rows that repeat an id count as
    rows of their own. A row without an id is returned with null group and not counted. Other
    columns are not used.
    """
    rows = vectors.select(
        F.col(id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    # Two hashes from different starts: together they identify a vector.
    content = F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "label", "vector").alias("y"))
    rows = rows.withColumn("content", F.when(usable, content))
    named = stored(rows.select("vec_id", "content"), "vector_names")
    distinct = rows.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct.withColumn("buckets", F.arrow_udf(_buckets, "array<int>")("vector")), "vectors")

    key = ["label", "size", "table", "bucket"]
    placed = distinct.select("id", "label", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    blocks = placed.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = stored(blocks.select(*key, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "full_buckets")
    member = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    member = member.withColumn("other", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    member = stored(member.select(*key, "i", "j", "block", "id"), "bucket_members")
    met = member.join(distinct.select("id", "vector", "buckets", "copies"), "id")
    found = met.groupBy(*key, "i", "j").applyInArrow(_compare, "id bigint, n bigint, reached bigint")
    found = stored(found, "vector_links")

    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    result = distinct.select("content", "id", "copies").join(counts, "id", "left")
    result = result.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "content",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = named.where("content is not null").join(stored(result, "vector_groups"), "content").drop("content")
    alone = named.where("content is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every embedding."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
