"""Near copies: documents whose sets of word shingles overlap almost wholly.

An exact Jaccard join that treats small and large sets differently:

- *Small sets* list all subsets they could share with a partner. Within one subset, every
  set that links to another also links to the smallest one, so one link each is enough.
- *Large sets* scan inverted lists of their rarest shingles: two sets that overlap enough
  share one of them. Each list first offers its members to the one that has fewest rarer
  shingles, usually the common original; only members still in different groups after that
  are compared with each other, so a group of copies never becomes all its pairs.

The size that divides the two comes from what either way would cost on the sets at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.operators.components import components
from ledgerlint.session import small_batches
from ledgerlint.sources.intermediate import stored
from ledgerlint.llm.words import mix, shingle_sets
from ledgerlint.sources.catalog import read_table

# Two sets link when they share at least this many hundredths of their union.
PERCENT = 80
# Shingles found in more documents than this go last in every set's order.
COMMON_DOCUMENTS = 40
# As many of them are told apart from the rest, the most frequent first (9 MB on each worker).
MOST_COMMON_SHINGLES = 1_000_000
# Sets up to this size may list subsets; beyond it there are too many.
MOST_SMALL = 14
# What finding and comparing a partner costs, in rows of an inverted list.
COMPARE_COST = 10
COUNTED_BELOW = np.uint64(1 << 63)
SKETCH_BITS = 1024


def _set_key(found: np.ndarray) -> int:
    """Identifies a set of shingles: equal sets have equal keys."""
    return int(mix(np.array([np.add.reduce(found) + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def _smallest_partner(n: int) -> int:
    return -(-PERCENT * n // 100)


@lru_cache(maxsize=256)
def _choices(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), np.int64).reshape(-1, size)


def _subset_rows(n: int) -> int:
    return sum(comb(n, c) for c in range(_smallest_partner(n), n + 1))


def small_sizes(counts: dict[int, int]) -> int:
    """The largest set size that lists its subsets, given the number of sets of each size.

    Sets just below the boundary also go into inverted lists, where they meet larger ones.
    """
    def cost(most: int) -> int:
        listed = sum(_subset_rows(n) * k for n, k in counts.items() if n <= most)
        scanned = sum((n - _smallest_partner(n) + 1 + COMPARE_COST) * k
                      for n, k in counts.items() if n >= _smallest_partner(most + 1))
        return listed + scanned

    return min(range(MOST_SMALL + 1), key=cost)


def _sketch(found: np.ndarray) -> np.ndarray:
    """For each of many bins, whether it holds an odd number of the set's shingles.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    bins = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(bins.astype(np.uint8) & 1).view(np.int64)


def _set_summaries(texts: pa.Array) -> pa.Array:
    sets = [(len(s), _set_key(s), _sketch(s)) if len(s) else (0, None, None) for s in shingle_sets(texts)]
    columns = zip(*sets, strict=True) if sets else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n", "id", "sketch"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half of all shingles, with the number of sets in the batch that hold each.

    The other half comes last in every order, so it needs no counts.
    """
    for batch in batches:
        found = [s[: np.searchsorted(s, COUNTED_BELOW)] for s in shingle_sets(batch.column(0))]
        shingles, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.record_batch([pa.array(shingles.view(np.int64)), pa.array(counts, pa.int64())], ["shingle", "n"])


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the power of two below each one's count."""
    counts = docs.select("text").mapInArrow(_count_shingles, "shingle bigint, n bigint")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON_DOCUMENTS)
    top = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON_SHINGLES).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(top["n"].to_numpy()[order]).astype(np.int8)


def _by_rarity(found: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Order a sorted set: rare shingles, then ever more frequent ones, then uncounted ones."""
    shingles, level = common
    counted = found[: np.searchsorted(found, COUNTED_BELOW)]
    if len(shingles) and len(counted):
        at = np.minimum(np.searchsorted(shingles, counted), len(shingles) - 1)
        levels = np.where(shingles[at] == counted, level[at], 0)
        if levels.any():
            return np.concatenate((counted[np.argsort(levels, kind="stable")], found[len(counted):]))
    return found


def _list_entries(
    most_small: int, common: tuple[np.ndarray, np.ndarray]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``(key, id, place)`` of each distinct set a task meets.

    ``place`` holds two numbers, the set's size in the upper half. For inverted lists, ``key``
    is a shingle and the lower half its place in the set's order. For subsets, the lower half
    is the subset's size, and ``place`` is negative.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, ids, places = [], [], []

            def add(key: np.ndarray, found: np.ndarray, place: np.ndarray) -> None:
                keys.append(key)
                ids.append(np.full(len(key), identity))
                places.append((len(found) << 32) + place)

            for found in shingle_sets(batch.column(0)):
                if not len(found) or (identity := _set_key(found)) in seen:
                    continue
                seen.add(identity)
                n, least = len(found), _smallest_partner(len(found))
                if n <= most_small:
                    for size in range(least, n + 1):
                        subsets = np.add.reduce(found[_choices(n, size)], axis=1)
                        add(mix(subsets + np.uint64(size)), found, np.full(len(subsets), size))
                        places[-1] *= -1
                if n >= _smallest_partner(most_small + 1):
                    rarest = _by_rarity(found, common)[: n - least + 1]
                    add(rarest, found, np.arange(len(rarest)))
            if keys:
                yield pa.record_batch(
                    [pa.array(np.concatenate(c).view(np.int64)) for c in (keys, ids, places)], ["key", "id", "place"]
                )

    return entries


def _may_link(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether two sets whose first common shingle stands at these places can overlap enough."""
    return (100 + PERCENT) * F.least(n - at, other_n - other_at) >= PERCENT * (n + other_n)


def _sketches_allow(n: Column, sketch: Column, other_n: Column, other_sketch: Column) -> Column:
    """Whether two sets may differ in as few shingles as linked ones do."""
    words = range(SKETCH_BITS // 64)
    different = sum((F.bit_count(sketch[k].bitwiseXOR(other_sketch[k])) for k in words), F.lit(0))
    return (100 + PERCENT) * different <= (100 - PERCENT) * (n + other_n)


def _packed_sets(texts: pa.Array) -> pa.Array:
    sets = [(_set_key(s) if len(s) else None, s.tobytes()) for s in shingle_sets(texts)]
    ids, packed = zip(*sets, strict=True) if sets else ((), ())
    return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "shingles"])


def _overlap_enough(first: pa.Array, second: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(first, second, strict=True):
        x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= PERCENT * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def compare_sets(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that really overlap enough, from one text of each set."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(sets.join(named, "id").select("doc_id").distinct(), "set_texts")
    packed = F.arrow_udf(_packed_sets, "struct<id:bigint,shingles:binary>")
    content = docs.join(texts, "doc_id").select(packed("text").alias("s")).select("s.*")
    content = stored(content.dropDuplicates(["id"]), "set_contents")
    both = pairs.join(content.toDF("a", "x"), "a").join(content.toDF("b", "y"), "b")
    return both.where(F.arrow_udf(_overlap_enough, "boolean")("x", "y")).select("a", "b")


def near_copy_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that reach each other over links of nearly equal shingle sets.

    Returns ``(doc_id, n_shingles, component_id)`` for every row; ``component_id`` is the
    smallest id in the group. A text without words (null, empty or only white space) has no
    shingles and stands alone. Equal texts always group; rows that repeat an id are all
    returned. A row without an id joins its group too, and has a null group only if nobody
    there has an id. Other columns are not used.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    summary = F.arrow_udf(_set_summaries, "struct<n:bigint,id:bigint,sketch:array<bigint>>")
    measured = stored(docs.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*"), "measured")
    sets = measured.where("n > 0").groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    sets = stored(sets, "shingle_sets")
    counts = sets.where(F.col("n") <= 2 * MOST_SMALL).groupBy("n").count().collect()
    most_small = small_sizes(dict(map(tuple, counts)))

    entries = _list_entries(most_small, common_shingles(docs))
    lists = docs.select("text").mapInArrow(entries, "key bigint, id bigint, place bigint").repartition("key")
    place = F.abs("place")
    lists = lists.select(
        "key",
        "id",
        (F.col("place") < 0).alias("subset"),
        F.shiftright(place, 32).alias("n"),
        place.bitwiseAND(F.lit(0xFFFFFFFF)).alias("at"),
    )
    # The head of a list is the set with fewest rarer shingles, or the smallest set of a subset.
    ordered = Window.partitionBy("key").orderBy(F.when(F.col("subset"), F.col("n")).otherwise(F.col("at") / F.col("n")), "id")
    lists = lists.select(
        "*",
        F.first(F.struct("id", "n", "at")).over(ordered).alias("head"),
        (F.lag("id").over(ordered) != F.col("id")).alias("after"),
        (F.lead("id").over(ordered) != F.col("id")).alias("before"),
    )
    lists = stored(lists.where("after or before").drop("after", "before"), "shingle_lists")

    offered = lists.where(F.col("head.id") != F.col("id"))
    by_subset = (100 + PERCENT) * F.col("at") >= PERCENT * (F.col("n") + F.col("head.n"))
    small = offered.where(F.col("subset") & by_subset).select(F.col("head.id").alias("a"), F.col("id").alias("b"))
    large = offered.where(~F.col("subset") & _may_link(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at")))
    large = large.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct()
    first, second = (sets.select(F.col("id").alias(c), F.struct("n", "sketch").alias(f"{c}_set")) for c in "ab")
    large = large.join(first, "a").join(second, "b").where(
        _sketches_allow(F.col("a_set.n"), F.col("a_set.sketch"), F.col("b_set.n"), F.col("b_set.sketch"))
    )
    large = stored(large.select("a", "b"), "set_pairs")
    links = stored(compare_sets(large, docs, sets).union(small), "set_links")
    groups = components(links)

    # Lists that still hold several groups: compare their members across groups.
    member = lists.where("not subset").drop("head", "subset").join(groups.toDF("id", "component"), "id", "left")
    member = stored(member.withColumn("component", F.coalesce("component", "id")), "list_members")
    mixed = member.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    member = member.join(mixed.select("key"), "key").join(sets.select("id", "sketch"), "id")
    member = stored(member, "mixed_lists")
    other = member.select("key", F.struct("*").alias("other"))
    across = member.join(other, "key").where(
        (F.col("component") != F.col("other.component"))
        & (F.col("id") < F.col("other.id"))
        & _may_link(F.col("n"), F.col("at"), F.col("other.n"), F.col("other.at"))
        & _sketches_allow(F.col("n"), F.col("sketch"), F.col("other.n"), F.col("other.sketch"))
    )
    across = stored(across.select(F.col("id").alias("a"), F.col("other.id").alias("b")).distinct(), "set_pairs")
    more = stored(compare_sets(across, docs, sets), "set_links")
    if not more.isEmpty():
        groups = components(links.union(more))

    grouped = measured.join(groups.toDF("id", "component"), "id", "left")
    grouped = stored(grouped.select("doc_id", "n", F.coalesce("component", "id").alias("component")), "grouped")
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_words = grouped.where("n > 0").join(stored(smallest, "smallest"), "component")
    alone = grouped.where("n = 0").withColumn("component_id", F.col("doc_id"))
    return with_words.unionByName(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
