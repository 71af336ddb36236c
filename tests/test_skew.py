"""Hot-key splitting gives exactly the plain join's rows, and splits the hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators.skew import hot_keys, hot_split_join, split_hot_join
from tests.compare import normalised


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key "hot" holds half of all facts, some keys are null or unmatched.
    facts = [(i, "hot" if i % 2 == 0 else (None if i % 7 == 0 else f"k{i % 13}")) for i in range(400)]
    dims = [("hot", "H1"), ("hot", "H2")] + [(f"k{j}", f"v{j}") for j in range(10)]
    return (
        spark.createDataFrame(facts, "id bigint, key string"),
        spark.createDataFrame(dims, "dim_key string, value string"),
    )


def test_hot_keys_are_bounded_and_sized(skewed):
    fact, _ = skewed
    rows = hot_keys(fact, "key", 8).collect()
    assert [(r["__hot_key"], r["__splits"]) for r in rows] == [("hot", 4)]


def test_hot_keys_across_tables_measured_against_fact_rows(spark):
    # Made-up rows: "a" holds 30 of 100 fact keys and 30 more uses in a second
    # table; "b" holds 10 in each, below the 100 / 8 share on its own.
    own = spark.createDataFrame([("a",)] * 30 + [("b",)] * 10 + [(f"c{i}",) for i in range(60)], "k string")
    extra = spark.createDataFrame([("a",)] * 30 + [("b",)] * 10, "k string")
    rows = hot_keys(own.unionByName(extra), "k", 8, rows=own.agg(F.count(F.lit(1))).scalar()).collect()
    assert sorted((r["__hot_key"], r["__splits"]) for r in rows) == [("a", 5), ("b", 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    fact, dim = skewed
    hot = hot_keys(fact, "key", 8)
    got = split_hot_join(fact, dim, "key", "dim_key", hot, F.col("id"), how=how)
    plain = fact.join(dim, fact.key == dim.dim_key, how)
    plain = plain if how == "left_anti" else plain.drop("dim_key")
    assert got.columns == plain.columns
    assert normalised(got.collect()) == normalised(plain.collect())


def test_hot_rows_spread_over_splits(skewed):
    fact, dim = skewed
    hot = hot_keys(fact, "key", 8)
    flagged = fact.join(F.broadcast(hot), fact.key == hot.__hot_key).select(
        F.pmod(F.xxhash64("id"), F.col("__splits")).alias("split")
    )
    sizes = [r["count"] for r in flagged.groupBy("split").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 0.4 * sum(sizes)


@pytest.fixture(scope="module")
def copies(spark):
    # Made-up rows: half of all facts are exact copies of one row, some keys are null.
    facts = [(1, "hot")] * 200 + [(i, None if i % 9 == 0 else f"k{i % 13}") for i in range(2, 202)]
    dims = [("hot", "H1"), ("hot", "H2")] + [(f"k{j}", f"v{j}") for j in range(10)]
    return (
        spark.createDataFrame(facts, "id bigint, key string").repartition(4),
        spark.createDataFrame(dims, "dim_key string, value string"),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_positional_split_join_equals_plain_join(copies, how):
    fact, dim = copies
    got = hot_split_join(fact, dim, "key", "dim_key", how=how)
    plain = fact.join(dim, fact.key == dim.dim_key, how)
    plain = plain if how in ("left_semi", "left_anti") else plain.drop("dim_key")
    assert got.columns == plain.columns
    assert normalised(got.collect()) == normalised(plain.collect())


SHUFFLED_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_copies_of_one_row_spread_over_splits(spark, copies):
    fact, dim = copies
    saved = {k: spark.conf.get(k, None) for k in SHUFFLED_ONLY}
    for k, v in SHUFFLED_ONLY.items():
        spark.conf.set(k, v)
    try:
        joined = hot_split_join(fact, dim.where(F.col("value") == "H1"), "key", "dim_key", how="inner")
        per_task = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    sizes = [r["count"] for r in per_task]
    assert sum(sizes) == 200 and len(sizes) >= 3 and max(sizes) < 0.5 * sum(sizes)
