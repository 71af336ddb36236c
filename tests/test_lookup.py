"""Lookups of any size give each fact row once; times, zones and numbers end where their text ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import parse_calendar_date, parse_instant
from ledgerlint.functions.zones import with_safe_zone
from ledgerlint.operators.lookup import left_lookup


def test_left_lookup_keeps_every_row(spark):
    fact = spark.range(5000).select("id", F.when(F.col("id") % 5 > 0, F.lit(1)).alias("key"))
    fact = fact.union(fact.limit(10))
    lookup = spark.range(150_000).select("id", F.concat(F.lit("v"), "id").alias("value")).withColumnRenamed("id", "k")
    for threshold in ("10485760", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        found = left_lookup(fact, lookup, "key", "k")
        counts = {r["value"]: r["count"] for r in found.groupBy("value").count().collect()}
        assert counts == {"v1": 4008, None: 1002}
        assert found.columns == ["id", "key", "value"]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_trailing_line_break_is_not_a_value(spark):
    rows = [("2024-05-01 12:17:31\n",), ("05/01/2024 12:17\n",), ("2025-03-31\n",), ("3/31/2025\n",)]
    df = spark.createDataFrame(rows, "t string")
    assert df.where(parse_instant("t").isNotNull() | parse_calendar_date("t").isNotNull()).count() == 0


def test_fractions_of_any_length_keep_microseconds(spark):
    df = spark.createDataFrame([("2024-05-01T12:17:31.123456789012Z",)], "t string")
    assert df.select(parse_instant("t").cast("string")).first()[0] == "2024-05-01 12:17:31.123456"


def test_zone_with_line_break_falls_back_and_alias_resolves(spark):
    df = spark.createDataFrame([("+07:00\n",), ("roc",), ("+07:00",)], "z string")
    found = {r["z"]: r["zone"] for r in with_safe_zone(df, "z", "zone").collect()}
    assert found == {"+07:00\n": "UTC", "roc": "Asia/Taipei", "+07:00": "+07:00"}
