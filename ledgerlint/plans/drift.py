"""How far the values of each column have shifted from one export to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.plans.changes import EARLIER, RECORD_KEYS
from ledgerlint.sources.catalog import read_table


def column_drift(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``distance``, ``new_values`` and ``lost_values``.

    ``distance`` is half the summed difference between the shares of rows that hold each value,
    null being a value too: 0 for equal shares, 1 if no value is common, null if an export has no
    rows. Values compare as stored. All columns go through one shuffle, in which equal values are
    counted beforehand; a column that only one export has is null in the other.
    """
    columns = present.columns + [c for c in earlier.columns if c not in present.columns]

    def values(df: DataFrame, now: bool) -> DataFrame:
        held = [
            F.struct(F.lit(k).alias("k"), (F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast("string").alias("value"))
            for k, c in enumerate(columns)
        ]
        return df.select(F.lit(now).alias("now"), F.inline(F.array(*held)))

    n_was, n_is = earlier.count(), present.count()
    counts = values(earlier, False).union(values(present, True)).groupBy("k", "value").agg(
        F.count_if(~F.col("now")).alias("was"), F.count_if("now").alias("is")
    )
    gap = F.abs(F.col("is") / F.lit(max(n_is, 1)) - F.col("was") / F.lit(max(n_was, 1)))
    found = counts.groupBy("k").agg(
        (F.sum(gap) / 2).alias("distance"),
        F.count_if((F.col("was") == 0) & F.col("value").isNotNull()).alias("new_values"),
        F.count_if((F.col("is") == 0) & F.col("value").isNotNull()).alias("lost_values"),
    )
    names = present.sparkSession.createDataFrame(list(enumerate(columns)), "k int, column_name string")
    return names.join(found, "k", "left").select(
        "column_name",
        F.when(F.lit(n_was > 0 and n_is > 0), F.col("distance")).alias("distance"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_values", "lost_values")),
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift of every column since the earlier export, to notice new codes and changed formats."""
    parts = []
    for name in RECORD_KEYS:
        drift = column_drift(read_table(spark, data_dir, EARLIER + name), read_table(spark, data_dir, name))
        parts.append(drift.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, parts)
