"""Collapse a history table to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in ``newest_first`` order.

    A ``row_number() = 1`` filter over a window lets Spark insert a partial
    group limit before the shuffle, so every map task sends at most one row per
    key: a key holding a large share of the history still costs one row per
    task at the exchange, never a whole group in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def newest_by_time_then_id(time_col: str, id_col: str) -> list[Column]:
    """Latest time first, an unknown time counting as the latest, ties to the higher id."""
    return [F.col(time_col).desc_nulls_first(), F.col(id_col).desc_nulls_last()]
