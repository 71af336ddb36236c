"""Enriching a fact table from dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left outer equi-join of ``fact.fact_key`` to ``dim.dim_key``; ``dim_key`` is dropped.

    Null keys match nothing. For lookups of any size whose keys many rows may share: Spark
    broadcasts a small one, and otherwise splits the rows of a frequent key by adaptive
    skew handling, since both sides reach the join straight from a scan or a shuffle.
    """
    right = dim.withColumnRenamed(dim_key, "__dim_key")
    return fact.join(right, F.col(fact_key) == F.col("__dim_key"), "left").drop("__dim_key")

