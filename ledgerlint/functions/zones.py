"""Guarding per-row time zone names.

Zone columns hold IANA names in any letter case, ``+HH:MM`` offsets, padding,
blanks, unknown names and nulls. Spark raises on a name it does not know, so a
zone is resolved before use:

* an IANA name, matched ignoring letter case, becomes its canonical spelling;
* a ``+HH:MM``/``-HH:MM`` offset up to 18 hours is used as it is;
* anything else, null, blank and padded values included, falls back.

Names are resolved through a small lookup table joined by broadcast: the time
zone database has about 600 names, a fixed bound that does not grow with data.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names in Python's zone list that the JVM's zone rules do not know.
JVM_UNKNOWN_ZONES = frozenset({"Factory", "ROC", "localtime"})
# Of those, names that have another spelling the JVM knows.
ZONE_ALIASES = {"ROC": "Asia/Taipei"}

OFFSET_ZONE = r"^[+-](0\d|1[0-7]):[0-5]\d\z|^[+-]18:00\z"


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """Canonical IANA names usable by Spark, from the installed tz database."""
    return tuple(sorted(zoneinfo.available_timezones() - JVM_UNKNOWN_ZONES))


def zone_lookup(spark: SparkSession) -> DataFrame:
    """Two columns: ``zone_key`` (lower-case name) and ``zone_name`` (canonical)."""
    names = {name: name for name in iana_zone_names()} | ZONE_ALIASES
    rows = [(name.lower(), canonical) for name, canonical in names.items()]
    return spark.createDataFrame(rows, "zone_key string, zone_name string")


def with_safe_zone(
    df: DataFrame, zone_col: str, out_col: str, default: str = "UTC"
) -> DataFrame:
    """Add ``out_col``: the usable zone for ``zone_col``, else ``default``."""
    spark = df.sparkSession
    key = f"__zone_key_{out_col}"
    names = zone_lookup(spark).withColumnRenamed("zone_key", key).withColumnRenamed(
        "zone_name", f"__zone_name_{out_col}"
    )
    z = F.col(zone_col)
    joined = df.withColumn(key, F.lower(z)).join(F.broadcast(names), key, "left")
    resolved = (
        F.when(z.rlike(OFFSET_ZONE), z)
        .when(F.col(f"__zone_name_{out_col}").isNotNull(), F.col(f"__zone_name_{out_col}"))
        .otherwise(F.lit(default))
    )
    return joined.withColumn(out_col, resolved).drop(key, f"__zone_name_{out_col}")


def is_valid_zone(df: DataFrame, zone_col: str, out_col: str) -> DataFrame:
    """Add boolean ``out_col``: whether ``zone_col`` is usable as it stands."""
    spark = df.sparkSession
    key = f"__zone_key_{out_col}"
    names = zone_lookup(spark).withColumnRenamed("zone_key", key).withColumn(
        f"__zone_hit_{out_col}", F.lit(True)
    ).drop("zone_name")
    z = F.col(zone_col)
    joined = df.withColumn(key, F.lower(z)).join(F.broadcast(names), key, "left")
    valid = z.rlike(OFFSET_ZONE) | F.col(f"__zone_hit_{out_col}").isNotNull()
    return joined.withColumn(out_col, F.coalesce(valid, F.lit(False))).drop(
        key, f"__zone_hit_{out_col}"
    )
