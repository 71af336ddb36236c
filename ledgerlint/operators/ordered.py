"""Running maxima and exact medians of large groups, or of a whole table, without one task for all.

Both cut the rows into ranges of the ordering column that hold about equally many rows each.
Within a range a window does the work; between ranges only one value per range is carried on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.operators.skew import shuffle_parts


def with_ranges(df: DataFrame, order: str, name: str = "__range", parts: int | None = None) -> DataFrame:
    """Add the number of each row's range of ``order``, a numeric column.

    Ranges hold about ``1/parts`` of the rows each (``parts`` is the number of shuffle
    partitions unless given); rows of equal order share a range. Nulls get a range of
    their own. One pass over the column finds the bounds.
    """
    parts = parts or shuffle_parts(df)
    shares = [k / parts for k in range(1, parts)]
    bounds = sorted(set(df.approxQuantile(order, shares, 1 / (4 * parts)))) if shares else []
    if not bounds:
        return df.withColumn(name, F.when(F.col(order).isNull(), 1).otherwise(0))
    found = Bucketizer(
        splits=[-float("inf"), *bounds, float("inf")], inputCol="__order", outputCol=name, handleInvalid="keep"
    ).transform(df.withColumn("__order", F.col(order).cast("double")))
    return found.withColumn(name, F.col(name).cast("int")).drop("__order")


def running_max(
    df: DataFrame, order: str, value: Column, name: str, keys: Sequence[str] = (), before: bool = False
) -> DataFrame:
    """Add the largest ``value`` among a key's rows up to this one in ``order``, a bigint column.

    Rows of equal order count, or with ``before`` only those of a lower order. ``df`` comes from
    :func:`with_ranges` on ``order``. Without ``keys`` the whole table is one sequence. A struct
    as value picks the row with the largest first field, which makes this an as-of lookup.
    Null values are passed over; rows with a null key see only their own range.
    """
    keys = list(keys)
    up_to = Window.partitionBy(*keys, "__range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1 if before else 0)
    own = df.withColumn("__own", F.max(value).over(up_to))

    tops = df.groupBy(*keys, "__range").agg(F.max(value).alias("__top"))
    listed = tops.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("__range", "__top"))).alias("__tops"))
    earlier = F.transform(
        "__tops",
        lambda top, k: F.struct(
            top["__range"].alias("__range"),
            F.array_max(F.transform(F.slice("__tops", 1, k), lambda t: t["__top"])).alias("__carried"),
        ),
    )
    carried = listed.select(*keys, F.inline(earlier)).where("__carried is not null")
    joined = own.join(carried, [*keys, "__range"], "left")
    return joined.withColumn(name, F.greatest("__own", "__carried")).drop("__own", "__carried")


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` (bigint) per ``group``: columns ``group`` and ``median`` (double).

    Counts per range show which ranges hold the middle of each group; only those are sorted.
    Null values and groups are left out.
    """
    rows = with_ranges(df.select(group, value).dropna(), value)
    counts = rows.groupBy(group, "__range").agg(F.count("*").alias("__n"))
    of_group = Window.partitionBy(group)
    up_to = of_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        group, "__range", "__n",
        F.coalesce(F.sum("__n").over(up_to), F.lit(0)).alias("__before"),
        F.floor((F.sum("__n").over(of_group) + 1) / 2).alias("__low"),
        F.floor((F.sum("__n").over(of_group) + 2) / 2).alias("__high"),
    )
    middle = counts.where("__before < __high and __before + __n >= __low").drop("__n")
    place = F.row_number().over(Window.partitionBy(group, "__range").orderBy(value)) + F.col("__before")
    ranked = rows.join(middle, [group, "__range"]).withColumn("__place", place)
    return ranked.where("__place in (__low, __high)").groupBy(group).agg(F.avg(value).alias("median"))
