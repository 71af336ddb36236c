"""Joins that split hot keys over several tasks.

A shuffled join sends every row of one key to one task, so a key holding a
large share of the rows (one member who refers a few percent of all
referrals, one referral owning a tenth of all log events) makes one task do
that share of the work. Adaptive skew handling only splits partitions read
straight from a shuffle; a dimension that arrives already partitioned by a
window or an aggregate is out of its reach. These joins split such keys
explicitly:

1. :func:`hot_keys` finds keys holding more than ``1/parts`` of the rows and
   how many splits each needs. There are at most ``parts`` of them, a bound
   that makes the list safe to broadcast.
2. Rows of a hot key get a split number from a hash of a spreading column;
   the dimension rows of that key are repeated once per split. The join is on
   the key and the split, so each split of a hot key is its own task, and the
   result is exactly that of the plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Keys a frequency sketch follows for each key that can be hot: counts are then off by at most
# a twentieth of the share that makes a key hot, which moves splits and never rows.
FOLLOWED = 64
MOST_FOLLOWED = 1_000_000


def _frequent(key: str, parts: int) -> Column:
    followed = min(FOLLOWED * (parts + 1), MOST_FOLLOWED)
    return F.expr(f"approx_top_k(`{key}`, {min(4 * parts + 1, followed)}, {followed})")


def hot_keys(df: DataFrame, key: str, parts: int, rows: Column | None = None) -> DataFrame:
    """Keys of ``df`` with more than ``1/parts`` of its rows: ``__hot_key``, ``__splits``.

    One pass over the column with a sketch per task; the keys are not shuffled.
    ``__splits`` is the number of ``1/parts`` shares the key holds, rounded
    up, so each split is about one average partition. At most ``parts`` rows.
    ``rows`` (a scalar column) measures the share against another row count; ``df`` may
    then hold candidate key occurrences from several tables, and the list has
    at most ``4 * parts`` keys.
    """
    measured = df.agg(_frequent(key, parts).alias("__top"), F.count(F.lit(1)).alias("__rows"))
    share = (F.col("__rows") if rows is None else rows) / F.lit(parts)
    found = measured.select(share.alias("__share"), F.explode("__top").alias("__top"))
    return found.where((F.col("__top.count") > F.col("__share")) & F.col("__top.item").isNotNull()).select(
        F.col("__top.item").alias("__hot_key"),
        F.ceil(F.col("__top.count") / F.col("__share")).cast("int").alias("__splits"),
    )


def key_counts(df: DataFrame, keys: list[str], parts: int) -> tuple[int, dict[str, dict]]:
    """The number of rows, and per column its most frequent keys with their counts.

    Runs one job over these columns. At most ``4 * parts`` keys per column reach the driver.
    """
    measured = df.agg(F.count(F.lit(1)).alias("__rows"), *(_frequent(k, parts).alias(k) for k in keys)).first()
    return measured["__rows"], {k: {t["item"]: t["count"] for t in measured[k] if t["item"] is not None} for k in keys}


def hot_list(df: DataFrame, key: str, counts: dict, rows: int, parts: int) -> DataFrame | None:
    """The hot keys among measured ``counts``, as :func:`hot_keys` returns them; None if there are none."""
    splits = [(k, -(-n * parts // rows)) for k, n in counts.items() if n * parts > rows]
    kind = df.schema[key].dataType.simpleString()
    return df.sparkSession.createDataFrame(splits, f"__hot_key {kind}, __splits int") if splits else None


def with_split(fact: DataFrame, fact_key: str, hot: DataFrame | None, spread: Column, name: str) -> DataFrame:
    """Add the shuffle key ``<name>_key`` and split ``<name>_split`` for joins on ``fact_key``.

    A null key is replaced by a hash of ``spread`` so null-keyed rows spread
    out (a guard in :func:`join_split` keeps them unmatched); a hot key's rows
    get a split number from the same hash. ``hot`` is None where no key is hot.
    """
    spread_hash = F.xxhash64(spread)
    if hot is None:
        f = fact.withColumn("__splits", F.lit(None).cast("int"))
    else:
        f = fact.join(F.broadcast(hot), F.col(fact_key) == F.col("__hot_key"), "left").drop("__hot_key")
    return f.withColumns({
        f"{name}_key": F.coalesce(F.col(fact_key), spread_hash.cast(fact.schema[fact_key].dataType)),
        f"{name}_split": F.when(F.col("__splits").isNotNull(), F.pmod(spread_hash, F.col("__splits")))
        .otherwise(F.lit(0)).cast("int"),
    }).drop("__splits")


SPLIT = "__dim_split"
POSITION = "__position"


def replicate_hot(dim: DataFrame, dim_key: str, hot: DataFrame | None) -> DataFrame:
    """Add ``__dim_split``: every row of a hot key repeated once per split, others split 0.

    Applied to a history before it is collapsed, with the split added to the
    grouping keys, the collapsed dimension comes out partitioned the way
    :func:`join_replicated` needs and is not shuffled again for the join.
    """
    if hot is None:
        return dim.withColumn(SPLIT, F.lit(0))
    d = dim.join(F.broadcast(hot), F.col(dim_key) == F.col("__hot_key"), "left").drop("__hot_key")
    return d.withColumn(
        SPLIT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__splits"), F.lit(1)) - 1))
    ).drop("__splits")


def join_replicated(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, name: str, how: str = "left"
) -> DataFrame:
    """Join a fact prepared by :func:`with_split` to a dimension from :func:`replicate_hot`."""
    d = dim.withColumnRenamed(dim_key, "__dim_key")
    cond = (
        (F.col(f"{name}_key") == F.col("__dim_key"))
        & (F.col(f"{name}_split") == F.col(SPLIT))
        & F.col(fact_key).isNotNull()
    )
    joined = fact.join(d, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("__dim_key", SPLIT)


def join_split(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot: DataFrame, name: str,
    how: str = "left",
) -> DataFrame:
    """Join a fact prepared by :func:`with_split` to ``dim`` on the key and split.

    The dimension rows of a hot key are repeated once per split; ``dim_key`` is
    dropped. Several joins on the same prepared columns share one exchange of
    the fact.
    """
    return join_replicated(fact, replicate_hot(dim, dim_key, hot), fact_key, dim_key, name, how)


def split_hot_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    hot: DataFrame,
    spread: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``fact.fact_key`` to ``dim.dim_key``: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    ``hot`` comes from :func:`hot_keys` on the fact's key; ``spread`` (for
    example the fact's own id) picks a hot row's split and spreads null keys,
    which match nothing. ``dim_key`` is dropped.
    """
    prepared = with_split(fact, fact_key, hot, spread, "__join")
    joined = join_split(prepared, dim, fact_key, dim_key, hot, "__join", how)
    return joined.drop("__join_key", "__join_split")


def shuffle_parts(df: DataFrame) -> int:
    """The session's shuffle partition count: the unit a hot key is measured against."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_split_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    measured: DataFrame | None = None,
) -> DataFrame:
    """:func:`split_hot_join` with the hot keys measured on ``fact`` and rows spread by position.

    A row's position tells apart even rows that are exact copies, so a key made of
    many copies of one row still spreads over its splits. Only a table as scanned gives
    a task that runs again the same positions: a fact that comes out of a join must carry
    them from its scan in the column ``POSITION``, which then stays, and should name the
    scanned table in ``measured``, so that looking for hot keys repeats no join. ``how`` may
    also be ``left_semi``.
    """
    hot = hot_keys(fact if measured is None else measured, fact_key, shuffle_parts(fact))
    if POSITION in fact.columns:
        return split_hot_join(fact, dim, fact_key, dim_key, hot, F.col(POSITION), how)
    positioned = fact.withColumn(POSITION, F.monotonically_increasing_id())
    return split_hot_join(positioned, dim, fact_key, dim_key, hot, F.col(POSITION), how).drop(POSITION)
