"""Column profiles of arbitrary tables, computed in one scan per table.

The exact profile counts narrow (column, value) pairs, from which rows, nulls
and distinct values all follow; the approximate profile merges HyperLogLog
sketches in two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlint.functions.text import NULL_TOKENS, null_if_token

INTEGER_TEXT = r"[+-]?[0-9]+"
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")
# Registers of each distinct-count sketch, as a power of two.
SKETCH_LG_K = 14


def _is_float(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def _missing(c: str, dt: DataType) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_float(dt) else col.isNull()


def _present(c: str, dt: DataType) -> Column:
    col = F.col(c)
    return F.when(~F.isnan(col), col) if _is_float(dt) else col


def semantic_type(dt: DataType) -> str:
    """integer, decimal, boolean, timestamp or string, from the stored type's class."""
    if isinstance(dt, IntegralType):
        return "integer"
    if isinstance(dt, FractionalType):
        return "decimal"
    if isinstance(dt, BooleanType):
        return "boolean"
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return "timestamp"
    return "string"


def _long_format(wide: DataFrame, table: str, per_column: list[tuple[str, list[Column]]]) -> DataFrame:
    rows = F.array(*[F.struct(*fields) for _, fields in per_column])
    return wide.select(F.lit(table).alias("table_name"), F.inline(rows))


def column_profile(df: DataFrame, table: str, exact: bool = True) -> DataFrame:
    """One row per column: type, rows, nulls and distinct non-null values, from one scan.

    Every cell becomes a narrow (column, value as text) pair. Pairs are counted
    map-side, shuffled once on the pair, and added up per column; a missing value
    is a pair of its own. A single aggregate with one distinct count per column
    would instead copy every whole row once per column into the shuffle.
    ``exact=False`` gives ``distinct_estimate`` instead, from :func:`approximate_profile`.
    """
    if not exact:
        return approximate_profile(df, table)
    fields = df.schema.fields
    # Columns of an empty table have no pair; list every column first.
    place = F.col("id").cast("int")
    listed = {"column_name": [f.name for f in fields], "data_type": [f.dataType.simpleString() for f in fields]}
    every = df.sparkSession.range(0, len(fields), 1, numPartitions=1).select(
        place.alias("__col"), *[F.array(*map(F.lit, texts)).cast("array<string>")[place].alias(c) for c, texts in listed.items()]
    )
    pairs = [F.struct(F.lit(i).alias("__col"), _as_text(f).alias("__value")) for i, f in enumerate(fields)]
    cells = df.select(F.inline(F.array(*pairs))) if pairs else every.selectExpr("__col", "data_type as __value")
    per_value = cells.groupBy("__col", "__value").agg(F.count(F.lit(1)).alias("__n"))
    found = per_value.groupBy("__col").agg(
        F.sum("__n").alias("row_count"),
        F.sum(F.when(F.col("__value").isNull(), F.col("__n"))).alias("null_count"),
        F.count("__value").alias("distinct_count"),
    )
    # One row per column on each side.
    return every.join(F.broadcast(found), "__col", "left").select(
        F.lit(table).alias("table_name"), "column_name", "data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")],
    )


def _count_fields(f, i: int) -> list[Column]:
    return [
        F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col("__rows").alias("row_count"),
        F.col(f"__n{i}").alias("null_count"),
    ]


def _sketch_input(f) -> Column:
    """The column as a type the HLL sketch takes: integers as they are, the rest as text.

    The sketch skips empty text, so every text value gets the same one-character
    prefix, which keeps distinct values distinct and counts the empty string.
    """
    if isinstance(f.dataType, IntegralType):
        return F.col(f.name)
    text = F.col(f.name) if isinstance(f.dataType, StringType) else _as_text(f)
    return F.concat(F.lit("|"), text)


def approximate_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and nulls exactly, distinct values estimated by mergeable HLL sketches.

    A single global aggregate would send one partial sketch per map task to
    one final task, which at many thousands of scan tasks becomes the
    bottleneck. Here each task's partial row goes to one of
    ``spark.sql.shuffle.partitions`` buckets (by its partition id), each
    bucket merges its share, and the last step unions only one sketch per
    bucket. Sketches keep 2^14 registers, about 0.8% relative error.
    """
    fields = df.schema.fields
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        partial.append(F.count_if(_missing(f.name, f.dataType)).alias(f"__n{i}"))
        partial.append(F.hll_sketch_agg(_sketch_input(f), SKETCH_LG_K).alias(f"__s{i}"))
    per_bucket = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(buckets)).alias("__bucket")).agg(*partial)
    final = [F.coalesce(F.sum("__rows"), F.lit(0)).alias("__rows")]
    for i, _ in enumerate(fields):
        final.append(F.coalesce(F.sum(f"__n{i}"), F.lit(0)).alias(f"__n{i}"))
        final.append(F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg(f"__s{i}")), F.lit(0)
        ).cast("double").alias(f"__d{i}"))
    wide = per_bucket.agg(*final)
    return _long_format(wide, table, [
        (f.name, _count_fields(f, i) + [F.col(f"__d{i}").alias("distinct_estimate")])
        for i, f in enumerate(fields)
    ])


def _as_text(f) -> Column:
    c = F.col(f.name)
    if _is_float(f.dataType):
        # NaN is missing; both zeros are one value.
        c = F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def note_examples(df: DataFrame, order: Column) -> tuple[DataFrame, Observation]:
    """``df``, and the first values that are noted while another job reads all its rows.

    :func:`first_examples` takes them instead of reading the table again, unless the table is
    empty: Spark then skips the steps that note them.
    """
    seen = Observation()
    noted = df.withColumn("__order", order).observe(seen, *_first_values(df, ordered=True))
    return noted.drop("__order"), seen


def _first_values(df: DataFrame, ordered: bool) -> list[Column]:
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        text = c.cast("string")
        if ordered:
            short = F.substring(text, 1, 200)
            aggs.append(F.min_by(short, F.when(c.isNotNull(), F.col("__order"))).alias(f"__e{i}"))
        else:
            aggs.append(F.substring(F.min(text), 1, 200).alias(f"__e{i}"))
    return aggs or [F.count(F.lit(1)).alias("__rows")]


def first_examples(df: DataFrame, table: str, order: Column | None = None, seen: Observation | None = None) -> DataFrame:
    """One row per column: its first non-null value as text, cut to 200 characters.

    ``order`` gives the stored row order (for Parquet, the file path and row
    index taken at the scan); without it the smallest value is used. An
    all-null column gives the empty string. A single aggregate with no
    grouping: each task keeps one candidate per column. ``seen`` comes from
    :func:`note_examples` once the job that reads the table has ended.
    """
    if seen is None:
        base = df if order is None else df.withColumn("__order", order)
        wide = base.agg(*_first_values(df, order is not None))
    else:
        one_row = df.sparkSession.range(0, 1, 1, numPartitions=1)
        wide = one_row.select(*[F.lit(text).cast("string").alias(c) for c, text in seen.get.items()])
    per_column = [
        (f.name, [
            F.lit(f.name).alias("column_name"),
            F.coalesce(f"__e{i}", F.lit("")).alias("example_value"),
        ])
        for i, f in enumerate(df.schema.fields)
    ]
    return _long_format(wide, table, per_column)


def column_dictionary(
    df: DataFrame, table: str, order: Column | None = None, profile: DataFrame | None = None, seen: Observation | None = None
) -> DataFrame:
    """One row per column: types, nulls, exact distinct values and a first example.

    The counts come from :func:`column_profile` and the example from
    :func:`first_examples`, two aggregates over the same scan: keeping the
    example apart keeps the row order and the values out of the per-column
    expansion that exact distinct counts need. A ``profile`` already taken, of
    this table or of several, spares counting again, and examples ``seen`` on
    that occasion spare reading the table.
    """
    counts = column_profile(df, table) if profile is None else profile.where(F.col("table_name") == table)
    examples = first_examples(df, table, order, seen)
    semantic = F.create_map(*[
        x for f in df.schema.fields for x in (F.lit(f.name), F.lit(semantic_type(f.dataType)))
    ])
    # Both sides hold one row per column of one table.
    joined = counts.join(F.broadcast(examples), ["table_name", "column_name"])
    return joined.select(
        "table_name", "column_name", "data_type",
        F.element_at(semantic, F.col("column_name")).alias("semantic_type"),
        "null_count", "distinct_count", "example_value",
        F.lit("").alias("business_description"),
    )


def inferred_types(df: DataFrame, table: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The narrowest type each column's non-missing values fit, as a CSV profile reports it.

    Non-text columns keep their stored type. Text columns, after missing-value
    tokens become null, are ``bigint`` if every value is an integer fitting 64
    bits, else ``double`` if every value is a decimal number, else ``boolean``
    if every value is a boolean word, else ``string``. A text column with no
    remaining value is ``double``, as an all-missing CSV column reads.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    text_cols = [(i, f) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, StringType)]
    for i, f in text_cols:
        v = null_if_token(f.name, tokens)
        aggs += [
            F.count(v).alias(f"__p{i}"),
            F.count_if(v.isNotNull() & ~(v.rlike(rf"^{INTEGER_TEXT}\z") & v.try_cast("bigint").isNotNull())).alias(f"__i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(rf"^{DECIMAL_TEXT}\z")).alias(f"__f{i}"),
            F.count_if(v.isNotNull() & ~v.isin(*BOOLEAN_TEXT)).alias(f"__b{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, StringType):
            inferred = (
                F.when(F.col(f"__p{i}") == 0, "double")
                .when(F.col(f"__i{i}") == 0, "bigint")
                .when(F.col(f"__f{i}") == 0, "double")
                .when(F.col(f"__b{i}") == 0, "boolean")
                .otherwise("string")
            )
        else:
            inferred = F.lit(f.dataType.simpleString())
        per_column.append((f.name, [F.lit(f.name).alias("column_name"), inferred.alias("inferred_type")]))
    return _long_format(wide, table, per_column)
