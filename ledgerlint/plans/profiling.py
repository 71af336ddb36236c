"""Profiles and the data dictionary of the programme's raw tables, as stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.text import NULL_TOKENS
from ledgerlint.operators.profile import (
    BOOLEAN_TEXT,
    DECIMAL_TEXT,
    INTEGER_TEXT,
    column_dictionary,
    column_profile,
    inferred_types,
)
from ledgerlint.session import run_dir
from ledgerlint.sources.catalog import REFERRAL_TABLES, read_table, read_tables, replace_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def profile_of(tables: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """Profile rows of every table, in table then column order."""
    return _union([column_profile(df, name, exact) for name, df in tables.items()])


def profile_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every column of the seven raw tables: stored type, rows, nulls, exact distinct values.

    The profile is written to ``out_dir``, replacing an earlier one, or to a new folder
    under the shared one, and returned as read back.
    """
    return replace_table(profile_of(read_tables(spark, data_dir)), out_dir or run_dir(spark, "profile"))


def approx_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with approximate distinct counts, for very large tables."""
    return profile_of(read_tables(spark, data_dir), exact=False)


def stored_order() -> Column:
    """The order of stored rows: file path, then the row's position inside its Parquet file."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def dictionary_of(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = REFERRAL_TABLES,
    profile: DataFrame | None = None, seen: dict[str, Observation] | None = None,
) -> DataFrame:
    """Dictionary rows of every named table, ordered by table and column name.

    The example value is the first one in :func:`stored_order`. The counts come from ``profile``
    if these tables have been profiled already, and the examples from ``seen`` if they were noted then.
    """
    parts = []
    for name in names:
        df = read_table(spark, data_dir, name)
        parts.append(column_dictionary(df, name, stored_order(), profile, (seen or {}).get(name)))
    # One row per column: in one partition they are sorted without a shuffle, which would first run all of this to sample it.
    return _union(parts).coalesce(1).orderBy("table_name", "column_name")


def data_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw column: types, nulls, exact distinct values, a first example, sorted.

    Written and returned like the profile. One row per column: a single file keeps them sorted.
    """
    return replace_table(dictionary_of(spark, data_dir).coalesce(1), out_dir or run_dir(spark, "dictionary"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest type each raw column's non-missing values fit."""
    tables = read_tables(spark, data_dir)
    return _union([inferred_types(df, name) for name, df in tables.items()])


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

_TYPE_NAMES = (
    "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"
)


def _cells(table: str) -> str:
    """Every cell of a table as (column_name, text value), nulls included."""
    return (
        f"(SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) "
        f"UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))"
    )


def _types(table: str) -> str:
    return (
        f"(SELECT column_name, {_TYPE_NAMES} AS data_type FROM duckdb_columns() "
        f"WHERE table_name = '{table}')"
    )


def profile_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, c.column_name, t.data_type, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM {table}) AS row_count, "
        f"CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT v) AS BIGINT) AS distinct_count "
        f"FROM {_cells(table)} c JOIN {_types(table)} t USING (column_name) "
        f"GROUP BY c.column_name, t.data_type"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(profile_sql(t) for t in REFERRAL_TABLES)

LOG_COLUMN_PROFILE_SQL = (
    "SELECT column_name, data_type, row_count, null_count, distinct_count FROM ("
    + profile_sql("user_referral_logs") + ")"
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_BOOLEANS = ", ".join(f"'{b}'" for b in BOOLEAN_TEXT)


def _inferred_sql(table: str) -> str:
    v = f"(CASE WHEN v IN ({_TOKENS}) THEN NULL ELSE v END)"
    return (
        f"SELECT '{table}' AS table_name, c.column_name, CASE "
        f"WHEN t.data_type <> 'string' THEN t.data_type "
        f"WHEN count({v}) = 0 THEN 'double' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT (regexp_full_match({v}, '{INTEGER_TEXT}') "
        f"AND TRY_CAST({v} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, '{DECIMAL_TEXT}')) = 0 "
        f"THEN 'double' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND {v} NOT IN ({_BOOLEANS})) = 0 THEN 'boolean' "
        f"ELSE 'string' END AS inferred_type "
        f"FROM {_cells(table)} c JOIN {_types(table)} t USING (column_name) "
        f"GROUP BY c.column_name, t.data_type"
    )


INFERRED_TYPES_SQL = "\nUNION ALL\n".join(_inferred_sql(t) for t in REFERRAL_TABLES)
