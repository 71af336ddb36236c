"""Cleaning jobs: times, dates, zones, casing and missing-value tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlint.functions.text import NULL_TOKENS, null_if_token, title_case
from ledgerlint.functions.timestamps import (
    is_unparseable_date,
    is_unparseable_instant,
    parse_calendar_date,
    parse_instant,
    to_wall_clock,
)
from ledgerlint.functions.zones import is_valid_zone, with_safe_zone
from ledgerlint.operators.skew import hot_split_join
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import run_dir, use_utc
from ledgerlint.sources.catalog import read_table, read_tables


def transaction_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's time as wall-clock time in its own zone; bad zones mean UTC."""
    use_utc(spark)
    payments = read_table(spark, data_dir, "paid_transactions")
    df = with_safe_zone(payments, "timezone_transaction", "__zone")
    return df.select(
        "transaction_id", "timezone_transaction",
        to_wall_clock(parse_instant("transaction_at"), "__zone").alias("transaction_at_local"),
    )


def referral_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral and update times as wall-clock times in the referrer's home-club zone."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referrer_id",
        parse_instant("referral_at").alias("referral_at"),
        parse_instant("updated_at").alias("updated_at"),
    )
    members = model.latest_members(read_table(spark, data_dir, "user_logs")).select(
        "user_id", "timezone_homeclub"
    )
    df = hot_split_join(referrals, members, "referrer_id", "user_id")
    df = with_safe_zone(df, "timezone_homeclub", "__zone")
    return df.select(
        "referral_id",
        to_wall_clock("referral_at", "__zone").alias("referral_at"),
        to_wall_clock("updated_at", "__zone").alias("updated_at"),
    )


def membership_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member snapshot's expiry text as a calendar date; unreadable text gives null."""
    members = read_table(spark, data_dir, "user_logs")
    return members.select(
        "id", "user_id", parse_calendar_date("membership_expired_date").alias("membership_expired_date")
    )


def member_name_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names in the title case the report uses for names and places."""
    members = read_table(spark, data_dir, "user_logs")
    return members.select("id", title_case("name").alias("name"))


def clean_null_tokens(df: DataFrame) -> DataFrame:
    """Every text column with missing-value tokens turned into nulls; others unchanged."""
    return df.select(*[
        null_if_token(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def null_token_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member snapshots with missing-value tokens in text columns turned into nulls."""
    return clean_null_tokens(read_table(spark, data_dir, "user_logs"))


def typed_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All tables with text times as instants and text dates as dates."""
    return {name: model.typed_table(df, name) for name, df in tables.items()}


def write_typed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write every typed table as Parquet under ``out_dir``, replacing earlier output."""
    use_utc(spark)
    written = {}
    for name, df in typed_tables(read_tables(spark, data_dir)).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


TYPED_REFERRAL_COLUMNS = (
    "referral_id", "referral_at", "updated_at", "referrer_id", "referee_id",
    "transaction_id", "referral_reward_id", "user_referral_status_id",
)


def typed_referral_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The referral fact with text times as UTC instants and keys unchanged.

    All seven typed tables are written to ``out_dir``, replacing earlier ones, or to a new
    folder under the shared one; the fact is read back from there.
    """
    paths = write_typed_tables(spark, data_dir, out_dir or run_dir(spark, "typed_tables"))
    return spark.read.parquet(paths["user_referrals"]).select(*TYPED_REFERRAL_COLUMNS)


def invalid_zone_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone values that fall back to UTC, per table and column, with their row counts."""
    parts = []
    for table, columns in model.ZONE_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        for column in columns:
            checked = is_valid_zone(df.select(F.col(column).alias("zone_value")), "zone_value", "__ok")
            parts.append(
                checked.where(~F.col("__ok")).groupBy("zone_value").agg(
                    F.count(F.lit(1)).alias("row_count")
                ).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "zone_value", "row_count",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def unparseable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time or date column: rows, nulls, and non-null values that cannot be parsed."""
    parts = []
    checks = [(t, c, is_unparseable_instant) for t, cs in model.TIME_COLUMNS.items() for c in cs]
    checks += [(t, c, is_unparseable_date) for t, cs in model.DATE_COLUMNS.items() for c in cs]
    by_table: dict[str, list] = {}
    for table, column, check in checks:
        by_table.setdefault(table, []).append((column, check))
    for table, cols in by_table.items():
        df = read_table(spark, data_dir, table)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for column, check in cols:
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"{column}__nulls"))
            aggs.append(F.count_if(check(column)).alias(f"{column}__bad"))
        counted = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"{column}__nulls").alias("null_count"),
                F.col(f"{column}__bad").alias("unparseable_count"),
            )
            for column, _ in cols
        ])
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
            F.inline(rows),
        ).select("table_name", "column_name", "row_count", "null_count", "unparseable_count"))
    return reduce(DataFrame.unionByName, parts)


# Categorical text columns the rules compare after re-casing.
CATEGORICAL_COLUMNS = {
    "user_referrals": ("referral_source",),
    "user_referral_statuses": ("description",),
    "paid_transactions": ("transaction_status", "transaction_type"),
    "lead_logs": ("source_category", "current_status"),
}


def categorical_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of the categorical columns, its title-cased form and row count."""
    parts = []
    for table, columns in CATEGORICAL_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        for column in columns:
            parts.append(
                df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "raw_value", title_case("raw_value").alias("normalized_value"), "row_count",
                )
            )
    return reduce(DataFrame.unionByName, parts)



# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

MEMBERSHIP_EXPIRY_DATES_SQL = f"""
SELECT id, user_id, {sql.calendar_date('membership_expired_date')} AS membership_expired_date
FROM user_logs"""

MEMBER_NAMES_TITLE_CASED_SQL = f"SELECT id, {sql.title('name')} AS name FROM user_logs"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _cleaned(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


NULL_TOKENS_CLEANED_SQL = f"""
SELECT id, {_cleaned('user_id')}, {_cleaned('name')}, {_cleaned('phone_number')},
       {_cleaned('homeclub')}, {_cleaned('timezone_homeclub')},
       {_cleaned('membership_expired_date')}, is_deleted
FROM user_logs"""

TYPED_REFERRALS_SQL = f"""
SELECT referral_id, {sql.instant('referral_at')} AS referral_at, {sql.instant('updated_at')} AS updated_at,
       referrer_id, referee_id, transaction_id, referral_reward_id, user_referral_status_id
FROM user_referrals"""


def _unparseable(table: str, column: str, parse) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {parse(column)} IS NULL) AS BIGINT) "
        f"AS unparseable_count FROM {table}"
    )


UNPARSEABLE_TIME_COUNTS_SQL = "\nUNION ALL\n".join(
    [_unparseable(t, c, sql.instant) for t, cs in model.TIME_COLUMNS.items() for c in cs]
    + [_unparseable(t, c, sql.calendar_date) for t, cs in model.DATE_COLUMNS.items() for c in cs]
)

CATEGORICAL_SPELLINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
    f"{sql.title(c)} AS normalized_value, CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY {c}"
    for t, cs in CATEGORICAL_COLUMNS.items() for c in cs
)

PAYMENT_LOCAL_TIMES_SQL = f"""
SELECT p.transaction_id, p.timezone_transaction,
       {sql.wall_clock(sql.instant('p.transaction_at'), 'p.timezone_transaction', 'z.zone_name')}
         AS transaction_at_local
FROM paid_transactions p LEFT JOIN {sql.zone_names()} z ON z.zone_key = lower(p.timezone_transaction)"""

REFERRAL_LOCAL_TIMES_SQL = f"""
SELECT r.referral_id,
       {sql.wall_clock(sql.instant('r.referral_at'), 'm.timezone_homeclub', 'z.zone_name')} AS referral_at,
       {sql.wall_clock(sql.instant('r.updated_at'), 'm.timezone_homeclub', 'z.zone_name')} AS updated_at
FROM user_referrals r
LEFT JOIN {sql.latest_member()} m ON m.user_id = r.referrer_id
LEFT JOIN {sql.zone_names()} z ON z.zone_key = lower(m.timezone_homeclub)"""

_OFFSET_ZONE = r"[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"

INVALID_ZONE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, x.{c} AS zone_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} x LEFT JOIN {sql.zone_names()} z ON z.zone_key = lower(x.{c}) "
    f"WHERE z.zone_name IS NULL AND NOT regexp_full_match(coalesce(x.{c}, ''), '{_OFFSET_ZONE}') "
    f"GROUP BY x.{c}"
    for t, cs in model.ZONE_COLUMNS.items() for c in cs
)
