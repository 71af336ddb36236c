"""Erasing the personal values of deleted members from every export that still holds them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.skew import hot_split_join
from ledgerlint.plans.model import latest_members
from ledgerlint.session import run_dir
from ledgerlint.sources.catalog import read_table
from ledgerlint.sources.intermediate import stored

# Per table: its key, the column that names the person, and the columns that hold personal values.
MEMBER_VALUES = ("id", "user_id", ("name", "phone_number"))
REFEREE_VALUES = ("referral_id", "referee_id", ("referee_name", "referee_phone"))
PERSONAL_VALUES = {
    "user_logs": MEMBER_VALUES,
    "earlier_user_logs": MEMBER_VALUES,
    "user_referrals": REFEREE_VALUES,
    "earlier_user_referrals": REFEREE_VALUES,
}


def deleted_members(user_logs: DataFrame) -> DataFrame:
    """Ids ``member`` of those whose latest snapshot says that they are deleted; an unknown state does not."""
    return latest_members(user_logs).where("is_deleted and user_id is not null").select(F.col("user_id").alias("member"))


def _marked(df: DataFrame, person: str, deleted: DataFrame) -> DataFrame:
    return hot_split_join(df, deleted.withColumn("__deleted", F.lit(True)), person, "member")


def without_personal_values(df: DataFrame, name: str, deleted: DataFrame) -> DataFrame:
    """The table ``name`` with the personal values of ``deleted`` members set to null, all else as it was."""
    _, person, values = PERSONAL_VALUES[name]
    erased = {v: F.when(F.col("__deleted").isNull(), F.col(v)) for v in values}
    return _marked(df, person, deleted).withColumns(erased).select(*df.columns)


def erased_records(df: DataFrame, name: str, deleted: DataFrame) -> DataFrame:
    """Records of table ``name`` that lose a value, with the names of the columns; copies count once."""
    key, person, values = PERSONAL_VALUES[name]

    def lost(value: str) -> Column:
        return F.when(F.bool_or(F.col(value).isNotNull()), F.lit(value))

    holding = df.select(key, person, *values).where(" or ".join(f"{v} is not null" for v in values))
    found = _marked(holding, person, deleted).where("__deleted").groupBy(F.col(key).cast("string").alias("record_key"))
    return found.agg(F.concat_ws(",", *(lost(v) for v in sorted(values))).alias("erased_columns")).select(
        F.lit(name).alias("table_name"), "record_key", "erased_columns"
    )


def erase_deleted_members(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the four tables to ``out_dir`` without the deleted members' values and return what was erased.

    ``out_dir`` must not hold these tables yet. Written tables are named like the given ones, so a
    second run can read them; it then finds nothing left to erase.
    """
    deleted = stored(deleted_members(tables["user_logs"]), "deleted_members")
    for name in PERSONAL_VALUES:
        without_personal_values(tables[name], name, deleted).write.parquet(f"{out_dir}/{name}.parquet")
    return reduce(DataFrame.union, (erased_records(tables[name], name, deleted) for name in PERSONAL_VALUES))


def deleted_member_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase deleted members from the members' and referrals' exports, written to a fresh folder unless one is given."""
    tables = {name: read_table(spark, data_dir, name) for name in PERSONAL_VALUES}
    return erase_deleted_members(tables, out_dir or run_dir(spark, "erased_members"))


# Reference SQL (DuckDB, over views named after the tables).
ERASED_RECORDS_SQL = """
WITH deleted AS (
  SELECT user_id FROM user_logs WHERE user_id IS NOT NULL
  GROUP BY user_id HAVING coalesce(arg_max(struct_pack(d := is_deleted), id).d, false)
),
held AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS record_key, {values[0]} AS a, {values[1]} AS b FROM {name} "
    f"WHERE {person} IN (SELECT user_id FROM deleted)"
    for name, (key, person, values) in PERSONAL_VALUES.items()
) + """
)
SELECT table_name, record_key, concat_ws(',',
    CASE WHEN count(a) > 0 THEN if(table_name LIKE '%logs', 'name', 'referee_name') END,
    CASE WHEN count(b) > 0 THEN if(table_name LIKE '%logs', 'phone_number', 'referee_phone') END) AS erased_columns
FROM held GROUP BY table_name, record_key HAVING count(a) + count(b) > 0"""
