"""Loading the programme's tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# The seven tables of the referral programme, in the order they are profiled.
REFERRAL_TABLES = (
    "lead_logs",
    "paid_transactions",
    "referral_rewards",
    "user_logs",
    "user_referral_logs",
    "user_referral_statuses",
    "user_referrals",
)


class MissingTableError(FileNotFoundError):
    """A named input table is absent; the message carries its path."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of part files) as stored."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"Missing table {name}: {path}") from exc
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = REFERRAL_TABLES
) -> dict[str, DataFrame]:
    """Read every named table; the first missing one stops the job with its path."""
    return {name: read_table(spark, data_dir, name) for name in names}
