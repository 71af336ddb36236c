"""Header CSV exports: reading them as text tables and writing tables losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlint.sources.catalog import MissingTableError

# Written values keep their spaces, quotes are doubled, times keep microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A null is an empty field, an empty text a pair of quotes.
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_path(csv_dir: str, name: str) -> str:
    return f"{csv_dir.rstrip('/')}/{name}.csv"


def read_csv_table(
    spark: SparkSession, path: str, multi_line: bool = True, keep_empty: bool = False
) -> DataFrame:
    """A header CSV file or folder as a table of text columns; empty fields are null.

    ``multi_line`` keeps line breaks inside quoted fields; it reads each file
    in one task, so turn it off for exports known to hold no line breaks and
    Spark splits large files. ``keep_empty`` reads a pair of quotes as empty text,
    as :func:`write_csv` writes it, instead of null.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if keep_empty:
        # Spark compares every value with this mark; any other than "" leaves empty text alone.
        reader = reader.option("nullValue", "\x00")
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"Missing file: {path}") from exc
        raise


def csv_catalog_scan(
    spark: SparkSession, csv_dir: str, names: tuple[str, ...], multi_line: bool = True
) -> dict[str, DataFrame]:
    """Load each named ``<name>.csv`` export as text; the first missing one stops the job."""
    return {name: read_csv_table(spark, csv_path(csv_dir, name), multi_line) for name in names}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as header CSV at ``path``, replacing earlier output; return the rows written.

    The row count is observed while writing, with no second pass. With
    ``single_file`` all rows go through one task into one part file: use it
    only for outputs bounded by the schema (profiles, dictionaries), never for
    a table that grows with the data.
    """
    observation = Observation("written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        observed = observed.coalesce(1)
    observed.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(observation.get["rows"])
