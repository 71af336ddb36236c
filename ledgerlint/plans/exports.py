"""Writing the three products (profile, report, dictionary) and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators.profile import note_examples
from ledgerlint.plans.profiling import dictionary_of, profile_of, stored_order
from ledgerlint.plans.validation import referral_validation_report
from ledgerlint.session import run_dir, use_utc
from ledgerlint.sources.catalog import read_tables
from ledgerlint.sources.csv import read_csv_table, write_csv
from ledgerlint.sources.intermediate import stored


def export_profile(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the profile as one header CSV file and return what a reader gets back."""
    write_csv(profile_of(read_tables(spark, data_dir)), out_path, single_file=True)
    return read_csv_table(spark, out_path)


def profile_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile written to a fresh folder under the shared folder, read back as text."""
    return export_profile(spark, data_dir, run_dir(spark, "profile_csv"))


def export_report(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the validation report as header CSV part files; return the rows written."""
    use_utc(spark)
    return write_csv(referral_validation_report(spark, data_dir), out_path)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to a fresh folder and return its written row count."""
    rows = export_report(spark, data_dir, run_dir(spark, "report_csv"))
    return spark.createDataFrame([(rows,)], "written_rows bigint")


def run_audit(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profile, then report, then dictionary, each written under ``out_dir``.

    Each product replaces its earlier output, so a rerun after a stop never
    appends. The profile's counts also serve the dictionary, as do the example values noted
    while it reads the tables. Returns one row per product with the rows written.
    """
    use_utc(spark)
    base = out_dir.rstrip("/")
    noted = {name: note_examples(df, stored_order()) for name, df in read_tables(spark, data_dir).items()}
    profile = stored(profile_of({name: df for name, (df, _) in noted.items()}), "profile")
    filled = {r["table_name"] for r in profile.where("row_count > 0").collect()}
    seen = {name: examples for name, (_, examples) in noted.items() if name in filled}
    counts = [
        ("profile", write_csv(profile, f"{base}/profile", single_file=True)),
        ("report", write_csv(referral_validation_report(spark, data_dir), f"{base}/report")),
        ("dictionary", write_csv(dictionary_of(spark, data_dir, profile=profile, seen=seen), f"{base}/dictionary", single_file=True)),
    ]
    return spark.createDataFrame(counts, "product string, row_count bigint")


def audit_run_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole audit run into ``out_dir``, or into a fresh folder under the shared folder."""
    return run_audit(spark, data_dir, out_dir or run_dir(spark, "audit"))

