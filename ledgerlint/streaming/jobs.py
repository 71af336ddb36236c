"""Streaming jobs: keep per-key state current while rows arrive in any batches and order.

Every job reads its table as a file stream (each new Parquet file is new
input), keeps its state in a streaming aggregation checkpointed under the
shared folder, and writes changed keys to a changelog table
(:mod:`ledgerlint.streaming.changelog`). Late rows are simply more input: the
aggregates are order-independent (latest by a total order, any, min, count),
so no watermark drops anything, and the state holds one row per key.

Each job function takes the stream's source folder and an output folder and
returns the current table after all available input is processed. A rerun
with the same output folder resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import parse_instant
from ledgerlint.operators.skew import hot_split_join
from ledgerlint.plans import model
from ledgerlint.plans.validation import validation_report
from ledgerlint.session import run_dir, use_utc
from ledgerlint.sources.catalog import read_table, read_tables, replace_table, table_path
from ledgerlint.streaming.changelog import batch_writer, current_rows, run_until_caught_up


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The named table as a file stream: a folder of part files, or one file in ``data_dir``."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _latest_by(stream: DataFrame, keys: list[str], newest: F.Column, out_dir: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``newest`` value; return the current table."""
    spark = stream.sparkSession
    values = [c for c in stream.columns if c not in keys]
    state = stream.groupBy(*keys).agg(
        F.max_by(F.struct(*values), newest).alias("__row")
    ).select(*keys, "__row.*")
    run_until_caught_up(
        state.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/table")),
        f"{out_dir}/checkpoint",
    )
    return current_rows(spark, f"{out_dir}/table", keys, state.schema)


def _newest_by_time_then_id(time_col: str, id_col: str) -> F.Column:
    # Unknown time counts as the latest, then the later time, then the higher id.
    return F.struct(F.col(time_col).isNull(), F.col(time_col), F.col(id_col))


def latest_members_stream(spark: SparkSession, data_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge member snapshot batches into the member table: a row replaces another only with a higher id."""
    stream = table_stream(spark, data_dir, "user_logs", max_files_per_trigger)
    members = _latest_by(stream, ["user_id"], F.col("id"), out_dir)
    return members.select(*read_table(spark, data_dir, "user_logs").columns)


def latest_leads_stream(spark: SparkSession, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest snapshot per lead, kept current as snapshots stream in."""
    use_utc(spark)
    stream = table_stream(spark, data_dir, "lead_logs", max_files_per_trigger)
    typed = model.typed_table(stream, "lead_logs")
    leads = _latest_by(typed, ["lead_id"], _newest_by_time_then_id("created_at", "id"), out_dir)
    return leads.select(
        "lead_id", "id", "source_category", "created_at",
        "preferred_location", "timezone_location", "current_status",
    )


def latest_referral_logs_stream(spark: SparkSession, data_dir: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest event per referral, kept current as log events stream in."""
    use_utc(spark)
    stream = table_stream(spark, data_dir, "user_referral_logs", max_files_per_trigger)
    typed = model.typed_table(stream, "user_referral_logs")
    latest = _latest_by(typed, ["user_referral_id"], _newest_by_time_then_id("created_at", "id"), out_dir)
    return latest.select(
        "user_referral_id", F.col("id").alias("referral_details_id"),
        "source_transaction_id", "created_at", "is_reward_granted",
    )


def grant_summaries_stream(spark: SparkSession, data_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per referral, whether and when its reward was first granted, as events stream in."""
    use_utc(spark)
    stream = table_stream(spark, data_dir, "user_referral_logs", max_files_per_trigger)
    granted = F.coalesce(F.col("is_reward_granted"), F.lit(False))
    state = stream.groupBy("user_referral_id").agg(
        F.bool_or(granted).alias("is_reward_granted_any"),
        F.min(F.when(granted, parse_instant("created_at"))).alias("reward_granted_at"),
    )
    run_until_caught_up(
        state.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/table")),
        f"{out_dir}/checkpoint",
    )
    return current_rows(spark, f"{out_dir}/table", ["user_referral_id"], state.schema)


def column_profile_stream_of(spark: SparkSession, data_dir: str, name: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The exact column profile of a table, kept current as its rows stream in.

    State is one count per (column, distinct value), so distinct counts stay
    exact and a replayed batch is not counted twice.
    """
    stream = table_stream(spark, data_dir, name, max_files_per_trigger)
    fields = stream.schema.fields
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in fields
    ]))
    counts = stream.select(cells.alias("cell")).select("cell.*").groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/table")),
        f"{out_dir}/checkpoint",
    )
    per_value = current_rows(spark, f"{out_dir}/table", ["column_name", "value"], counts.schema)
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
        "column_name string, data_type string, position int",
    )
    totals = per_value.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    # One row per column on each side.
    return types.join(totals, "column_name", "left").select(
        "column_name", "data_type",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
    )


def revalidate_stream(spark: SparkSession, data_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Re-judge referrals as they, their log events and payments stream in; returns the current report.

    The first micro-batch judges every referral, later ones only those that new rows touch
    (:func:`_touched_tables`). All tables are read as they stand at each batch, so a batch
    always sees at least the rows that started it.
    """
    use_utc(spark)
    write_report = batch_writer(f"{out_dir}/report")

    def judge(batch: DataFrame, batch_id: int) -> None:
        tables = read_tables(spark, data_dir)
        if batch_id > 0:
            tables = _touched_tables(batch, tables, f"{out_dir}/touched/{batch_id}")
        write_report(validation_report(tables), batch_id)

    keys = {
        "user_referrals": "referral_id",
        "user_referral_logs": "user_referral_id",
        "paid_transactions": "transaction_id",
    }
    changes = [
        table_stream(spark, data_dir, name, max_files_per_trigger).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key")
        )
        for name, key in keys.items()
    ]
    run_until_caught_up(
        reduce(DataFrame.union, changes).writeStream.foreachBatch(judge), f"{out_dir}/checkpoint"
    )
    return _latest_batch_rows(spark, f"{out_dir}/report", "referral_id")


def _touched_tables(batch: DataFrame, tables: dict[str, DataFrame], work_dir: str) -> dict[str, DataFrame]:
    """The tables with only the referrals, and their log events, that new rows bear on.

    These are new referrals, those an event names, and those whose own or logged transaction
    id a payment carries. They are written under ``work_dir``, which a retried batch
    replaces: the report reads them several times.
    """
    referrals, logs = tables["user_referrals"], tables["user_referral_logs"]
    is_payment = F.col("table_name") == "paid_transactions"
    paid = batch.where(is_payment).select(F.col("key").alias("__paid")).distinct()
    own = hot_split_join(referrals, paid, "transaction_id", "__paid", "left_semi").select("referral_id")
    logged = hot_split_join(logs, paid, "source_transaction_id", "__paid", "left_semi").select("user_referral_id")
    touched = batch.where(~is_payment).select("key").union(own).union(logged)
    # Referrals without an id count as one.
    touched = touched.select(F.coalesce("key", F.lit("")).alias("__touched")).distinct()
    touched = replace_table(touched, f"{work_dir}/ids")

    def only_touched(df: DataFrame, key: str) -> DataFrame:
        keyed = df.withColumn("__id", F.coalesce(key, F.lit("")))
        kept = hot_split_join(keyed, touched, "__id", "__touched", "left_semi").drop("__id")
        return replace_table(kept, f"{work_dir}/{key}")

    return tables | {
        "user_referrals": only_touched(referrals, "referral_id"),
        "user_referral_logs": only_touched(logs, "user_referral_id"),
    }


def _latest_batch_rows(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """All rows of each key's latest batch (a referral may have several report rows).

    As long as one batch has written all rows, none of them is outdated, and they need no shuffle.
    """
    rows = spark.read.parquet(table_dir)
    first, last = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first == last:
        return rows.drop("batch_id")
    rows = rows.withColumn("__id", F.coalesce(key, F.lit("")))
    latest = rows.groupBy(F.col("__id").alias("__key")).agg(F.max("batch_id").alias("__batch"))
    return hot_split_join(rows, latest, "__id", "__key").where(
        F.col("batch_id") == F.col("__batch")
    ).drop("batch_id", "__batch", "__id")


# --- Jobs over a data folder. With ``out_dir`` a later call resumes where the last one stopped;
# without it, everything is processed from the start in a new folder under the shared one.

def member_dimension_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Member snapshots merged into the member table keyed by member."""
    return latest_members_stream(spark, data_dir, out_dir or run_dir(spark, "member_dimension"))


def latest_lead_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest state per lead from the lead snapshot stream."""
    return latest_leads_stream(spark, data_dir, out_dir or run_dir(spark, "latest_lead_state"))


def latest_referral_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest event per referral from the referral log stream."""
    return latest_referral_logs_stream(spark, data_dir, out_dir or run_dir(spark, "latest_referral_log"))


def referral_grant_summary_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grant flag and first grant time per referral from the referral log stream."""
    return grant_summaries_stream(spark, data_dir, out_dir or run_dir(spark, "grant_summary"))


def column_profile_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exact column profile of the referral log from its stream."""
    return column_profile_stream_of(
        spark, data_dir, "user_referral_logs", out_dir or run_dir(spark, "log_profile")
    )


def referral_validation_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validation report kept current as referrals, log events and payments stream in."""
    return revalidate_stream(spark, data_dir, out_dir or run_dir(spark, "validation_stream"))
