"""Bursts of log events that follow each other closely, found while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlint.functions.timestamps import parse_instant
from ledgerlint.operators.ordered import with_ranges
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import run_dir, use_utc
from ledgerlint.streaming.changelog import all_rows, batch_writer, run_until_caught_up
from ledgerlint.streaming.jobs import table_stream

LONGEST_PAUSE_MICROS = 3_600_000_000


def event_bursts(events: DataFrame, key: str, time: str, pause: int = LONGEST_PAUSE_MICROS) -> DataFrame:
    """Longest runs of a key's events in which none comes more than ``pause`` after the one before.

    ``time`` is a bigint; ``events`` also has ``deliveries``. Returns ``key, burst_start, burst_end, events, deliveries``, single
    events included. Runs are found within ranges of time first and then joined across them, so a key with a large
    share of all events spreads over tasks.
    """
    runs = with_ranges(events, time).select(
        key, "__range", F.col(time).alias("burst_start"), F.col(time).alias("burst_end"), F.lit(1).cast("bigint").alias("events"), "deliveries"
    )
    return _joined(_joined(runs, [key, "__range"], pause), [key], pause)


def _joined(runs: DataFrame, keys: list[str], pause: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("burst_start")
    starts = F.coalesce(F.col("burst_start") - F.lag("burst_end").over(in_order) > pause, F.lit(True)).cast("int")
    numbered = runs.withColumn("__starts", starts).withColumn(
        "__run", F.sum("__starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "__run").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("events").alias("events"), F.sum("deliveries").alias("deliveries"),
    ).drop("__run")


def replay_bursts_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of at least two log events of one referral, over all that has arrived.

    Every batch writes its events, with the number of their deliveries, into a folder of its own, which a retried batch
    replaces. Bursts follow from these, so an event counts however late it comes and may join two bursts. The stream
    keeps no state in memory and resumes from ``out_dir``.
    """
    use_utc(spark)
    logs = table_stream(spark, data_dir, "user_referral_logs", max_files_per_trigger).select(
        "id", "user_referral_id", F.unix_micros(parse_instant("created_at")).alias("time")
    ).where("time is not null and user_referral_id is not null")
    write = batch_writer(f"{out_dir}/table")

    def counted(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("id", "user_referral_id", "time").agg(F.count("*").alias("deliveries")), batch_id)

    run_until_caught_up(logs.writeStream.foreachBatch(counted), f"{out_dir}/checkpoint")
    kind = StructType.fromDDL("id bigint, user_referral_id string, time bigint, deliveries bigint")
    events = all_rows(spark, f"{out_dir}/table", kind).groupBy("id", "user_referral_id", "time").agg(F.sum("deliveries").alias("deliveries"))
    bursts = event_bursts(events, "user_referral_id", "time").where("events > 1")
    return bursts.withColumns({c: F.timestamp_micros(c) for c in ("burst_start", "burst_end")})


def log_replay_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clients that replay their events: bursts of a referral's log events at most an hour apart."""
    return replay_bursts_stream(spark, data_dir, out_dir or run_dir(spark, "log_replay_bursts"))


# --- Reference SQL (DuckDB, over views named after the tables) stating the job's result.

LOG_REPLAY_BURSTS_SQL = f"""
WITH e AS (SELECT id, user_referral_id, {sql.instant('created_at')} AS t, count(*) AS deliveries FROM user_referral_logs GROUP BY ALL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM e WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY user_referral_id ORDER BY t, id)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY user_referral_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT user_referral_id, min(t) AS burst_start, max(t) AS burst_end, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM b GROUP BY user_referral_id, burst HAVING count(*) > 1"""
