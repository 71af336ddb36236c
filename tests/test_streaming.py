"""Streaming jobs over tables that arrive as several files, replayed and resumed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlint.plans import dimensions, profiling
from ledgerlint.plans.validation import referral_validation_report
from ledgerlint.streaming import jobs
from tests.compare import normalised


def _land(spark, source_dir, name, out_dir, parts, seed=0):
    """Write ``name`` from ``source_dir`` into ``out_dir/<name>.parquet`` as ``parts`` files, shuffled."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet").orderBy(F.rand(seed)).repartition(parts)
    df.write.mode("append").parquet(f"{out_dir}/{name}.parquet")


def _same(a, b):
    assert normalised(a.collect()) == normalised(b.collect())


def test_latest_and_grant_streams_resume_and_ignore_replays(spark, data_root):
    odd = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    _land(spark, odd, "user_referral_logs", landing, parts=4)
    first = jobs.latest_referral_logs_stream(spark, landing, f"{state}/latest", max_files_per_trigger=1)
    assert first.count() > 0
    # The same rows arrive again as new files (a replayed delivery), then the job resumes.
    _land(spark, odd, "user_referral_logs", landing, parts=3, seed=1)
    latest = jobs.latest_referral_logs_stream(spark, landing, f"{state}/latest", max_files_per_trigger=2)
    grants = jobs.grant_summaries_stream(spark, landing, f"{state}/grants", max_files_per_trigger=1)
    _same(latest, dimensions.latest_referral_log(spark, odd))
    _same(grants, dimensions.referral_grant_summary(spark, odd))


def test_member_and_lead_streams_match_batch(spark, data_root):
    odd = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    _land(spark, odd, "user_logs", landing, parts=5)
    _land(spark, odd, "lead_logs", landing, parts=5)
    members = jobs.latest_members_stream(spark, landing, f"{state}/members", max_files_per_trigger=2)
    leads = jobs.latest_leads_stream(spark, landing, f"{state}/leads", max_files_per_trigger=2)
    _same(members, dimensions.latest_member_snapshot(spark, odd))
    _same(leads, dimensions.latest_lead_state(spark, odd))


def test_column_profile_stream_counts_every_row_once(spark, data_root):
    odd = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    _land(spark, odd, "user_referral_logs", landing, parts=3)
    jobs.column_profile_stream_of(spark, landing, "user_referral_logs", f"{state}/p", max_files_per_trigger=1)
    # A rerun with no new files changes nothing.
    profile = jobs.column_profile_stream_of(spark, landing, "user_referral_logs", f"{state}/p")
    expected = profiling.profile_tables(spark, odd).where(
        F.col("table_name") == "user_referral_logs"
    ).drop("table_name")
    _same(profile, expected)


def test_validation_stream_ends_at_the_batch_report(spark, data_root):
    odd = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    for name in ("user_referrals", "user_logs", "lead_logs", "referral_rewards", "user_referral_statuses"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    _land(spark, odd, "user_referral_logs", landing, parts=2)
    payments = spark.read.parquet(f"{odd}/paid_transactions.parquet")
    early = F.coalesce(F.crc32("transaction_id") % 2 == 0, F.lit(True))
    payments.where(early).write.parquet(f"{landing}/paid_transactions.parquet")
    expected = normalised(referral_validation_report(spark, odd).collect())
    report = jobs.referral_validation_stream(spark, landing, f"{state}/v")
    assert normalised(report.collect()) != expected
    # Late payments alone bring the report up to date after a restart.
    payments.where(~early).write.mode("append").parquet(f"{landing}/paid_transactions.parquet")
    report = jobs.referral_validation_stream(spark, landing, f"{state}/v")
    assert normalised(report.collect()) == expected
    assert os.path.isdir(f"{state}/v/checkpoint")


def test_rows_of_a_single_batch_are_read_without_a_shuffle(spark):
    table = tempfile.mkdtemp(prefix="report-")
    first = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    spark.createDataFrame(first, "id string, n int").write.parquet(f"{table}/batch_id=0")
    rows = jobs._latest_batch_rows(spark, table, "id")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(first, key=str)
    spark.createDataFrame([("a", 5), (None, 6)], "id string, n int").write.parquet(f"{table}/batch_id=1")
    rows = jobs._latest_batch_rows(spark, table, "id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("a", 5), ("b", 3), (None, 6)], key=str)
