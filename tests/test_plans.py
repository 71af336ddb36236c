"""Physical plans: no Python evaluation, no Cartesian product, pre-aggregation before shuffles."""

from __future__ import annotations

import pytest

from ledgerlint.plans import audits, dimensions, profiling, validation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    validation.referral_validation_report, profiling.approx_profile_tables, profiling.dictionary_of,
    dimensions.top_referrers, audits.busiest_referrals, audits.logs_before_referral,
])
def test_plan_stays_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_latest_row_limits_groups_before_the_shuffle(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(dimensions.latest_member_snapshot(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_log_summary_aggregates_partially_before_the_shuffle(spark, data_root):
    from ledgerlint.plans import model
    from ledgerlint.sources.catalog import read_table

    facts = model.referral_log_facts(read_table(spark, f"{data_root}/sf0.01", "user_referral_logs"))
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
