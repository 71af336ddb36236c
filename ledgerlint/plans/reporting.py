"""Explanations and roll-ups of the validation verdicts, and programme metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.text import title_case
from ledgerlint.functions.timestamps import month_start, parse_instant, to_wall_clock
from ledgerlint.functions.zones import with_safe_zone
from ledgerlint.operators.lookup import left_lookup
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.plans.validation import (
    JUDGED_REFERRALS_SQL,
    RULE_NAMES,
    VERDICT,
    judged_referrals,
)
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_tables

RULE_TABLES = (
    "user_referrals", "referral_rewards", "user_referral_statuses",
    "user_referral_logs", "paid_transactions", "user_logs",
)


def _judged(spark: SparkSession, data_dir: str, with_referee: bool) -> DataFrame:
    """Judged report rows; the referee lookups feed only display columns.

    They are left joins to one row per key, so leaving them out changes no
    row count and no verdict, and saves their shuffles.
    """
    use_utc(spark)
    names = RULE_TABLES + (("lead_logs",) if with_referee else ())
    return judged_referrals(read_tables(spark, data_dir, names), with_referee=with_referee)


def _rule_listing(judged: DataFrame) -> DataFrame:
    return judged.select(
        "referral_id",
        F.col("referral_details_id").cast("bigint"),
        "referrer_id",
        "referral_status",
        F.col("num_reward_days").cast("bigint"),
        F.col("transaction_id_final").alias("transaction_id"),
        "transaction_status",
        "transaction_type",
        F.col("referral_at_local").alias("referral_at"),
        F.col("transaction_at_local").alias("transaction_at"),
        F.col("reward_granted_at_local").alias("reward_granted_at"),
    )


def earned_reward_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals that validly earned their reward (the main accept rule)."""
    judged = _judged(spark, data_dir, with_referee=False)
    return _rule_listing(judged.where(F.col("accept_earned_reward")))


def payment_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals with a paid transaction after the referral that earned no reward days."""
    judged = _judged(spark, data_dir, with_referee=False)
    return _rule_listing(judged.where(F.col("reject_payment_without_reward")))


def transaction_before_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose matched payment looks earlier than the referral in local wall-clock terms."""
    judged = _judged(spark, data_dir, with_referee=False)
    return _rule_listing(judged.where(F.col("reject_transaction_before_referral")))


def referral_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report row: one flag per accept and reject rule and the verdict."""
    judged = _judged(spark, data_dir, with_referee=False)
    return judged.select(
        F.col("referral_details_id").cast("bigint"), "referral_id",
        F.col("transaction_id_final").alias("transaction_id"),
        *RULE_NAMES, VERDICT,
    )


def referrals_matching_no_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals judged invalid only because no accept or reject rule applies."""
    judged = _judged(spark, data_dir, with_referee=False)
    fired = reduce(lambda a, b: a | b, [F.col(r) for r in RULE_NAMES])
    return _rule_listing(judged.where(~fired))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid report rows, and the distinct referrals among them.

    A referral whose transaction has several payment rows has several report rows.
    """
    report = _judged(spark, data_dir, with_referee=False)
    per_referral = report.groupBy(VERDICT, "referral_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_referral.groupBy(VERDICT).agg(
        F.sum("rows").alias("report_rows"), F.count("referral_id").alias("referrals")
    )


def _verdict_counts(report: DataFrame, name: str, by: Column) -> DataFrame:
    """Valid and invalid report rows and distinct referrals per value of ``by``.

    A referral with a valid and an invalid row counts once on either side.
    """
    per_referral = report.groupBy(by.alias(name), "referral_id").agg(
        F.count_if(F.col(VERDICT)).alias("valid"),
        F.count_if(~F.col(VERDICT)).alias("invalid"),
    )
    return per_referral.groupBy(name).agg(
        F.sum("valid").alias("valid"),
        F.sum("invalid").alias("invalid"),
        F.count(F.when(F.col("valid") > 0, F.col("referral_id"))).alias("valid_referrals"),
        F.count(F.when(F.col("invalid") > 0, F.col("referral_id"))).alias("invalid_referrals"),
    )


def rule_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows each accept and reject rule fires on."""
    judged = _judged(spark, data_dir, with_referee=False)
    counts = judged.agg(*[F.count_if(F.col(r)).alias(r) for r in RULE_NAMES])
    pairs = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(r.split("_")[0]).alias("kind"), F.col(r).alias("report_rows"))
        for r in RULE_NAMES
    ])
    return counts.select(F.inline(pairs))


def validity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid report rows and referrals per local calendar month of referral."""
    report = _judged(spark, data_dir, with_referee=False)
    return _verdict_counts(report, "month", month_start("referral_at_local"))


def validity_by_referrer_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid report rows and referrals per referrer home club."""
    report = _judged(spark, data_dir, with_referee=False)
    return _verdict_counts(report, "referrer_homeclub", F.col("referrer_homeclub"))


def monthly_referral_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals per UTC month of referral and normalised status."""
    use_utc(spark)
    tables = read_tables(spark, data_dir, ("user_referrals", "user_referral_statuses"))
    statuses = model.status_lookup(tables["user_referral_statuses"])
    df = left_lookup(
        tables["user_referrals"], statuses, "user_referral_status_id", "id"
    )
    return df.groupBy(
        month_start(parse_instant("referral_at")).alias("month"), "referral_status"
    ).agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_distinct("referral_id").alias("distinct_referrals"),
    )


def reward_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward days granted per UTC month of first grant: programme cost tracking."""
    use_utc(spark)
    tables = read_tables(spark, data_dir, ("user_referrals", "referral_rewards", "user_referral_logs"))
    referrals = tables["user_referrals"].select("referral_id", "referral_reward_id").distinct()
    rewards = model.reward_lookup(tables["referral_rewards"]).drop("reward_value")
    df = left_lookup(referrals, rewards, "referral_reward_id", "id")
    grants = model.grant_summaries(tables["user_referral_logs"]).where(
        F.col("reward_granted_at").isNotNull()
    )
    df = df.where(F.col("num_reward_days") > 0).join(
        grants, df.referral_id == grants.user_referral_id
    )
    return df.groupBy(month_start("reward_granted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("referrals"),
        F.sum("num_reward_days").cast("bigint").alias("reward_days"),
    )


def reward_days_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer: referrals that validly earned their reward and the reward days earned.

    Each referral counts once, however many payment rows share its transaction.
    """
    judged = _judged(spark, data_dir, with_referee=False).where(F.col("accept_earned_reward"))
    earned = judged.select("referrer_id", "referral_id", "num_reward_days").distinct()
    return earned.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("earned_referrals"),
        F.sum("num_reward_days").cast("bigint").alias("reward_days"),
    )


def referrer_monthly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward days per referrer and local month of first grant, from valid rewarded referrals.

    A referral counts once per referrer and month, however many of its payment
    rows the report judges valid; the month is the referrer's home-club wall clock.
    """
    judged = _judged(spark, data_dir, with_referee=False).where(
        F.col(VERDICT) & (F.col("num_reward_days") > 0) & F.col("reward_granted_at_local").isNotNull()
    )
    paid_out = judged.select(
        "referrer_id", "referral_id", "num_reward_days",
        month_start("reward_granted_at_local").alias("month"),
    ).distinct()
    return paid_out.groupBy("referrer_id", "month").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.sum("num_reward_days").cast("bigint").alias("reward_days"),
    )


def payments_by_club_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid payments per club and local calendar month of payment."""
    use_utc(spark)
    payments = read_tables(spark, data_dir, ("paid_transactions",))["paid_transactions"]
    paid = payments.where(title_case("transaction_status") == "Paid")
    df = with_safe_zone(paid, "timezone_transaction", "__zone")
    local = to_wall_clock(parse_instant("transaction_at"), "__zone")
    return df.groupBy(
        title_case("transaction_location").alias("club"), month_start(local).alias("month")
    ).agg(F.count(F.lit(1)).alias("payments"))


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

_LISTING = """
SELECT referral_id, referral_details_id, referrer_id, referral_status, num_reward_days,
       transaction_id_final AS transaction_id, transaction_status_t AS transaction_status,
       transaction_type_t AS transaction_type, referral_at_local AS referral_at,
       transaction_at_local AS transaction_at, reward_granted_at_local AS reward_granted_at"""

EARNED_REWARDS_SQL = f"{_LISTING} FROM ({JUDGED_REFERRALS_SQL}) WHERE accept_earned_reward"

PAYMENTS_WITHOUT_REWARD_SQL = f"{_LISTING} FROM ({JUDGED_REFERRALS_SQL}) WHERE reject_payment_without_reward"

TRANSACTIONS_BEFORE_REFERRAL_SQL = (
    f"{_LISTING} FROM ({JUDGED_REFERRALS_SQL}) WHERE reject_transaction_before_referral"
)

RULE_FLAGS_SQL = f"""
SELECT referral_details_id, referral_id, transaction_id_final AS transaction_id,
       {", ".join(RULE_NAMES)}, {VERDICT}
FROM ({JUDGED_REFERRALS_SQL})"""

NO_RULE_FIRED_SQL = (
    f"{_LISTING} FROM ({JUDGED_REFERRALS_SQL}) WHERE NOT ({' OR '.join(RULE_NAMES)})"
)

VERDICT_COUNTS_SQL = f"""
SELECT {VERDICT}, CAST(count(*) AS BIGINT) AS report_rows,
       CAST(count(DISTINCT referral_id) AS BIGINT) AS referrals
FROM ({JUDGED_REFERRALS_SQL}) GROUP BY 1"""

RULE_FIRE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, '{r.split('_')[0]}' AS kind, "
    f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS report_rows FROM ({JUDGED_REFERRALS_SQL})"
    for r in RULE_NAMES
)

_VALID_AND_INVALID = f"""
       CAST(count(*) FILTER (WHERE {VERDICT}) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT {VERDICT}) AS BIGINT) AS invalid,
       CAST(count(DISTINCT referral_id) FILTER (WHERE {VERDICT}) AS BIGINT) AS valid_referrals,
       CAST(count(DISTINCT referral_id) FILTER (WHERE NOT {VERDICT}) AS BIGINT) AS invalid_referrals
FROM ({JUDGED_REFERRALS_SQL}) GROUP BY 1"""

VALIDITY_BY_MONTH_SQL = f"SELECT CAST(date_trunc('month', referral_at_local) AS DATE) AS month, {_VALID_AND_INVALID}"

VALIDITY_BY_REFERRER_CLUB_SQL = f"SELECT referrer_homeclub, {_VALID_AND_INVALID}"

MONTHLY_REFERRAL_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {sql.instant('r.referral_at')}) AS DATE) AS month, s.referral_status,
       CAST(count(*) AS BIGINT) AS referrals, CAST(count(DISTINCT r.referral_id) AS BIGINT) AS distinct_referrals
FROM user_referrals r LEFT JOIN {sql.statuses()} s ON s.id = r.user_referral_status_id
GROUP BY 1, 2"""

REWARD_DAYS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', g.reward_granted_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS referrals,
       CAST(sum(w.num_reward_days) AS BIGINT) AS reward_days
FROM (SELECT DISTINCT referral_id, referral_reward_id FROM user_referrals) r
JOIN {sql.rewards()} w ON w.id = r.referral_reward_id
JOIN {sql.grants()} g ON g.user_referral_id = r.referral_id
WHERE w.num_reward_days > 0 AND g.reward_granted_at IS NOT NULL
GROUP BY 1"""

PAID_PAYMENTS_BY_CLUB_MONTH_SQL = f"""
SELECT {sql.title('p.transaction_location')} AS club,
       CAST(date_trunc('month', {sql.wall_clock(sql.instant('p.transaction_at'), 'p.timezone_transaction', 'z.zone_name')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS payments
FROM paid_transactions p LEFT JOIN {sql.zone_names()} z ON z.zone_key = lower(p.timezone_transaction)
WHERE {sql.title('p.transaction_status')} = 'Paid'
GROUP BY 1, 2"""

REWARD_DAYS_BY_REFERRER_SQL = f"""
SELECT referrer_id, CAST(count(*) AS BIGINT) AS earned_referrals,
       CAST(sum(num_reward_days) AS BIGINT) AS reward_days
FROM (SELECT DISTINCT referrer_id, referral_id, num_reward_days
      FROM ({JUDGED_REFERRALS_SQL}) WHERE accept_earned_reward)
GROUP BY 1"""

REFERRER_MONTHLY_PAYOUTS_SQL = f"""
SELECT referrer_id, month, CAST(count(*) AS BIGINT) AS referrals,
       CAST(sum(num_reward_days) AS BIGINT) AS reward_days
FROM (SELECT DISTINCT referrer_id, referral_id, num_reward_days,
             CAST(date_trunc('month', reward_granted_at_local) AS DATE) AS month
      FROM ({JUDGED_REFERRALS_SQL})
      WHERE {VERDICT} AND num_reward_days > 0 AND reward_granted_at_local IS NOT NULL)
GROUP BY 1, 2"""
