"""Data-quality audits of the raw tables: orphans, duplicates, bad keys and odd times.

Each job aggregates before it joins where it can, so a key holding a large
share of the rows (one referral owns about a tenth of all log events, one
member refers a few percent of all referrals) is reduced map-side before any
shuffle, and joins split such keys over several tasks
(:mod:`ledgerlint.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import parse_calendar_date, parse_instant
from ledgerlint.operators.lookup import left_lookup
from ledgerlint.operators.skew import POSITION, hot_split_join
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_table


def _granted(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("is_reward_granted"), F.lit(False))


def _log_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("user_referral_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(_granted(logs)).alias("granted_rows"),
    )


def orphan_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events whose referral is absent from the referral table, per referral id."""
    logs = read_table(spark, data_dir, "user_referral_logs")
    referral_ids = read_table(spark, data_dir, "user_referrals").select("referral_id")
    counts = _log_counts(logs)
    return counts.join(
        referral_ids, counts.user_referral_id == referral_ids.referral_id, "left_anti"
    ).select("user_referral_id", "log_rows", "granted_rows")


def busiest_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty referral ids with the most log events: skew and replaying clients."""
    from pyspark.sql import Window

    counts = _log_counts(read_table(spark, data_dir, "user_referral_logs"))
    top = counts.orderBy(F.col("log_rows").desc(), F.col("user_referral_id").asc()).limit(20)
    # The twenty ids are broadcast to find which exist among the referrals.
    found = read_table(spark, data_dir, "user_referrals").select("referral_id").join(
        F.broadcast(top.select(F.col("user_referral_id").alias("referral_id"))), "referral_id"
    ).distinct().withColumn("in_referrals", F.lit(True))
    ranked = left_lookup(top, found, "user_referral_id", "referral_id")
    w = Window.orderBy(F.col("log_rows").desc(), F.col("user_referral_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "user_referral_id", "log_rows", "granted_rows",
        F.coalesce("in_referrals", F.lit(False)).alias("in_referrals"),
    )


def duplicate_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log event ids delivered more than once, and whether all copies are identical."""
    logs = read_table(spark, data_dir, "user_referral_logs")
    versions = logs.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return versions.groupBy("id").agg(
        F.sum("__copies").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical_copies")
    ).where(F.col("copies") > 1)


def duplicate_referral_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rows delivered more than once (all columns equal, nulls equal)."""
    referrals = read_table(spark, data_dir, "user_referrals")
    return referrals.groupBy(*referrals.columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    ).select("referral_id", "copies")


def unmatched_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids named by referrals that no payment carries."""
    referrals = read_table(spark, data_dir, "user_referrals").where(F.col("transaction_id").isNotNull())
    counts = referrals.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("referral_rows"))
    payments = read_table(spark, data_dir, "paid_transactions").select(
        F.col("transaction_id").alias("__payment_id")
    )
    return counts.join(payments, counts.transaction_id == payments.__payment_id, "left_anti")


def shared_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions claimed by two or more distinct referrals: possible double rewards."""
    pairs = read_table(spark, data_dir, "user_referrals").where(
        F.col("transaction_id").isNotNull()
    ).select("transaction_id", "referral_id").distinct()
    return pairs.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("referrals")).where(
        F.col("referrals") >= 2
    )


def updates_before_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose last update time lies before their creation time."""
    use_utc(spark)
    df = read_table(spark, data_dir, "user_referrals").select(
        "referral_id",
        parse_instant("referral_at").alias("referral_at"),
        parse_instant("updated_at").alias("updated_at"),
    )
    return df.where(F.col("updated_at") < F.col("referral_at"))


def logs_before_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events stamped before the referral they belong to existed."""
    use_utc(spark)
    referral_times = read_table(spark, data_dir, "user_referrals").groupBy("referral_id").agg(
        F.min(parse_instant("referral_at")).alias("referral_at")
    ).where(F.col("referral_at").isNotNull())
    logs = read_table(spark, data_dir, "user_referral_logs").select(
        "id", "user_referral_id", parse_instant("created_at").alias("created_at")
    ).where(F.col("created_at").isNotNull())
    # One referral may own a large share of all events: split it over several tasks.
    joined = hot_split_join(logs, referral_times, "user_referral_id", "referral_id", "inner")
    return joined.where(F.col("created_at") < F.col("referral_at")).select(
        "id", "user_referral_id", "created_at", "referral_at"
    )


def report_row_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose resolved transaction id matches several payment rows."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "transaction_id", F.monotonically_increasing_id().alias(POSITION)
    )
    latest = model.latest_referral_logs(read_table(spark, data_dir, "user_referral_logs")).select(
        "user_referral_id", "source_transaction_id"
    )
    resolved = hot_split_join(referrals, latest, "referral_id", "user_referral_id").select(
        POSITION, "referral_id",
        F.coalesce("transaction_id", "source_transaction_id").alias("transaction_id"),
    ).where(F.col("transaction_id").isNotNull())
    repeated = read_table(spark, data_dir, "paid_transactions").groupBy(
        F.col("transaction_id").alias("__payment_id")
    ).agg(F.count(F.lit(1)).alias("payment_rows")).where(F.col("payment_rows") >= 2)
    joined = hot_split_join(resolved, repeated, "transaction_id", "__payment_id", "inner")
    return joined.select(
        "referral_id", "transaction_id", "payment_rows"
    )


def unknown_referrer_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose referrer id names no known member."""
    referrals = read_table(spark, data_dir, "user_referrals").where(
        F.col("referrer_id").isNotNull()
    ).select("referral_id", "referrer_id")
    members = read_table(spark, data_dir, "user_logs").select("user_id").distinct()
    return hot_split_join(referrals, members, "referrer_id", "user_id", "left_anti")


def deleted_referrer_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose referrer's latest member snapshot is marked deleted."""
    referrals = read_table(spark, data_dir, "user_referrals").where(
        F.col("referrer_id").isNotNull()
    ).select("referral_id", "referrer_id")
    deleted = model.latest_members(read_table(spark, data_dir, "user_logs")).where(
        F.col("is_deleted")
    ).select("user_id", F.col("id").alias("snapshot_id"))
    joined = hot_split_join(referrals, deleted, "referrer_id", "user_id", "inner")
    return joined.select("referral_id", "referrer_id", "snapshot_id")


def expired_referrer_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose known referrer's membership had expired, or has no readable expiry."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referrer_id", F.to_date(parse_instant("referral_at")).alias("referral_date")
    ).where(F.col("referrer_id").isNotNull() & F.col("referral_date").isNotNull())
    members = model.latest_members(read_table(spark, data_dir, "user_logs")).select(
        "user_id", parse_calendar_date("membership_expired_date").alias("membership_expired_date")
    )
    joined = hot_split_join(referrals, members, "referrer_id", "user_id", "inner")
    expiry = F.col("membership_expired_date")
    return joined.where(expiry.isNull() | (expiry < F.col("referral_date"))).select(
        "referral_id", "referrer_id", "referral_date", "membership_expired_date"
    )


def revoked_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals granted by some event whose latest event is not granted."""
    use_utc(spark)
    facts = model.referral_log_facts(read_table(spark, data_dir, "user_referral_logs"))
    return facts.where(
        F.col("is_reward_granted_any") & ~F.coalesce("latest_is_reward_granted", F.lit(False))
    ).select("user_referral_id", "referral_details_id")


# --- Lookup-only rule checks: each needs the fact, the two lookups and at most the log.

def _referrals_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    referrals = read_table(spark, data_dir, "user_referrals").withColumn(POSITION, F.monotonically_increasing_id())
    statuses = model.status_lookup(read_table(spark, data_dir, "user_referral_statuses"))
    rewards = model.reward_lookup(read_table(spark, data_dir, "referral_rewards")).drop("reward_value")
    df = left_lookup(referrals, statuses, "user_referral_status_id", "id")
    return left_lookup(df, rewards, "referral_reward_id", "id")


def _granted_referral_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "user_referral_logs")
    return logs.where(_granted(logs)).select(F.col("user_referral_id").alias("__granted_id")).distinct()


def _no_reward() -> F.Column:
    return F.coalesce(F.col("num_reward_days") <= 0, F.lit(True))


def _has_reward() -> F.Column:
    return F.coalesce(F.col("num_reward_days") > 0, F.lit(False))


def _successful() -> F.Column:
    return F.coalesce(F.col("referral_status") == model.SUCCESSFUL, F.lit(False))


def granted_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals granted a reward in the log although they carry no reward days."""
    df = _referrals_with_lookups(spark, data_dir)
    granted = _granted_referral_ids(spark, data_dir)
    referrals = read_table(spark, data_dir, "user_referrals")
    found = hot_split_join(df.where(_no_reward()), granted, "referral_id", "__granted_id", "left_semi", referrals)
    return found.select("referral_id", "referral_reward_id", "num_reward_days")


def granted_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals granted a reward in the log although their status is not successful."""
    df = _referrals_with_lookups(spark, data_dir)
    granted = _granted_referral_ids(spark, data_dir)
    referrals = read_table(spark, data_dir, "user_referrals")
    found = hot_split_join(df.where(~_successful()), granted, "referral_id", "__granted_id", "left_semi", referrals)
    return found.select("referral_id", "referral_status")


def successful_without_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful rewarded referrals whose reward no log event ever granted."""
    df = _referrals_with_lookups(spark, data_dir).where(_successful() & _has_reward())
    logs = read_table(spark, data_dir, "user_referral_logs")
    counts = logs.groupBy("user_referral_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.bool_or(_granted(logs)).alias("__any_granted")
    )
    referrals = read_table(spark, data_dir, "user_referrals")
    df = hot_split_join(df, counts, "referral_id", "user_referral_id", measured=referrals)
    return df.where(~F.coalesce("__any_granted", F.lit(False))).select(
        "referral_id", "num_reward_days",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
    )


def reward_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals carrying a reward although their status is not successful."""
    return _referrals_with_lookups(spark, data_dir).where(_has_reward() & ~_successful()).select(
        "referral_id", "referral_status", "num_reward_days"
    )


def success_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful referrals that carry no reward days."""
    return _referrals_with_lookups(spark, data_dir).where(_successful() & _no_reward()).select(
        "referral_id", "referral_reward_id", "num_reward_days"
    )


def no_reward_due_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending or failed referrals that correctly carry no reward."""
    pending_or_failed = F.coalesce(
        F.col("referral_status").isin(*model.PENDING_OR_FAILED), F.lit(False)
    )
    return _referrals_with_lookups(spark, data_dir).where(pending_or_failed & _no_reward()).select(
        "referral_id", "referral_status"
    )


def reward_without_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewarded referrals with no transaction id, neither their own nor their latest log's."""
    use_utc(spark)
    df = _referrals_with_lookups(spark, data_dir).where(_has_reward())
    latest = model.latest_referral_logs(read_table(spark, data_dir, "user_referral_logs")).select(
        "user_referral_id", "source_transaction_id"
    )
    referrals = read_table(spark, data_dir, "user_referrals")
    df = hot_split_join(df, latest, "referral_id", "user_referral_id", measured=referrals)
    return df.where(F.coalesce("transaction_id", "source_transaction_id").isNull()).select(
        "referral_id", "num_reward_days"
    )


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

ORPHAN_LOG_COUNTS_SQL = """
SELECT user_referral_id, CAST(count(*) AS BIGINT) AS log_rows,
       CAST(count(*) FILTER (WHERE is_reward_granted) AS BIGINT) AS granted_rows
FROM user_referral_logs
WHERE user_referral_id NOT IN (SELECT referral_id FROM user_referrals WHERE referral_id IS NOT NULL)
GROUP BY 1"""

BUSIEST_REFERRALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY log_rows DESC, user_referral_id) AS BIGINT) AS rank,
       user_referral_id, log_rows, granted_rows,
       user_referral_id IN (SELECT referral_id FROM user_referrals) AS in_referrals
FROM (SELECT user_referral_id, CAST(count(*) AS BIGINT) AS log_rows,
             CAST(count(*) FILTER (WHERE is_reward_granted) AS BIGINT) AS granted_rows
      FROM user_referral_logs GROUP BY 1)
ORDER BY rank LIMIT 20"""

DUPLICATE_LOG_DELIVERIES_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (user_referral_id, source_transaction_id, created_at, is_reward_granted)) = 1
         AS identical_copies
FROM user_referral_logs GROUP BY id HAVING count(*) > 1"""

DUPLICATE_REFERRAL_ROWS_SQL = """
SELECT referral_id, CAST(count(*) AS BIGINT) AS copies
FROM user_referrals GROUP BY ALL HAVING count(*) > 1"""

UNMATCHED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS referral_rows
FROM user_referrals
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM paid_transactions WHERE transaction_id IS NOT NULL)
GROUP BY 1"""

SHARED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, CAST(count(DISTINCT referral_id) AS BIGINT) AS referrals
FROM user_referrals WHERE transaction_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT referral_id) >= 2"""

UPDATES_BEFORE_REFERRAL_SQL = f"""
SELECT referral_id, referral_at, updated_at FROM (
  SELECT referral_id, {sql.instant('referral_at')} AS referral_at, {sql.instant('updated_at')} AS updated_at
  FROM user_referrals) WHERE updated_at < referral_at"""

LOGS_BEFORE_REFERRAL_SQL = f"""
SELECT l.id, l.user_referral_id, l.created_at, r.referral_at
FROM (SELECT id, user_referral_id, {sql.instant('created_at')} AS created_at FROM user_referral_logs) l
JOIN (SELECT referral_id, min({sql.instant('referral_at')}) AS referral_at
      FROM user_referrals GROUP BY 1) r ON r.referral_id = l.user_referral_id
WHERE l.created_at < r.referral_at"""

REPORT_ROW_MULTIPLICITY_SQL = f"""
SELECT r.referral_id, coalesce(r.transaction_id, l.source_transaction_id) AS transaction_id,
       p.payment_rows
FROM user_referrals r LEFT JOIN {sql.latest_log()} l ON l.user_referral_id = r.referral_id
JOIN (SELECT transaction_id, CAST(count(*) AS BIGINT) AS payment_rows FROM paid_transactions
      GROUP BY 1 HAVING count(*) >= 2) p
  ON p.transaction_id = coalesce(r.transaction_id, l.source_transaction_id)"""

UNKNOWN_REFERRER_REFERRALS_SQL = """
SELECT referral_id, referrer_id FROM user_referrals
WHERE referrer_id IS NOT NULL AND referrer_id NOT IN (SELECT user_id FROM user_logs WHERE user_id IS NOT NULL)"""

DELETED_REFERRER_REFERRALS_SQL = f"""
SELECT r.referral_id, r.referrer_id, m.id AS snapshot_id
FROM user_referrals r JOIN {sql.latest_member()} m ON m.user_id = r.referrer_id
WHERE m.is_deleted"""

EXPIRED_REFERRER_REFERRALS_SQL = f"""
SELECT referral_id, referrer_id, referral_date, membership_expired_date FROM (
  SELECT r.referral_id, r.referrer_id, CAST({sql.instant('r.referral_at')} AS DATE) AS referral_date,
         {sql.calendar_date('m.membership_expired_date')} AS membership_expired_date
  FROM user_referrals r JOIN {sql.latest_member()} m ON m.user_id = r.referrer_id)
WHERE referral_date IS NOT NULL
  AND (membership_expired_date IS NULL OR membership_expired_date < referral_date)"""

REVOKED_GRANTS_SQL = f"""
SELECT l.user_referral_id, l.id AS referral_details_id
FROM {sql.latest_log()} l JOIN {sql.grants()} g USING (user_referral_id)
WHERE g.is_reward_granted_any AND NOT coalesce(l.is_reward_granted, false)"""

_WITH_LOOKUPS = f"""
(SELECT r.*, s.referral_status, w.num_reward_days
 FROM user_referrals r
 LEFT JOIN {sql.statuses()} s ON s.id = r.user_referral_status_id
 LEFT JOIN {sql.rewards()} w ON w.id = r.referral_reward_id)"""

_GRANTED_IDS = "(SELECT user_referral_id FROM user_referral_logs WHERE is_reward_granted)"

GRANTED_WITHOUT_REWARD_SQL = f"""
SELECT referral_id, referral_reward_id, num_reward_days FROM {_WITH_LOOKUPS}
WHERE referral_id IN {_GRANTED_IDS} AND coalesce(num_reward_days <= 0, true)"""

GRANTED_WITHOUT_SUCCESS_SQL = f"""
SELECT referral_id, referral_status FROM {_WITH_LOOKUPS}
WHERE referral_id IN {_GRANTED_IDS} AND NOT coalesce(referral_status = 'Berhasil', false)"""

SUCCESSFUL_WITHOUT_GRANT_SQL = f"""
SELECT x.referral_id, x.num_reward_days, CAST(coalesce(c.log_rows, 0) AS BIGINT) AS log_rows
FROM {_WITH_LOOKUPS} x
LEFT JOIN (SELECT user_referral_id, count(*) AS log_rows, bool_or(is_reward_granted) AS granted
           FROM user_referral_logs GROUP BY 1) c ON c.user_referral_id = x.referral_id
WHERE x.referral_status = 'Berhasil' AND x.num_reward_days > 0 AND NOT coalesce(c.granted, false)"""

REWARD_WITHOUT_SUCCESS_SQL = f"""
SELECT referral_id, referral_status, num_reward_days FROM {_WITH_LOOKUPS}
WHERE num_reward_days > 0 AND NOT coalesce(referral_status = 'Berhasil', false)"""

SUCCESS_WITHOUT_REWARD_SQL = f"""
SELECT referral_id, referral_reward_id, num_reward_days FROM {_WITH_LOOKUPS}
WHERE referral_status = 'Berhasil' AND coalesce(num_reward_days <= 0, true)"""

NO_REWARD_DUE_REFERRALS_SQL = f"""
SELECT referral_id, referral_status FROM {_WITH_LOOKUPS}
WHERE referral_status IN ('Menunggu', 'Tidak Berhasil') AND coalesce(num_reward_days <= 0, true)"""

REWARD_WITHOUT_TRANSACTION_SQL = f"""
SELECT x.referral_id, x.num_reward_days FROM {_WITH_LOOKUPS} x
LEFT JOIN {sql.latest_log()} l ON l.user_referral_id = x.referral_id
WHERE x.num_reward_days > 0 AND coalesce(x.transaction_id, l.source_transaction_id) IS NULL"""
